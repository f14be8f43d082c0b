"""Analytic reports over the snapshots and the mart.

Every report aggregates before it joins wherever the grouping allows, uses
exact built-in aggregates (sketches only where the report asks for an
estimate), and never collects data to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.contracts import RAW_TABLE, RETAIL, TRANSACTIONS
from martwright.functions.calendar import calendar_attributes, fiscal_attributes
from martwright.functions.geo import coordinate_key, store_tier
from martwright.functions.parse import batch_of, parse_number, trim_spaces
from martwright.operators.conform import normalize, typed_column
from martwright.plans import dates, mart
from martwright.plans import snapshots as snap
from martwright.sources.files import write_csv_batch
from martwright.sources.tables import read_table, run_folder

DEC = "decimal(20,2)"


def _month(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _is_return(c: str = "trn_type") -> Column:
    return F.lower(F.trim(c)) == "return"


def ntz_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)


def _tables(spark: SparkSession, tables_dir: str):
    return mart.star_inputs(spark, tables_dir)


def _tx(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The transaction snapshot restricted to ``columns`` (and the key)."""
    return snap.snapshot_of(spark, tables_dir, TRANSACTIONS, columns)


def _keys(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The ids present in a dimension snapshot."""
    contract = RETAIL[name]
    return snap.snapshot_of(spark, tables_dir, contract, contract.key)


# Sales reports.

def sales_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, quantity, distinct invoices and lines per month, store tier and product category."""
    lines = mart.star_lines(*_tables(spark, tables_dir))
    return (lines.groupBy(_month("trn_date").alias("sale_month"), store_tier("str_emply_num").alias("store_tier"),
                          F.col("prd_ctgry").alias("product_category"))
            .agg(F.sum("trn_line_ttl").cast(DEC).alias("sales_total"),
                 F.sum("trn_qty").cast("bigint").alias("quantity_total"),
                 F.count_distinct("trn_invc_id").alias("transaction_count"),
                 F.count(F.lit(1)).alias("line_count")))


def weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star-joined lines with the day's weather and whether a weather row matched."""
    lines = mart.star_lines(*_tables(spark, tables_dir)).withColumns({
        "sale_day": F.to_date("trn_date"), "lat4": coordinate_key("str_lat"), "lon4": coordinate_key("str_lon")})
    w = snap.current_weather(spark, tables_dir).select(
        F.col("weather_date").alias("sale_day"), "lat4", "lon4", "temperature_avg", "precipitation",
        F.lit(True).alias("has_weather"))
    return lines.join(w, ["sale_day", "lat4", "lon4"], "left").withColumn(
        "has_weather", F.coalesce("has_weather", F.lit(False)))


def mart_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = weather_lines(spark, tables_dir)
    return (lines.groupBy("str_id", _month("sale_day").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if("has_weather").alias("lines_with_weather"),
                 F.count_distinct("sale_day").alias("store_days"),
                 F.count_distinct(F.when(F.col("has_weather"), F.col("sale_day"))).alias("store_days_with_weather"))
            .withColumn("coverage", F.col("lines_with_weather") / F.col("lines")))


def store_days(mart_rows: DataFrame) -> DataFrame:
    """Daily sales per (store, day) from mart rows, with that day's weather."""
    return (mart_rows.groupBy("store_id", "weather_date")
            .agg(F.sum("sales_total").alias("sales"), F.first("temperature_avg", ignorenulls=True).alias("temperature_avg"),
                 F.first("precipitation", ignorenulls=True).alias("precipitation"),
                 F.first("store_tier").alias("store_tier")))


def rainy_day_sales_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = store_days(mart.daily_mart(spark, tables_dir)).where(F.col("precipitation").isNotNull())
    wet = F.col("precipitation") > 0
    dry = F.col("precipitation") == 0
    out = days.groupBy("store_id").agg(
        F.count_if(wet).alias("wet_days"), F.count_if(dry).alias("dry_days"),
        F.avg(F.when(wet, F.col("sales").cast("double"))).alias("wet_mean"),
        F.avg(F.when(dry, F.col("sales").cast("double"))).alias("dry_mean"))
    return out.withColumn("ratio", F.when(F.col("dry_mean") != 0, F.col("wet_mean") / F.col("dry_mean")))


def temperature_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = mart.daily_mart(spark, tables_dir).where(F.col("temperature_avg").isNotNull())
    return (rows.groupBy((F.floor(F.col("temperature_avg") / 5) * 5).cast("int").alias("band_low"), "product_category")
            .agg(F.sum("sales_total").cast(DEC).alias("sales_total"),
                 F.sum("quantity_total").cast("bigint").alias("quantity_total"),
                 F.count_distinct("store_id", "weather_date").alias("store_days")))


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "trn_prd_id", "trn_date", "trn_qty", "trn_line_ttl", "trn_type")
    products = snap.snapshot_of(spark, tables_dir, RETAIL["products"], mart.PRODUCT_COLUMNS)
    p = products.select(F.col("prd_id").alias("trn_prd_id"), F.col("prd_ctgry").alias("product_category"))
    lines = tx.where(F.col("trn_date").isNotNull()).join(p, "trn_prd_id")
    ret = _is_return()
    return (lines.groupBy("product_category", _month("trn_date").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(ret).alias("return_lines"),
                 F.coalesce(F.sum(F.when(ret, F.abs("trn_qty"))), F.lit(0)).cast("bigint").alias("returned_qty"),
                 F.coalesce(F.sum(F.when(ret, F.abs("trn_line_ttl"))), F.lit(0)).cast(DEC).alias("returned_value"))
            .withColumn("return_share", F.col("return_lines") / F.col("lines")))


def invoice_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = snap.snapshot_transactions(spark, tables_dir).where(F.col("trn_invc_id").isNotNull())
    stated = (tx.where(F.col("trn_invc_ttl").isNotNull()).groupBy("trn_invc_id", "trn_invc_ttl").count()
              .groupBy("trn_invc_id").agg(F.max(F.struct("count", "trn_invc_ttl")).alias("m"))
              .select("trn_invc_id", F.col("m.trn_invc_ttl").alias("stated_total")))
    sums = tx.groupBy("trn_invc_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("trn_line_ttl").isNull()).alias("null_lines"),
        F.sum("trn_line_ttl").cast(DEC).alias("lines_sum"))
    out = sums.join(stated, "trn_invc_id", "left")
    bad = (F.col("stated_total").isNull() | (F.col("null_lines") > 0)
           | ~F.col("lines_sum").eqNullSafe(F.col("stated_total")))
    return out.where(bad).select("trn_invc_id", "lines", "null_lines", "lines_sum", "stated_total",
                                 (F.col("lines_sum") - F.col("stated_total")).cast("decimal(21,2)").alias("difference"))


def line_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "trn_qty", "trn_unit_prc", "trn_dscnt", "trn_line_ttl")
    expected = F.round(F.col("trn_qty").cast("decimal(10,0)") * F.col("trn_unit_prc") * (F.lit(1) - F.col("trn_dscnt")), 2
                       ).cast(DEC)
    rows = tx.select("trn_invc_id", "trn_line", "trn_line_ttl", expected.alias("expected"))
    missing = F.col("expected").isNull() | F.col("trn_line_ttl").isNull()
    mismatch = F.abs(F.col("trn_line_ttl") - F.col("expected")) > F.lit(0.01).cast("decimal(3,2)")
    return rows.where(missing | mismatch).withColumn("reason", F.when(missing, "missing").otherwise("mismatch"))


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "str_id", "trn_prd_id", "cstmr_id", "emply_id")
    refs = [
        ("store", "str_id", _keys(spark, tables_dir, "stores").select(F.col("str_id").alias("_id"))),
        ("product", "trn_prd_id", _keys(spark, tables_dir, "products").select(F.col("prd_id").alias("_id"))),
        ("customer", "cstmr_id", _keys(spark, tables_dir, "customers").select(F.col("cstmr_id").alias("_id"))),
        ("employee", "emply_id", _keys(spark, tables_dir, "employees").select(F.col("emply_id").alias("_id"))),
    ]
    parts = []
    for name, col, known in refs:
        ids = tx.select(F.col(col).alias("_id"))
        flagged = ids.join(known.where(F.col("_id").isNotNull()).withColumn("_known", F.lit(True)), "_id", "left")
        unknown = F.col("_id").isNotNull() & F.col("_known").isNull()
        parts.append(flagged.agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_id").isNull()).alias("null_refs"),
            F.count_if(unknown).alias("unknown_refs"),
            F.count_distinct(F.when(unknown, F.col("_id"))).alias("unknown_ids"),
        ).select(F.lit(name).alias("reference"), "lines", "null_refs", "unknown_refs", "unknown_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_stamped_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.typed_batches(read_table(spark, tables_dir, RAW_TABLE["transactions"]), TRANSACTIONS)


def _key_first_batch(typed: DataFrame) -> DataFrame:
    return typed.groupBy("trn_invc_id", "trn_line").agg(F.min("batch_time").alias("first_batch_time"))


def _join_on_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on the transaction key with NULLs equal (NULL keys form one group)."""
    r = right.withColumnsRenamed({"trn_invc_id": "_k_invc", "trn_line": "_k_line"})
    cond = left["trn_invc_id"].eqNullSafe(r["_k_invc"]) & left["trn_line"].eqNullSafe(r["_k_line"])
    return left.join(r, cond).drop("_k_invc", "_k_line")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_stamped_transactions(spark, tables_dir)
    rows = _join_on_key(typed.where(F.col("trn_date").isNotNull()), _key_first_batch(typed))
    lag = F.datediff(F.to_date("batch_time"), F.to_date("trn_date")).cast("int")
    return (rows.groupBy(lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("batch_time") > F.col("first_batch_time")).alias("corrections")))


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = typed_stamped_transactions(spark, tables_dir)
    cols = TRANSACTIONS.columns
    row = F.struct(*[F.col(c) for c in cols])
    earliest_first = F.struct((-ntz_seconds("batch_time")).alias("t"), *[F.col(c) for c in cols])
    latest_first = F.struct(F.col("batch_time").alias("t"), *[F.col(c) for c in cols], F.col("batch_id"))
    # Few keys have more than one version: only their rows go through the distinct counts.
    resent = (typed.groupBy("trn_invc_id", "trn_line").agg(F.min(row).alias("least"), F.max(row).alias("greatest"))
              .where("least != greatest").select("trn_invc_id", "trn_line"))
    out = _join_on_key(typed, resent).groupBy("trn_invc_id", "trn_line").agg(
        F.count_distinct(row).alias("versions"), F.count_distinct("batch_time").alias("batches"),
        F.min("batch_time").alias("first_batch_time"), F.max("batch_time").alias("last_batch_time"),
        F.max(earliest_first).alias("first"), F.max(latest_first).alias("last"))
    return out.where(F.col("versions") >= 2).select(
        "trn_invc_id", "trn_line", "versions", "batches", "first_batch_time", "last_batch_time",
        F.col("first.trn_qty").alias("first_qty"), F.col("last.trn_qty").alias("last_qty"),
        F.col("first.trn_line_ttl").alias("first_total"), F.col("last.trn_line_ttl").alias("last_total"))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a whole row: 32 bytes that only equal rows share, however wide they are.

    Each value stands behind its length, and NULL is a sign of its own, so no two rows spell the same text.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for name in RETAIL:
        table = RAW_TABLE[name]
        df = read_table(spark, tables_dir, table)
        groups = df.groupBy(row_digest(df.columns).alias("row")).count()
        parts.append(groups.agg(
            F.sum("count").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("count") > 1).alias("repeated_groups"),
        ).select(F.lit(table).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"),
                 "distinct_rows", "repeated_groups",
                 (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("surplus")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_table(spark, tables_dir, "load_ledger")
    ok = F.col("status") == "success"
    per_batch = ledger.groupBy("dest_name", _month("source_created_at").alias("load_month"), "source_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
        F.count_if(F.col("status") == "fail").alias("failures"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.sum(F.when(ok, F.col("record_count"))).alias("rows_loaded"),
        F.sum("duration").alias("dur_sum"), F.count("duration").alias("dur_n"), F.max("duration").alias("dur_max"))
    return per_batch.groupBy("dest_name", "load_month").agg(
        F.sum("attempts").cast("bigint").alias("attempts"), F.sum("successes").cast("bigint").alias("successes"),
        F.sum("failures").cast("bigint").alias("failures"), F.sum("running").cast("bigint").alias("running"),
        F.count_if(F.col("successes") > 0).alias("batches_loaded"),
        F.count_if(F.col("successes") >= 2).alias("double_loaded"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        (F.sum("dur_sum") / F.sum("dur_n")).alias("mean_duration"), F.max("dur_max").alias("max_duration"))


# Estimates.

def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "cstmr_id", "trn_date", "str_id").where(F.col("trn_date").isNotNull())
    return tx.groupBy("str_id", _month("trn_date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("cstmr_id", rsd=0.01).cast("double").alias("customers_est"))


def invoice_values(tx: DataFrame) -> DataFrame:
    """Value and store of every invoice: the sum of its line totals and its most
    frequent store (ties to the smaller id)."""
    tx = tx.where(F.col("trn_invc_id").isNotNull())
    store = (tx.where(F.col("str_id").isNotNull()).groupBy("trn_invc_id", "str_id").count()
             .groupBy("trn_invc_id").agg(F.max(F.struct("count", (-F.col("str_id")).alias("neg"))).alias("m"))
             .select("trn_invc_id", (-F.col("m.neg")).alias("str_id")))
    value = tx.groupBy("trn_invc_id").agg(F.sum("trn_line_ttl").alias("value"))
    return value.join(store, "trn_invc_id", "left")


def approx_basket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = invoice_values(_tx(spark, tables_dir, "str_id", "trn_line_ttl"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], 10000)
    return inv.groupBy("str_id").agg(F.count(F.lit(1)).alias("invoices"), q.alias("q")).select(
        "str_id", "invoices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Products selling more than 0.5% of all lines, the ``top`` largest, with their counts.

    Counts are exact (a map-side combined count per product), which meets
    any error bound an estimate would be held to.
    """
    tx = _tx(spark, tables_dir, "trn_prd_id")
    counts = tx.where(F.col("trn_prd_id").isNotNull()).groupBy("trn_prd_id").agg(F.count(F.lit(1)).alias("n"))
    total = tx.agg(F.count(F.lit(1)).alias("total"))
    heavy = counts.join(F.broadcast(total), F.lit(True)).where(F.col("n") * 200 >= F.col("total"))
    return heavy.orderBy(F.col("n").desc(), "trn_prd_id").limit(top).select(
        "trn_prd_id", F.col("n").cast("double").alias("lines_est"))


# Models.

def _ols(y: str, x1: str, x2: str) -> list[Column]:
    """Least-squares y = a + b1 x1 + b2 x2 from stable centred moments."""
    n = F.count(F.lit(1))
    s11, s22, s12 = F.var_pop(x1), F.var_pop(x2), F.covar_pop(x1, x2)
    s1y, s2y, syy = F.covar_pop(x1, y), F.covar_pop(x2, y), F.var_pop(y)
    return [n.alias("n"), s11.alias("s11"), s22.alias("s22"), s12.alias("s12"), s1y.alias("s1y"),
            s2y.alias("s2y"), syy.alias("syy"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my")]


def weather_sales_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = (store_days(mart.daily_mart(spark, tables_dir))
            .where(F.col("temperature_avg").isNotNull() & F.col("precipitation").isNotNull())
            .withColumn("y", F.col("sales").cast("double")))
    m = days.groupBy("store_tier").agg(*_ols("y", "temperature_avg", "precipitation"))
    det = F.col("s11") * F.col("s22") - F.col("s12") ** 2
    scale = F.col("s11") * F.col("s22")
    ok = (F.col("n") >= 3) & (F.abs(det) > F.lit(1e-12) * scale) & (scale > 0)
    b1 = F.when(ok, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det)
    b2 = F.when(ok, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det)
    fitted = m.withColumns({"b_temp": b1, "b_precip": b2})
    intercept = F.col("my") - F.col("b_temp") * F.col("m1") - F.col("b_precip") * F.col("m2")
    sse = F.col("syy") - F.col("b_temp") * F.col("s1y") - F.col("b_precip") * F.col("s2y")
    r2 = F.when(F.col("syy") > 0, F.lit(1.0) - sse / F.col("syy"))
    return fitted.select("store_tier", "n", intercept.alias("intercept"), "b_temp", "b_precip",
                         F.when(ok, r2).alias("r2"))


def daily_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = store_days(mart.daily_mart(spark, tables_dir)).select(
        "store_id", "weather_date", F.col("sales").cast("double").alias("sales"))
    stats = days.groupBy("store_id").agg(F.avg("sales").alias("store_mean"), F.stddev_samp("sales").alias("store_stddev"),
                                         F.count("sales").alias("n"))
    stats = stats.where((F.col("n") >= 2) & (F.col("store_stddev") > 0))
    joined = days.join(stats, "store_id")
    z = (F.col("sales") - F.col("store_mean")) / F.col("store_stddev")
    return joined.where(F.abs(F.col("sales") - F.col("store_mean")) > 3 * F.col("store_stddev")).select(
        "store_id", "weather_date", "sales", "store_mean", "store_stddev", z.alias("z"))


def fiscal_tier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart sales by fiscal quarter, weekday/weekend and tier.  The calendar
    attributes come from the same expressions that build the date dimension,
    evaluated on the mart's own dates instead of a join."""
    rows = mart.daily_mart(spark, tables_dir)
    fis = fiscal_attributes("weather_date")
    cal = calendar_attributes("weather_date")
    return (rows.groupBy(fis["fiscal_year"].alias("fiscal_year"), fis["fiscal_quarter"].alias("fiscal_quarter"),
                         cal["weekday_indicator"].alias("weekday_indicator"), "store_tier")
            .agg(F.sum("sales_total").cast(DEC).alias("sales_total"),
                 F.sum("quantity_total").cast("bigint").alias("quantity_total"),
                 F.count_distinct("store_id", "weather_date").alias("store_days"),
                 F.count(F.lit(1)).alias("mart_rows")))


def top_products_per_store(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    per = mart.daily_mart(spark, tables_dir).groupBy("store_id", "product_id").agg(
        F.first("product_category").alias("product_category"), F.sum("sales_total").cast(DEC).alias("sales"),
        F.sum("quantity_total").cast("bigint").alias("quantity"))
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(F.col("sales").desc_nulls_last(), "product_id"))
    return per.withColumn("sales_rank", rank).where(F.col("sales_rank") <= top).select(
        "store_id", "sales_rank", "product_id", "product_category", "sales", "quantity")


def employee_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "emply_id", "str_id", "trn_line_ttl")
    emp = snap.snapshot_employees(spark, tables_dir).select(
        "emply_id", "emply_name", "emply_pstn", F.col("str_id").alias("home_store"))
    lines = tx.select("emply_id", "str_id", "trn_invc_id", "trn_line_ttl").join(emp, "emply_id")
    other = F.col("str_id").isNull() | ~F.col("str_id").eqNullSafe(F.col("home_store"))
    return lines.groupBy("emply_id", "emply_name", "emply_pstn", "home_store").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("trn_invc_id").alias("invoices"),
        F.sum("trn_line_ttl").cast(DEC).alias("sales_total"), F.count_if(other).alias("other_store_lines"))


def currency_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "str_id", "trn_crncy", "trn_crncy_sbl", "trn_type", "trn_date", "trn_line_ttl").where(F.col("trn_date").isNotNull())
    kind = F.lower(F.trim("trn_type"))
    return tx.groupBy("str_id", F.upper(F.trim("trn_crncy")).alias("currency"), _month("trn_date").alias("sale_month")).agg(
        F.sum("trn_line_ttl").cast(DEC).alias("sales_total"), F.count_if(kind == "sale").alias("sale_lines"),
        F.count_if(kind == "return").alias("return_lines"), F.count_distinct("trn_crncy_sbl").alias("symbols"))


def payment_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = snap.snapshot_transactions(spark, tables_dir)
    per = tx.groupBy("str_id", F.lower(F.trim("trn_pymnt_mthd")).alias("method")).agg(F.count(F.lit(1)).alias("lines"))
    store_total = F.sum("lines").over(Window.partitionBy("str_id"))
    return per.withColumn("share", F.col("lines") / store_total)


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _tx(spark, tables_dir, "cstmr_id", "trn_date", "trn_line_ttl", "str_id").where(F.col("cstmr_id").isNotNull())
    per = tx.groupBy("cstmr_id").agg(
        F.count_distinct("trn_invc_id").alias("invoices"), F.count(F.lit(1)).alias("lines"),
        F.sum("trn_line_ttl").cast(DEC).alias("sales_total"), F.min("trn_date").alias("first_purchase"),
        F.max("trn_date").alias("last_purchase"), F.count_distinct("str_id").alias("stores"))
    cust = snap.snapshot_of(spark, tables_dir, RETAIL["customers"], ("cstmr_id", "cstmr_cntry")).select(
        "cstmr_id", "cstmr_cntry")
    return per.join(cust, "cstmr_id").select("cstmr_id", "cstmr_cntry", "invoices", "lines", "sales_total",
                                             "first_purchase", "last_purchase", "stores")


def store_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store on every day of the sale span, zero where it sold nothing.

    Each store row meets the single (first, last) bounds row on a constant
    key and generates its own days, so no table is paired with another
    beyond that one-row side.
    """
    tx, stores, products = _tables(spark, tables_dir)
    span = dates.bounds(read_table(spark, tables_dir, RAW_TABLE["transactions"])).withColumn("_k", F.lit(1))
    grid = (stores.select("str_id").withColumn("_k", F.lit(1)).join(F.broadcast(span), "_k")
            .select("str_id", F.explode(F.sequence("first_day", "last_day")).alias("day")))
    daily = (mart.star_lines(tx, stores, products).groupBy("str_id", F.to_date("trn_date").alias("day"))
             .agg(F.sum("trn_line_ttl").alias("sales_total"), F.count(F.lit(1)).alias("lines")))
    joined = grid.join(daily.withColumnsRenamed({"str_id": "_sid", "day": "_day"}),
                       grid["str_id"].eqNullSafe(F.col("_sid")) & (grid["day"] == F.col("_day")), "left")
    return joined.select(
        "str_id", "day", F.coalesce("sales_total", F.lit(0)).cast(DEC).alias("sales_total"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        (F.coalesce("lines", F.lit(0)) > 0).alias("has_sales"))


def store_sales_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 14,
                         history_weeks: int | None = None) -> DataFrame:
    """Daily sales forecast per store for the ``horizon_days`` after the sale span.

    Each forecast day takes the mean of the same weekday over the store's whole
    gap-free series, or over its last ``history_weeks`` weeks where given.
    """
    series = store_daily_series(spark, tables_dir)
    last = series.agg(F.max("day").alias("last_day"))
    recent = series.join(F.broadcast(last), F.lit(True)).withColumn("weekday", F.dayofweek("day"))
    if history_weeks is not None:
        recent = recent.where(F.col("day") > F.date_sub("last_day", 7 * history_weeks))
    profile = recent.groupBy("str_id", "weekday", "last_day").agg(
        F.avg(F.col("sales_total").cast("double")).alias("weekday_mean"), F.count(F.lit(1)).alias("history_days"))
    ahead = (profile.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon_day"))
             .withColumn("forecast_day", F.date_add("last_day", F.col("horizon_day")))
             .where(F.dayofweek("forecast_day") == F.col("weekday")))
    return ahead.select("str_id", "forecast_day", "horizon_day", F.col("weekday_mean").alias("forecast_sales"),
                        "history_days")


def batch_replay_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot after each batch in stamp order, summarised per batch.

    A later batch always wins, so after batch k every key present in it
    holds its best row of batch k.  Per (key, batch) the best row's total is
    computed once; the change a batch makes to the state's sales is that
    total minus the key's total from its previous batch, and a running sum
    over batches in stamp order gives the state's sales after each batch.
    No batch is replayed by a driver loop.
    """
    typed = typed_stamped_transactions(spark, tables_dir)
    cols = TRANSACTIONS.columns
    best = typed.groupBy("trn_invc_id", "trn_line", "batch_id", "batch_time").agg(
        F.max(F.struct(*[F.col(c) for c in cols])).alias("row"))
    by_key = Window.partitionBy("trn_invc_id", "trn_line").orderBy("batch_time")
    steps = best.select(
        "batch_id", "batch_time",
        (F.lag("batch_time").over(by_key).isNull()).alias("is_new"),
        (F.coalesce(F.col("row.trn_line_ttl"), F.lit(0))
         - F.coalesce(F.lag("row.trn_line_ttl").over(by_key), F.lit(0))).alias("delta"))
    per_batch = steps.groupBy("batch_id", "batch_time").agg(
        F.count_if("is_new").alias("new_keys"), F.count_if(~F.col("is_new")).alias("changed_keys"),
        F.sum("delta").alias("delta"))
    running = Window.orderBy("batch_time", "batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        F.col("batch_id").alias("batch_dir"), "batch_time", "new_keys", "changed_keys",
        F.sum("new_keys").over(running).cast("bigint").alias("keys_after"),
        F.sum("delta").over(running).cast(DEC).alias("sales_after"))


# Quarantine.

def quarantine_reasons(raw: DataFrame) -> Column:
    """Sorted distinct ``field:rule`` failures of a raw transaction row (empty when loadable)."""
    failures: list[Column] = []
    for f in TRANSACTIONS.fields:
        t = trim_spaces(f.name)
        if f.required:
            failures.append(F.when(t.isNull() | (t == ""), F.lit(f"{f.name}:required")))
        if f.type != "string":
            typed = typed_column(f, TRANSACTIONS)
            failures.append(F.when(F.col(f.name).isNotNull() & typed.isNull(), F.lit(f"{f.name}:type")))
        if f.min is not None or f.max is not None:
            n = parse_number(f.name)
            out_of_range = (n < F.lit(f.min)) | (n > F.lit(f.max))
            failures.append(F.when(out_of_range, F.lit(f"{f.name}:range")))
        if f.allowed is not None:
            failures.append(F.when(t.isNotNull() & ~t.isin(*f.allowed), F.lit(f"{f.name}:allowed")))
    failures.append(F.when(batch_of("src_file", TRANSACTIONS.prefix).isNull(), F.lit("src_file:stamp")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*failures))))


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reasons``); every row lands in exactly one."""
    checked = raw.withColumn("reasons", quarantine_reasons(raw))
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0)
    return good, bad


def quarantine_bad_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE["transactions"]).select(*TRANSACTIONS.columns, "src_file")
    good, bad = quarantine_split(raw)
    root = run_folder(spark, "quarantine")
    write_csv_batch(normalize(good, TRANSACTIONS), root, "transactions", dt.datetime.now().replace(microsecond=0))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/transactions")
    return spark.read.parquet(f"{root}/quarantine/transactions")

