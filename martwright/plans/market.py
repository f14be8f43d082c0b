"""What customers do over time: their versions, their return after a first purchase, what they buy
together and which discount campaigns reached them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.contracts import CUSTOMERS, DISCOUNTS, PRODUCTS, RAW_TABLE, TRANSACTIONS
from martwright.operators.dedup import latest_per_key
from martwright.plans import snapshots as snap
from martwright.sources.files import replace_table
from martwright.sources.tables import read_table, run_folder

DEC = "decimal(20,2)"


def sold_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current transaction lines of type Sale, restricted to ``columns`` and the key."""
    tx = snap.snapshot_of(spark, tables_dir, TRANSACTIONS, [*columns, "trn_type"])
    return tx.where(F.lower(F.trim("trn_type")) == "sale")


def customer_versions(raw: DataFrame) -> DataFrame:
    """Every version of each customer with the time span in which it was current.

    Rows are first reduced to one for each id and batch, which combines map-side,
    so the window over an id holds at most one row for each batch.
    """
    columns = [c for c in CUSTOMERS.columns if c != "cstmr_id"]
    sent = latest_per_key(snap.typed_batches(raw, CUSTOMERS), ["cstmr_id", "batch_time"], [*columns, "batch_id"])
    in_order = Window.partitionBy("cstmr_id").orderBy("batch_time")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in columns])
    changed = sent.withColumn("_new", F.lag("batch_time").over(in_order).isNull() | ~same).where("_new")
    return changed.select(
        *CUSTOMERS.columns, F.row_number().over(in_order).alias("version"), F.col("batch_time").alias("valid_from"),
        F.lead("batch_time").over(in_order).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull()
    ).select("cstmr_id", "version", *columns, "valid_from", "valid_to", "is_current")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all customers over all drops."""
    return customer_versions(read_table(spark, tables_dir, RAW_TABLE["customers"]))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in each later month.

    Months without any purchase of a cohort are reported with zeros, up to the last
    month in which anybody bought.
    """
    lines = sold_lines(spark, tables_dir, "cstmr_id", "trn_date", "trn_line_ttl").where("cstmr_id is not null and trn_date is not null")
    monthly = lines.groupBy("cstmr_id", F.trunc("trn_date", "month").alias("month")).agg(F.sum("trn_line_ttl").alias("sales"))
    first = F.min("month").over(Window.partitionBy("cstmr_id"))

    def number(month: str):
        return F.year(month) * 12 + F.month(month)

    cells = (monthly.withColumn("cohort_month", first).withColumn("after", number("month") - number("cohort_month"))
             .groupBy("cohort_month", "after").agg(F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales")))
    cohorts = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("after", F.struct("active", "sales")))).alias("seen"),
        F.max(number("cohort_month") + F.col("after")).alias("last"))
    # One row for each cohort reaches this window.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(1))))
    months = cohorts.select("cohort_month", "seen", F.explode(F.sequence(F.lit(0), F.col("last") - number("cohort_month"))).alias("months_after"))
    then = F.try_element_at("seen", F.col("months_after"))
    return months.select(
        "cohort_month", "months_after", F.try_element_at("seen", F.lit(0))["active"].alias("customers"),
        F.coalesce(then["active"], F.lit(0)).cast("bigint").alias("active"),
        F.coalesce(then["sales"], F.lit(0)).cast(DEC).alias("sales_total"),
    ).select("cohort_month", "months_after", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"), "sales_total")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share a basket, with support, confidence and lift.

    An invoice is reduced to its set of products while it is grouped.  One count
    then serves all three figures: of pairs, of single products (paired with
    themselves) and of baskets (the pair of NULLs).
    """
    lines = sold_lines(spark, tables_dir, "trn_prd_id").where("trn_invc_id is not null and trn_prd_id is not null")
    baskets = lines.groupBy("trn_invc_id").agg(F.collect_set("trn_prd_id").alias("basket"))
    firsts = baskets.select("basket", F.explode(F.concat("basket", F.array(F.lit(None).cast("bigint")))).alias("a"))
    later = F.when(F.col("a").isNull(), F.array("a")).otherwise(F.filter("basket", lambda b: b >= F.col("a")))
    path = f"{run_folder(spark, 'baskets')}/counts"
    replace_table(firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), path)
    counts = spark.read.parquet(path)
    single = counts.where("a = b")
    total = counts.where("a is null").select(F.col("n").alias("baskets"))
    n, na, nb, every = F.col("pair_baskets"), F.col("baskets_a"), F.col("baskets_b"), F.col("baskets")
    return (counts.where("a < b").select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), F.col("n").alias("pair_baskets"))
            .join(single.select(F.col("a").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
            .join(single.select(F.col("a").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
            .join(F.broadcast(total), F.lit(True))
            .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b", (n / every).alias("support"),
                    (n / na).alias("confidence_ab"), (n / nb).alias("confidence_ba"),
                    (n.cast("double") * every / (na.cast("double") * nb)).alias("lift")))


def discount_campaign_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each discount campaign sold on its days in its product category.

    Campaigns are first spread over the category pairs that products really have, so
    that sales meet them on equal keys; a campaign without sales keeps its row.
    """
    kind = [F.lower(F.trim("prd_ctgry")).alias("ctgry"), F.lower(F.trim("prd_sub_ctgry")).alias("sub")]
    products = snap.snapshot_of(spark, tables_dir, PRODUCTS, ("prd_id", "prd_ctgry", "prd_sub_ctgry")).select("prd_id", *kind)
    lines = (sold_lines(spark, tables_dir, "trn_prd_id", "cstmr_id", "trn_date", "trn_dscnt", "trn_line_ttl").where("trn_date is not null")
             .groupBy("trn_prd_id", F.to_date("trn_date").alias("day"), "trn_dscnt", "cstmr_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("trn_line_ttl").alias("sales")))
    sold = lines.join(products, F.col("trn_prd_id") == F.col("prd_id"))
    campaigns = snap.snapshot_discounts(spark, tables_dir).select(*DISCOUNTS.columns)

    def covers(wanted: str, has: str):
        return F.col(wanted).isNull() | F.coalesce(F.lower(F.trim(wanted)) == F.col(has), F.lit(False))

    aimed = campaigns.join(products.select("ctgry", "sub").distinct(), covers("dscnt_ctgry", "ctgry") & covers("dscnt_sub_ctgry", "sub"))
    aimed = aimed.withColumnsRenamed({"ctgry": "_ctgry", "sub": "_sub"})
    on_day = (F.col("day") >= F.col("dscnt_start_date")) & (F.col("dscnt_end_date").isNull() | (F.col("day") <= F.col("dscnt_end_date")))
    covered = sold.join(aimed, F.col("ctgry").eqNullSafe(F.col("_ctgry")) & F.col("sub").eqNullSafe(F.col("_sub")) & on_day)
    given = F.col("trn_dscnt") == F.col("dscnt_value")
    totals = covered.groupBy(*DISCOUNTS.columns).agg(
        F.sum("lines").alias("eligible_lines"), F.sum(F.when(given, F.col("lines"))).alias("discounted_lines"),
        F.sum(F.when(given, F.col("sales"))).alias("discounted_sales"), F.count_distinct(F.when(given, F.col("cstmr_id"))).alias("customers"))
    found = totals.withColumnsRenamed({c: f"_{c}" for c in DISCOUNTS.columns})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DISCOUNTS.columns])
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("eligible_lines", "discounted_lines", "customers")]
    return campaigns.join(found, same, "left").select(
        *DISCOUNTS.columns, *counts[:2], F.coalesce("discounted_sales", F.lit(0)).cast(DEC).alias("discounted_sales"), counts[2])
