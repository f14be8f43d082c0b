"""Cleansing jobs: conform each drop, report rule violations, normalise text and
write a cleaned batch under a run-stamped folder.

The violations are counted while the cleaned rows are written, in one scan of the
drop; no row is removed.  The report is written beside the cleaned
batch as a small Parquet table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.contracts import (
    CUSTOMERS,
    DISCOUNTS,
    EMPLOYEES,
    PRODUCTS,
    RAW_TABLE,
    STORES,
    TRANSACTIONS,
    Field,
    TableContract,
)
from martwright.functions.parse import parse_date, parse_number
from martwright.functions.text import normalize_email, normalize_phone
from martwright.operators.conform import cast_to_contract, conform, normalize, stringify
from martwright.operators.quality import format_violations, quality_report, report_while, required_violations
from martwright.sources.files import CSV_READ_OPTIONS, batch_folder_name, write_csv_batch
from martwright.sources.tables import read_table, run_folder


def cleanse(raw: DataFrame, contract: TableContract, out_root: str, run_time: dt.datetime,
            ) -> tuple[DataFrame, DataFrame]:
    """Check and normalise one table's drops; write the cleaned batch and its report.

    Returns (cleaned rows, quality report).  The cleaned batch is header CSV
    under ``<out_root>/<table>_<stamp>/``; the report is Parquet under
    ``<out_root>/quality/<table>_<stamp>/``.
    """
    stamp = batch_folder_name(contract.name, run_time)

    def write(rows: DataFrame) -> None:
        write_csv_batch(normalize(rows, contract), out_root, contract.name, run_time)

    conformed = conform(raw, contract, keep=("src_file",))
    report = report_while(conformed, contract, write)
    report.write.mode("overwrite").parquet(f"{out_root}/quality/{stamp}")
    schema = normalize(conformed, contract).schema
    cleaned = raw.sparkSession.read.options(**CSV_READ_OPTIONS).option("header", "true").schema(schema).csv(f"{out_root}/{stamp}")
    return cleaned, raw.sparkSession.read.parquet(f"{out_root}/quality/{stamp}")


def cleanse_table(spark: SparkSession, tables_dir: str, contract: TableContract,
                  run_time: dt.datetime | None = None) -> DataFrame:
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    out_root = run_folder(spark, "cleanse")
    cleaned, _ = cleanse(read_table(spark, tables_dir, RAW_TABLE[contract.name]), contract, out_root, run_time)
    return cleaned


def cleanse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_table(spark, tables_dir, TRANSACTIONS)


def cleanse_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_table(spark, tables_dir, CUSTOMERS)


def cleanse_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_table(spark, tables_dir, PRODUCTS)


def cleanse_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_table(spark, tables_dir, STORES)


def cleanse_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_table(spark, tables_dir, EMPLOYEES)


def cleanse_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_table(spark, tables_dir, DISCOUNTS)


# Reports and single checks.

def report_for(spark: SparkSession, tables_dir: str, contract: TableContract) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE[contract.name])
    return quality_report(conform(raw, contract), contract)


def customers_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_for(spark, tables_dir, CUSTOMERS)


def transactions_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_for(spark, tables_dir, TRANSACTIONS)


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (NULL or empty) values per column of the transaction drops, with the row count."""
    raw = read_table(spark, tables_dir, RAW_TABLE["transactions"])
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("total"),
                     *[required_violations(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"m{i}").cast("bigint").alias("missing"))
                      for i, c in enumerate(cols)])
    return counts.select(F.inline(pairs), F.col("total"))


def _single_rule_counts(spark: SparkSession, tables_dir: str,
                        checks: list[tuple[str, str, str, F.Column]]) -> DataFrame:
    """Run (table, field, rule, aggregate) checks, one aggregate per table, as a long table."""
    parts = []
    for table in dict.fromkeys(t for t, _, _, _ in checks):
        mine = [(f, r, a) for t, f, r, a in checks if t == table]
        counts = read_table(spark, tables_dir, table).agg(
            *[a.cast("bigint").alias(f"v{i}") for i, (_, _, a) in enumerate(mine)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(f).alias("field"),
                                  F.lit(r).alias("rule"), F.col(f"v{i}").alias("violations"))
                         for i, (f, r, _) in enumerate(mine)])
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus repeated raw values of the id columns that should be unique."""
    ids = [("raw_customers", "cstmr_id"), ("raw_products", "prd_id"),
           ("raw_stores", "str_id"), ("raw_employees", "emply_id")]
    checks = [(t, c, "unique", F.count(c) - F.count_distinct(c)) for t, c in ids]
    return _single_rule_counts(spark, tables_dir, checks).select(
        "table_name", "field", F.col("violations").alias("duplicates"))


def allowed_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the allowed lists: customer gender and transaction type."""
    checks = [
        ("raw_customers", "cstmr_gender", "allowed",
         F.count_if(F.col("cstmr_gender").isNotNull() & ~F.col("cstmr_gender").isin(*CUSTOMERS.field("cstmr_gender").allowed))),
        ("raw_transactions", "trn_type", "allowed",
         F.count_if(F.col("trn_type").isNotNull() & ~F.col("trn_type").isin(*TRANSACTIONS.field("trn_type").allowed))),
    ]
    return _single_rule_counts(spark, tables_dir, checks).select("field", "violations")


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values not matching their named format: customer e-mail and phone."""
    formats = CUSTOMERS.formats
    checks = [
        ("raw_customers", f.name, "format", format_violations(F.col(f.name), formats.get(f.format, f.format)))
        for f in CUSTOMERS.fields if f.format is not None
    ]
    return _single_rule_counts(spark, tables_dir, checks).select("field", "violations")


def range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values below 0 or above 1 of transaction discounts and discount rules, compared as numbers."""
    checks = []
    for table, f in (("raw_transactions", TRANSACTIONS.field("trn_dscnt")),
                     ("raw_discounts", DISCOUNTS.field("dscnt_value"))):
        checks.append((table, f.name, "min", F.count_if(parse_number(f.name) < F.lit(f.min))))
        checks.append((table, f.name, "max", F.count_if(parse_number(f.name) > F.lit(f.max))))
    return _single_rule_counts(spark, tables_dir, checks)


# Projections.

STORE_VIEW = TableContract(
    name="stores",
    fields=(
        Field("store_id", header="str_id"),
        Field("store_country", header="str_cntry"),
        Field("store_city", header="str_city"),
        Field("store_name", header="str_name"),
        Field("store_emp_num", header="str_emply_num"),
        Field("store_lat", header="str_lat"),
        Field("store_long", header="str_lon"),
        Field("store_region", header="region"),
    ),
)


def conformed_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store drops projected onto the serving layout: renamed by header, extras
    dropped, the absent region column as NULL text."""
    return conform(read_table(spark, tables_dir, RAW_TABLE["stores"]), STORE_VIEW)


def typed_transactions(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Transaction text cast to declared types; strict mode fails on the first bad value."""
    raw = read_table(spark, tables_dir, RAW_TABLE["transactions"])
    return cast_to_contract(conform(raw, TRANSACTIONS, keep=("src_file",)), TRANSACTIONS,
                            strict=strict, keep=("src_file",))


def lenient_typed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_transactions(spark, tables_dir, strict=False)


def stringified_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load-ledger column cast to text for staging."""
    return stringify(read_table(spark, tables_dir, "load_ledger"))


def email_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE["customers"])
    return raw.select("cstmr_id", "cstmr_email", normalize_email("cstmr_email").alias("email_norm"))


def phone_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE["customers"])
    return raw.select("cstmr_id", "cstmr_tel", normalize_phone("cstmr_tel").alias("tel_norm"))


def payment_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE["transactions"])
    return raw.select("trn_invc_id", "trn_line", "trn_pymnt_mthd", F.trim("trn_pymnt_mthd").alias("pay_trim"))


def birth_dates(spark: SparkSession, tables_dir: str, formats: tuple[str, ...] = CUSTOMERS.date_formats,
                ) -> DataFrame:
    raw = read_table(spark, tables_dir, RAW_TABLE["customers"])
    return raw.select("cstmr_id", "cstmr_birthdate", parse_date("cstmr_birthdate", formats).alias("birth_date"))

