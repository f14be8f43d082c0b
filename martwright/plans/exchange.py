"""File exchange jobs: cleaned CSV batches, appends, replacements and day folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.contracts import CUSTOMERS, RAW_TABLE, TRANSACTIONS
from martwright.functions.parse import batch_of, parse_timestamp, stamp_time
from martwright.operators.conform import conform, normalize
from martwright.plans import snapshots as snap
from martwright.sources.files import (
    append_table,
    optional_input,
    read_csv_text,
    replace_table,
    split_by_day,
    write_csv_batch,
)
from martwright.sources.tables import read_table, run_folder


def csv_batch_sink(spark: SparkSession, tables_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Cleansed customers written as a header CSV batch and read back as text."""
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    raw = read_table(spark, tables_dir, RAW_TABLE["customers"])
    cleaned = normalize(conform(raw, CUSTOMERS, keep=("src_file",)), CUSTOMERS)
    folder = write_csv_batch(cleaned, run_folder(spark, "csv-sink"), CUSTOMERS.name, run_time)
    return read_csv_text(spark, folder, [*CUSTOMERS.columns, "src_file"])


def ranked_batches(df: DataFrame, prefix: str) -> DataFrame:
    """Distinct stamped batches of a drop numbered 1, 2, … in stamp order.

    The window runs over the distinct batch names only, one row per batch.
    """
    batches = df.select(batch_of("src_file", prefix).alias("batch_id")).where(F.col("batch_id").isNotNull()).distinct()
    order = Window.orderBy(stamp_time("batch_id"), "batch_id")
    return batches.withColumn("batch_rank", F.row_number().over(order))


def append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest, then the second earliest customers batch appended to a new table, read back."""
    raw = read_table(spark, tables_dir, RAW_TABLE["customers"]).withColumn(
        "batch_id", batch_of("src_file", CUSTOMERS.prefix))
    ranks = ranked_batches(raw, CUSTOMERS.prefix)
    path = f"{run_folder(spark, 'append')}/customers"
    for rank in (1, 2):
        batch = raw.join(ranks.where(F.col("batch_rank") == rank), "batch_id", "left_semi")
        append_table(batch.select(*CUSTOMERS.columns, "src_file"), path)
    return spark.read.parquet(path)


def replace_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store snapshot, replace it with the stores that have a latitude, read back."""
    stores = snap.snapshot_stores(spark, tables_dir)
    path = f"{run_folder(spark, 'replace')}/stores"
    replace_table(stores, path)
    # The replacement is computed from the drops, never from the table it overwrites.
    replace_table(stores.where(F.col("str_lat").isNotNull()), path)
    return spark.read.parquet(path)


def split_transactions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions written into one folder per sale day and read back with ``day``."""
    raw = read_table(spark, tables_dir, RAW_TABLE["transactions"])
    dated = raw.select(*TRANSACTIONS.columns, F.to_date(parse_timestamp("trn_date")).alias("day")).where(
        F.col("day").isNotNull())
    path = f"{run_folder(spark, 'split')}/transactions_by_day"
    split_by_day(dated, path, "day")
    return spark.read.parquet(path).select(*TRANSACTIONS.columns, F.col("day").cast("date").alias("day"))


def optional_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the transaction and customer drops that exist and have rows.

    A missing or empty input is skipped; any other read error fails the job.
    """
    counts = []
    for name in (RAW_TABLE["transactions"], RAW_TABLE["customers"]):
        df = optional_input(read_table, spark, tables_dir, name)
        if df is not None:
            counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"))
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
