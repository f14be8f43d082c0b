"""The sales and weather mart kept by day: new transaction batches rebuild only the days they touch.

Lines are kept by sale day (see ``line_store``).  Each load adds the mart rows of
the days it touched, and a day's rows are those of its last load, so nothing is
deleted or rewritten, and a load that breaks off leaves the mart as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.contracts import PRODUCTS, RAW_TABLE, STORES, TRANSACTIONS
from martwright.functions.parse import leading_folder, stamp_time
from martwright.plans import line_store, mart
from martwright.plans import snapshots as snap
from martwright.sources.tables import read_table, run_folder

#: The columns that decide which version of a line is current, up to the last one the mart reads.
ORDER = TRANSACTIONS.columns[:max(map(TRANSACTIONS.columns.index, mart.LINE_COLUMNS)) + 1]


def load_batches(spark: SparkSession, store: str, load: int, raw: DataFrame, stores: DataFrame, products: DataFrame,
                 weather: DataFrame) -> None:
    """Bring the mart in ``store`` up to date with the batches in ``raw``, as load number ``load`` (from 0).

    Touched are the days of all rows in ``raw`` and the days that their invoice
    lines had before.  A later load without any stamped row writes nothing.
    """
    def build(lines: DataFrame) -> None:
        mart.sales_weather_mart(lines, stores, products, weather).write.mode("overwrite").parquet(f"{store}/mart/load={load}")

    line_store.add_lines(spark, store, load, snap.typed_batches(raw, TRANSACTIONS).select(*ORDER, "batch_id", "batch_time"), build)


def stored_mart(spark: SparkSession, store: str) -> DataFrame:
    """The mart as it stands, each row with the ``load`` that built its day."""
    current = line_store.of_last_load(spark.read.parquet(f"{store}/mart"), "weather_date", line_store.current_days(spark, store))
    return current.select("weather_date", *mart.MART_COLUMNS, "load")


def mart_incremental_refresh(spark: SparkSession, tables_dir: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """Build the mart from the batches stamped before ``since``, then load the later ones.

    ``rebuilt`` tells the days that the later batches touched.
    """
    store = run_folder(spark, "mart-days")
    raw = read_table(spark, tables_dir, RAW_TABLE["transactions"])
    is_new = stamp_time(leading_folder("src_file")) >= F.lit(since).cast("timestamp_ntz")
    others = (snap.snapshot_of(spark, tables_dir, STORES, mart.STORE_COLUMNS), snap.snapshot_of(spark, tables_dir, PRODUCTS, mart.PRODUCT_COLUMNS),
              snap.current_weather(spark, tables_dir))
    for load, rows in enumerate((raw.where(~is_new), raw.where(is_new))):
        load_batches(spark, store, load, rows, *others)
    return stored_mart(spark, store).withColumn("rebuilt", F.col("load") > 0).drop("load")
