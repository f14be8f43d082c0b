"""The sales and weather mart: daily sales per store and product with the day's weather.

The plan aggregates the transaction snapshot to (period, store, product)
*before* any join.  Store and product joins are inner joins on keys that are
part of that grouping, so joining after aggregating drops exactly the
groups whose lines would have dropped out, and the join inputs shrink from
lines to groups.  The small dimension sides are broadcast by Spark's own
size-checked join selection (AQE), with a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.contracts import PRODUCTS, STORES, TRANSACTIONS
from martwright.functions.geo import coordinate_key, store_tier
from martwright.plans import snapshots as snap
from martwright.sources.files import replace_table
from martwright.sources.tables import run_folder

MART_COLUMNS = (
    "store_id", "store_city", "store_country", "store_tier", "product_id", "product_category",
    "temperature_avg", "precipitation", "sales_total", "quantity_total", "transaction_count",
)


def star_lines(tx: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines joined to their store and product; lines without both drop out."""
    s = stores.select("str_id", "str_city", "str_cntry", "str_emply_num", "str_lat", "str_lon")
    p = products.select(F.col("prd_id").alias("trn_prd_id"), "prd_ctgry")
    joined = tx.join(s, "str_id").join(p, "trn_prd_id")
    return joined.select(
        "trn_invc_id", "trn_line", "trn_date", "trn_qty", "trn_line_ttl", "str_id", "str_city",
        "str_cntry", "str_emply_num", "str_lat", "str_lon",
        F.col("trn_prd_id").alias("prd_id"), "prd_ctgry",
    )


def store_dimension(stores: DataFrame) -> DataFrame:
    """Stores with tier and rounded coordinate key."""
    return stores.select(
        F.col("str_id").alias("store_id"),
        F.col("str_city").alias("store_city"),
        F.col("str_cntry").alias("store_country"),
        store_tier("str_emply_num").alias("store_tier"),
        coordinate_key("str_lat").alias("lat4"),
        coordinate_key("str_lon").alias("lon4"),
    )


def sales_facts(tx: DataFrame, grain: str = "day") -> DataFrame:
    """Sales per (period, store, product) of dated current lines.

    ``grain="day"`` groups by the sale day; ``"timestamp"`` by the exact sale time.
    """
    if grain not in ("day", "timestamp"):
        raise ValueError(f"unknown grain {grain!r}")
    period = F.to_date("trn_date") if grain == "day" else F.col("trn_date")
    return (
        tx.where(F.col("trn_date").isNotNull())
        .groupBy(period.alias("period"), F.col("str_id").alias("store_id"),
                 F.col("trn_prd_id").alias("product_id"))
        .agg(
            F.sum("trn_line_ttl").cast("decimal(20,2)").alias("sales_total"),
            F.sum("trn_qty").cast("bigint").alias("quantity_total"),
            F.count_distinct("trn_invc_id").alias("transaction_count"),
        )
    )


def sales_weather_mart(tx: DataFrame, stores: DataFrame, products: DataFrame, weather: DataFrame,
                       grain: str = "day") -> DataFrame:
    """Daily (or per-instant) sales and weather per store and product of current lines."""
    return mart_of_facts(sales_facts(tx, grain), stores, products, weather, grain)


def mart_of_facts(facts: DataFrame, stores: DataFrame, products: DataFrame, weather: DataFrame, grain: str = "day") -> DataFrame:
    """The mart from sales per (period, store, product).

    ``weather`` has one row per (weather_date, lat4, lon4); it joins on the
    sale day and both rounded coordinates, and unmatched groups keep NULL
    weather.
    """
    dims = store_dimension(stores)
    prods = products.select(F.col("prd_id").alias("product_id"), F.col("prd_ctgry").alias("product_category"))
    w = weather.select(F.col("weather_date").alias("sale_day"), "lat4", "lon4", "temperature_avg", "precipitation")
    joined = (
        facts.join(dims, "store_id").join(prods, "product_id")
        .withColumn("sale_day", F.to_date("period"))
        .join(w, ["sale_day", "lat4", "lon4"], "left")
    )
    first = F.col("period").alias("weather_date" if grain == "day" else "sale_time")
    return joined.select(first, *MART_COLUMNS)


# Columns of each snapshot that the star join and the mart read.
LINE_COLUMNS = ("trn_invc_id", "trn_line", "trn_date", "trn_qty", "trn_line_ttl", "str_id", "trn_prd_id")
STORE_COLUMNS = ("str_id", "str_city", "str_cntry", "str_emply_num", "str_lat", "str_lon")
PRODUCT_COLUMNS = ("prd_id", "prd_ctgry")


def star_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The transaction, store and product snapshots restricted to what the star join reads."""
    return (
        snap.snapshot_of(spark, tables_dir, TRANSACTIONS, LINE_COLUMNS),
        snap.snapshot_of(spark, tables_dir, STORES, STORE_COLUMNS),
        snap.snapshot_of(spark, tables_dir, PRODUCTS, PRODUCT_COLUMNS),
    )


def mart_from_tables(spark: SparkSession, tables_dir: str, grain: str = "day") -> DataFrame:
    return sales_weather_mart(*star_inputs(spark, tables_dir), snap.current_weather(spark, tables_dir), grain)


def daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales and weather mart over a folder of raw tables."""
    return mart_from_tables(spark, tables_dir, "day")


def replaced_mart(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the table ``<warehouse>/mart`` in full with the daily mart and return what it holds.

    Without a ``warehouse`` the table goes to a new folder below the shared one.
    """
    path = f"{warehouse or run_folder(spark, 'mart')}/mart"
    replace_table(daily_mart(spark, tables_dir), path)
    return spark.read.parquet(path)


def instant_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart grouped by exact sale time; weather still joins on the sale's day."""
    return mart_from_tables(spark, tables_dir, "timestamp")
