"""Typed current snapshots: the latest version of every key across all batches.

A row's batch is the leading folder of its file, ``<table>_<yyyy-MM-dd_HH-mm-ss>``;
rows of files without such a stamp are never part of a snapshot.  Within a
key the latest batch wins, and rows of the same batch are ordered by their
typed columns in table order (NULLs lowest), so the result is independent of
file and row order.  Snapshots are lazy plans: nothing is materialised
unless a later step reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.contracts import CUSTOMERS, DISCOUNTS, EMPLOYEES, PRODUCTS, RAW_TABLE, STORES, TRANSACTIONS, TableContract
from martwright.functions.geo import coordinate_key
from martwright.functions.parse import leading_folder, stamp_time
from martwright.functions.weather import HOURLY_SERIES, daily_values, parse_payload
from martwright.operators.conform import conform, typed_column
from martwright.operators.dedup import distinct_latest, latest_per_key
from martwright.sources.tables import read_table


def typed_batches(raw: DataFrame, contract: TableContract, stamped_only: bool = True) -> DataFrame:
    """Rows of a drop, normalised and typed, with ``batch_id`` and ``batch_time``.

    The leading folder is projected once as a column and the stamp is read
    from that column, so the batch test is not repeated inside every
    expression that uses it.  With ``stamped_only`` rows of unstamped files
    are removed; otherwise they are kept with NULL ``batch_time``.
    """
    conformed = conform(raw, contract, keep=("src_file",))
    typed = conformed.select(*[typed_column(f, contract).alias(f.name) for f in contract.fields],
                             leading_folder("src_file").alias("_folder"))
    named = F.col("_folder").startswith(f"{contract.prefix}_") & (F.length("_folder") == len(contract.prefix) + 20)
    typed = typed.withColumn("batch_time", F.when(named, stamp_time("_folder")))
    typed = typed.select(*contract.columns, F.when(F.col("batch_time").isNotNull(), F.col("_folder")).alias("batch_id"),
                         "batch_time")
    return typed.where(F.col("batch_time").isNotNull()) if stamped_only else typed


def snapshot(raw: DataFrame, contract: TableContract, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest typed row per contract key; a table without a key keeps one row per
    distinct business content, carrying its latest batch.

    Rows of unstamped files take part with a NULL batch time, which orders
    lowest: they can only be kept for a key that has no stamped row at all,
    and such keys are removed from the result.  Filtering after the
    reduction rather than before it is the same result, and the stamp is
    parsed once per row instead of once in the filter and again in the
    projection.

    ``columns`` restricts a keyed snapshot to the columns a caller reads.
    Rows are ordered by batch time and then by the columns in table order,
    so the kept row's first k columns are the greatest of those k columns
    alone: only the columns up to the last one requested take part, and
    the scan reads nothing beyond them.
    """
    typed = typed_batches(raw, contract, stamped_only=False)
    if contract.key:
        order = list(contract.columns)
        if columns is not None:
            last = max(order.index(c) for c in [*contract.key, *columns])
            order = order[:last + 1]
            typed = typed.select(*order, "batch_id", "batch_time")
        latest = latest_per_key(typed, contract.key, ["batch_time", *order, "batch_id"])
    else:
        latest = distinct_latest(typed, contract.columns, ["batch_time", "batch_id"]).select(
            *contract.columns, "batch_id", "batch_time")
    return latest.where(F.col("batch_time").isNotNull())


def snapshot_of(spark: SparkSession, tables_dir: str, contract: TableContract,
                columns: Sequence[str] | None = None) -> DataFrame:
    return snapshot(read_table(spark, tables_dir, RAW_TABLE[contract.name]), contract, columns)


def parsed_payloads(fetches: DataFrame) -> DataFrame:
    """Each fetch with ``has_hourly`` and its four hourly series (NULL when absent)."""
    parsed = fetches.withColumn("_p", parse_payload("body"))
    return parsed.select(
        "*",
        F.coalesce(F.col("_p.hourly").isNotNull(), F.lit(False)).alias("has_hourly"),
        *[F.col(f"_p.hourly.{s}").alias(s) for s in HOURLY_SERIES],
    ).drop("_p")


def daily_weather(fetches: DataFrame) -> DataFrame:
    """Daily values of every good response (status 200 with an ``hourly`` object)."""
    parsed = parsed_payloads(fetches).where((F.col("status_code") == 200) & F.col("has_hourly"))
    hourly = F.struct(*[F.col(s) for s in HOURLY_SERIES])
    values = daily_values(hourly)
    return parsed.select("fetch_id", "weather_date", "latitude", "longitude", "city", "country",
                         "fetched_at", *[v.alias(k) for k, v in values.items()])


WEATHER_VALUES = ("temperature_avg", "precipitation", "rain", "showers", "snowfall")


def weather_snapshot(fetches: DataFrame) -> DataFrame:
    """Current daily weather per (day, lat4, lon4) from the latest good fetch
    (by ``fetched_at``, then ``fetch_id``)."""
    daily = daily_weather(fetches).select(
        "weather_date",
        coordinate_key("latitude").alias("lat4"),
        coordinate_key("longitude").alias("lon4"),
        "fetched_at", "fetch_id", "city", "country", *WEATHER_VALUES,
    )
    latest = latest_per_key(daily, ["weather_date", "lat4", "lon4"], ["fetched_at", "fetch_id"])
    return latest.select("weather_date", "lat4", "lon4", "city", "country", *WEATHER_VALUES)


# Jobs over a folder of raw tables.

def snapshot_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_of(spark, tables_dir, TRANSACTIONS)


def snapshot_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_of(spark, tables_dir, CUSTOMERS)


def snapshot_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_of(spark, tables_dir, PRODUCTS)


def snapshot_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_of(spark, tables_dir, STORES)


def snapshot_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_of(spark, tables_dir, EMPLOYEES)


def snapshot_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_of(spark, tables_dir, DISCOUNTS)


def current_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_snapshot(read_table(spark, tables_dir, "weather_fetches"))


def payload_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch's parsed hourly series."""
    return parsed_payloads(read_table(spark, tables_dir, "weather_fetches")).select(
        "fetch_id", "has_hourly", *HOURLY_SERIES)


def daily_weather_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily values per good fetch."""
    return daily_weather(read_table(spark, tables_dir, "weather_fetches")).select(
        "fetch_id", "weather_date", "latitude", "longitude", *WEATHER_VALUES)
