"""Sale-day bounds, gap-free day spines and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.contracts import RAW_TABLE
from martwright.functions.calendar import (
    CALENDAR_COLUMNS,
    FISCAL_COLUMNS,
    FISCAL_MONTH_START,
    FISCAL_YEAR_START,
    calendar_attributes,
    fiscal_attributes,
)
from martwright.functions.parse import parse_timestamp
from martwright.sources.tables import read_table


def sale_days(raw_tx: DataFrame) -> DataFrame:
    """The day of every parseable sale time in the drops (one row per dated row)."""
    return raw_tx.select(F.to_date(parse_timestamp("trn_date")).alias("day")).where(F.col("day").isNotNull())


def bounds(raw_tx: DataFrame) -> DataFrame:
    """One row: first and last sale day and the number of dated rows."""
    ts = raw_tx.select(parse_timestamp("trn_date").alias("t"))
    return ts.agg(F.to_date(F.min("t")).alias("first_day"), F.to_date(F.max("t")).alias("last_day"),
                  F.count("t").alias("dated_rows"))


def spine(first_last: DataFrame) -> DataFrame:
    """Every day from ``first_day`` to ``last_day`` inclusive (one input row per range)."""
    return first_last.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))


def day_spine(raw_tx: DataFrame) -> DataFrame:
    """All days of the sale span with ``day_has_sales``."""
    with_sales = sale_days(raw_tx).distinct().withColumn("day_has_sales", F.lit(True))
    return (spine(bounds(raw_tx)).join(with_sales, "day", "left")
            .select("day", F.coalesce("day_has_sales", F.lit(False)).alias("day_has_sales")))


def date_dimension(days: DataFrame, fiscal_month_start: int = FISCAL_MONTH_START,
                   fiscal_year_start: int = FISCAL_YEAR_START) -> DataFrame:
    """The 16-column date dimension of a column ``day`` of dates."""
    cal = calendar_attributes("day")
    fis = fiscal_attributes("day", fiscal_month_start, fiscal_year_start)
    return days.select(
        cal["date_key"].alias("date_key"), F.col("day").alias("full_date"),
        *[cal[c].alias(c) for c in CALENDAR_COLUMNS if c != "date_key"],
        *[fis[c].alias(c) for c in FISCAL_COLUMNS],
    )


def calendar_span(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Days of a fixed inclusive range, e.g. ``2000-01-01`` to ``2029-12-31`` (10,958 days)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))


# Jobs over a folder of raw tables.

def _raw_tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TABLE["transactions"])


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounds(_raw_tx(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_spine(_raw_tx(spark, tables_dir))


def day_of_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    day = F.to_date(parse_timestamp("trn_date"))
    return _raw_tx(spark, tables_dir).select(
        "trn_invc_id", "trn_line", "trn_date", day.alias("sale_day"),
        F.date_format(day, "yyyy-MM-dd").alias("sale_day_text"))


def calendar_of_sale_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = sale_days(_raw_tx(spark, tables_dir)).distinct()
    cal = calendar_attributes("day")
    return days.select(F.col("day").alias("full_date"), *[cal[c].alias(c) for c in CALENDAR_COLUMNS])


def fiscal_of_sale_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = sale_days(_raw_tx(spark, tables_dir)).distinct()
    fis = fiscal_attributes("day")
    return days.select(F.col("day").alias("full_date"), *[fis[c].alias(c) for c in FISCAL_COLUMNS])


def sale_span_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full date dimension over every day of the sale span."""
    return date_dimension(spine(bounds(_raw_tx(spark, tables_dir))))
