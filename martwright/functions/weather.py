"""Parsing and reducing hourly weather archive responses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from martwright.functions.parse import col_of

# The four hourly series a response carries under "hourly".
HOURLY_SERIES = ("temperature_2m", "rain", "showers", "snowfall")

PAYLOAD_SCHEMA = StructType([
    StructField("hourly", StructType([
        StructField(name, ArrayType(DoubleType(), containsNull=True)) for name in HOURLY_SERIES
    ])),
])


def parse_payload(body: Column | str) -> Column:
    """Parse a response body; NULL for NULL or malformed bodies, ``hourly`` NULL when absent."""
    return F.from_json(col_of(body), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})


def _present(series: Column) -> Column:
    return F.filter(series, lambda x: x.isNotNull())


def series_sum(series: Column) -> Column:
    """Sum of the non-null hours; NULL when the series is absent, empty or all null."""
    vals = _present(series)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total)


def series_mean(series: Column) -> Column:
    """Mean of the non-null hours; NULL when the series is absent, empty or all null."""
    vals = _present(series)
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n)


def daily_values(hourly: Column) -> dict[str, Column]:
    """Daily weather from a parsed ``hourly`` struct: mean temperature and summed precipitation.

    ``precipitation`` is the rain sum alone; showers and snowfall are kept
    apart and not added to it.
    """
    rain = series_sum(hourly["rain"])
    return {
        "temperature_avg": series_mean(hourly["temperature_2m"]),
        "precipitation": rain,
        "rain": rain,
        "showers": series_sum(hourly["showers"]),
        "snowfall": series_sum(hourly["snowfall"]),
    }
