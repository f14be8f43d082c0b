"""Calendar and fiscal attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.parse import col_of

FISCAL_MONTH_START = 10  # fiscal month 1 is October
FISCAL_YEAR_START = 3  # the fiscal year number changes in March

CALENDAR_COLUMNS = (
    "date_key", "day_of_week", "weekday_indicator", "holiday_indicator", "day_in_month",
    "day_in_year", "week_in_year", "is_last_day_in_month", "calendar_month",
    "calendar_month_name", "calendar_quarter", "calendar_year",
)
FISCAL_COLUMNS = ("fiscal_month", "fiscal_quarter", "fiscal_year")


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """The 12 calendar attributes of a day, keyed by output column name."""
    d = col_of(day)
    return {
        "date_key": F.date_format(d, "yyyyMMdd").cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
        "weekday_indicator": F.when(F.weekday(d) >= 5, "Weekend").otherwise("Weekday"),
        "holiday_indicator": F.lit("Non-Holiday"),
        "day_in_month": F.dayofmonth(d),
        "day_in_year": F.dayofyear(d),
        "week_in_year": F.weekofyear(d),
        "is_last_day_in_month": F.last_day(d) == d,
        "calendar_month": F.month(d),
        "calendar_month_name": F.date_format(d, "MMMM"),
        "calendar_quarter": F.quarter(d),
        "calendar_year": F.year(d),
    }


def fiscal_attributes(day: Column | str, fiscal_month_start: int = FISCAL_MONTH_START,
                      fiscal_year_start: int = FISCAL_YEAR_START) -> dict[str, Column]:
    """Fiscal month, quarter and year of a day.

    The month counts from ``fiscal_month_start``; the year number follows the
    calendar year from ``fiscal_year_start`` on and is one less before it.
    """
    d = col_of(day)
    fiscal_month = (F.pmod(F.month(d) - F.lit(fiscal_month_start), F.lit(12)) + 1).cast("int")
    return {
        "fiscal_month": fiscal_month,
        "fiscal_quarter": (F.floor((fiscal_month - 1) / 3) + 1).cast("int"),
        "fiscal_year": F.when(F.month(d) >= fiscal_year_start, F.year(d)).otherwise(F.year(d) - 1),
    }
