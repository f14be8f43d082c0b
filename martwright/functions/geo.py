"""Coordinate keys and store classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.parse import col_of

# Staff-count tiers of a store, checked in order: at least 50 staff is Large, at least 20 Medium.
DEFAULT_TIERS: tuple[tuple[int, str], ...] = ((50, "Large"), (20, "Medium"))
DEFAULT_TIER = "Small"


def exact_coordinate(c: Column | str) -> Column:
    """A coordinate as ``decimal(9,6)``.

    Doubles are converted through their shortest decimal text and rounded half
    away from zero, so a value that passed through 32-bit float lands on the
    same 6-decimal number as the store's text when they agree to 6 places.
    """
    return col_of(c).try_cast("decimal(9,6)")


def coordinate_key(c: Column | str, decimals: int = 4) -> Column:
    """Round an exact coordinate half away from zero (never half to even) to ``decimals`` places."""
    return F.round(exact_coordinate(c), decimals).cast(f"decimal({5 + decimals},{decimals})")


def store_tier(staff: Column | str, tiers: Sequence[tuple[int, str]] = DEFAULT_TIERS,
               default: str = DEFAULT_TIER) -> Column:
    """Classify by staff count; NULL or unparseable counts fall to ``default``."""
    s = col_of(staff)
    expr = None
    for bound, label in tiers:
        expr = F.when(s >= bound, label) if expr is None else expr.when(s >= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
