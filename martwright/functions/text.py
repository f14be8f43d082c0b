"""Normalisers for contact fields.  Each is idempotent: applying it twice changes nothing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.parse import col_of


def normalize_email(c: Column | str) -> Column:
    """Trim spaces, then lower-case.  No other repair: ``a at b`` stays as it is."""
    return F.lower(F.trim(col_of(c)))


def normalize_phone(c: Column | str) -> Column:
    """Keep ASCII digits and every ``+``; extension digits join the number."""
    return F.regexp_replace(col_of(c), "[^0-9+]", "")
