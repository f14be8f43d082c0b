"""Column expressions that turn dropped text into typed values.

Every parser is lenient: text that does not fit the declared type becomes
NULL instead of failing the statement (``operators.conform.cast_to_contract``
adds the strict mode on top).  All of them trim leading and trailing spaces
first and are pure JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional sign, digits only (leading zeros allowed, so 0017 is 17).
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Plain decimal numbers: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Sale times as dropped: yyyy-MM-dd HH:mm:ss, nothing before or after.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A batch stamp inside a folder name: yyyy-MM-dd_HH-mm-ss.
STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}"

DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(col_of(c))


def parse_whole(c: Column | str, type_name: str = "bigint") -> Column:
    """Whole number (``bigint`` or ``int``); NULL when not a whole number or out of range."""
    t = trim_spaces(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Exact decimal; NULL when the text is not a plain number or does not fit."""
    t = trim_spaces(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast(f"decimal({precision},{scale})"))


def parse_number(c: Column | str) -> Column:
    """Any plain number as a wide decimal, for range rules; NULL when unparseable."""
    return parse_decimal(c, 38, 12)


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; impossible days and other layouts give NULL.

    The layout is checked by a pattern and the value by a cast to
    ``timestamp_ntz``, so the result never depends on the session time zone.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def parse_date(c: Column | str, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """The first format that parses the whole trimmed text as a real calendar day, else NULL."""
    t = trim_spaces(c)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def leading_folder(path: Column | str) -> Column:
    """The first path segment, e.g. ``transactions_2024-03-16_00-00-05`` of ``…/part-00000.csv``."""
    return F.substring_index(col_of(path), "/", 1)


def batch_of(path: Column | str, prefix: str) -> Column:
    """Batch name of a file: its leading folder when it is ``<prefix>_<stamp>`` with a
    valid stamp, else NULL.

    Built from substring and character checks only (no pattern matching),
    so it stays cheap even where Spark evaluates it more than once per row,
    as in a filter pushed below the projection that names it.
    """
    folder = leading_folder(path)
    named = folder.startswith(f"{prefix}_") & (F.length(folder) == len(prefix) + 20)
    return F.when(named & stamp_time(folder).isNotNull(), folder)


def stamp_time(name: Column | str, checked: bool = False) -> Column:
    """The ``yyyy-MM-dd_HH-mm-ss`` stamp at the end of a batch name as ``timestamp_ntz``;
    NULL if absent or not a real time (``2024-02-30`` is NULL).

    The last 19 characters must be digits except for ``- - _ - -`` at the
    separator positions: removing the digits must leave exactly ``--_--``,
    and the six fields at their fixed positions must read as integers, which
    together pin the layout.  The fields are assembled into a timestamp
    without parsing text or consulting the session time zone.
    ``checked=True`` skips the layout test for names already known to be
    batch names.
    """
    n = col_of(name)
    tail = F.substring(n, -19, 19)
    fields = [F.substring(tail, pos, size).try_cast("int")
              for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    ts = F.try_make_timestamp_ntz(*fields)
    if checked:
        return ts
    layout = (F.length(n) >= 19) & (F.translate(tail, "0123456789", "") == "--_--")
    return F.when(layout, ts)


def stamp_prefix(name: Column | str) -> Column:
    """Text before the stamp of a batch name, or before its last underscore when it has no stamp."""
    n = col_of(name)
    with_stamp = F.regexp_extract(n, f"^(.*)_{STAMP}$", 1)
    before_last = F.regexp_extract(n, r"^(.*)_[^_]*$", 1)
    return F.when(with_stamp != "", with_stamp).when(n.contains("_"), before_last).otherwise(n)


def first_stamped(path: Column | str, prefix: str) -> Column:
    """First ``<prefix>_<stamp>`` anywhere in a path, or the empty text when there is none."""
    return F.regexp_extract(col_of(path), f"{prefix}_{STAMP}", 0)
