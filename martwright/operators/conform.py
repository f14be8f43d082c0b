"""Projecting drops onto contracts: conform, normalise, type and stringify.

Each function is one ``select`` over the input, so Catalyst collapses them
into a single projection next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.contracts import Field, TableContract
from martwright.functions.parse import (
    parse_date,
    parse_decimal,
    parse_timestamp,
    parse_whole,
    trim_spaces,
)
from martwright.functions.text import normalize_email, normalize_phone


def conform(df: DataFrame, contract: TableContract, keep: Sequence[str] = ()) -> DataFrame:
    """Rename by exact, case-sensitive header; order as the contract; drop extras.

    A contract column whose header is absent from the drop becomes NULL
    text.  Columns named in ``keep`` (for example ``src_file``) ride along
    at the end when present.
    """
    present = set(df.columns)
    cols = [
        (F.col(f"`{f.source}`") if f.source in present else F.lit(None).cast("string")).alias(f.name)
        for f in contract.fields
    ]
    cols += [F.col(k) for k in keep if k in present]
    return df.select(*cols)


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to text under the same name and order (NULL stays NULL)."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def normalized_column(f: Field, contract: TableContract) -> Column:
    """Cleansed value of a field: e-mails trimmed and lower-cased, phones reduced to
    digits and plus, dates parsed by the contract's formats, other text trimmed."""
    c = F.col(f.name)
    if f.format == "email":
        return normalize_email(c)
    if f.format == "phone_global":
        return normalize_phone(c)
    if f.type == "date":
        return parse_date(c, contract.date_formats)
    return trim_spaces(c)


def normalize(df: DataFrame, contract: TableContract, keep: Sequence[str] = ("src_file",)) -> DataFrame:
    """Cleanse a conformed drop; one output row per input row."""
    cols = [normalized_column(f, contract).alias(f.name) for f in contract.fields]
    cols += [F.col(k) for k in keep if k in df.columns]
    return df.select(*cols)


def typed_column(f: Field, contract: TableContract) -> Column:
    """Value of a field in its declared type; unparseable text becomes NULL."""
    if f.type in ("bigint", "int"):
        return parse_whole(f.name, f.type)
    if f.type.startswith("decimal"):
        p, s = f.type[len("decimal("):-1].split(",")
        return parse_decimal(f.name, int(p), int(s))
    if f.type == "timestamp":
        return parse_timestamp(f.name)
    if f.type == "date":
        return parse_date(f.name, contract.date_formats)
    return normalized_column(f, contract)


def cast_to_contract(df: DataFrame, contract: TableContract, strict: bool = False,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Type a conformed text drop by its contract.

    Lenient mode turns unparseable non-null text into NULL.  Strict mode
    fails the job at the first such value, whichever columns are read of the
    result: the check is a filter on whole rows.  NULL input stays NULL in both
    modes.
    """
    cols, readable = [], F.lit(True)
    for f in contract.fields:
        typed = typed_column(f, contract)
        if strict and f.type != "string":
            bad = F.col(f.name).isNotNull() & typed.isNull()
            message = F.concat(F.lit(f"{contract.name}.{f.name}: cannot read "),
                               F.col(f.name), F.lit(f" as {f.type}"))
            readable = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(readable)
        cols.append(typed.alias(f.name))
    cols += [F.col(k) for k in keep if k in df.columns]
    return (df.where(readable) if strict else df).select(*cols)
