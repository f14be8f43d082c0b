"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_VIEWS = ("raw_transactions", "raw_customers", "raw_products", "raw_stores", "raw_employees",
             "raw_discounts", "weather_fetches", "load_ledger")


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    for name in RAW_VIEWS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, duck_rows, limit=5):
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    assert not only_a and not only_b, (
        f"{len(spark_rows)} vs {len(duck_rows)} rows; only in Spark: {only_a[:limit]}; "
        f"only in DuckDB: {only_b[:limit]}"
    )
