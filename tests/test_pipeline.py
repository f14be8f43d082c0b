"""Reruns, retries, file round trips and the fetcher, on small made-up drops."""

import datetime as dt
import glob
import os
import tempfile
import urllib.error

import pytest

from martwright.contracts import CUSTOMERS
from martwright.sources.files import read_csv_by_header, read_csv_text, split_by_day, write_csv_batch
from tests.builders import STORE_COLUMNS, TX_COLUMNS, text_schema, tx_row

B1 = "transactions_2024-03-01_00-00-00"
B2 = "transactions_2024-03-02_00-00-00"
B3 = "transactions_2024-03-03_00-00-00"


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"martwright-{name}-")


@pytest.fixture()
def three_batches(spark):
    return spark.createDataFrame([
        tx_row("A", 1, 10, 1, "2024-03-01 09:00:00", 1, "1.00", B1),
        tx_row("B", 1, 10, 1, "2024-03-02 09:00:00", 1, "1.00", B2),
        tx_row("B", 1, 10, 1, "2024-03-02 09:00:00", 1, "1.00", B2),
        tx_row("C", 1, 10, 1, "2024-03-03 09:00:00", 1, "1.00", B3),
        tx_row("D", 1, 10, 1, "2024-03-03 09:00:00", 1, "1.00", "transactions_manual"),
    ], text_schema(TX_COLUMNS))


def test_csv_batch_round_trip_keeps_text_exactly(spark):
    # Made-up customers with awkward text.
    rows = [("1", "", " padded ", "a,b", 'say "hi"', "line\nbreak", "中文é", None, "x")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CUSTOMERS.columns))
    folder = write_csv_batch(df, fresh("csv"), "customers", dt.datetime(2024, 3, 15, 1, 2, 3))
    assert folder.endswith("customers_2024-03-15_01-02-03")
    back = read_csv_text(spark, folder, CUSTOMERS.columns).collect()
    assert [tuple(r) for r in back] == rows


def test_header_binding_survives_reordered_and_missing_columns(spark):
    root = fresh("glob")
    cols = ["a", "b", "c"]
    spark.createDataFrame([("1", "2", "3")], "a string, b string, c string").coalesce(1).write.option(
        "header", True).csv(f"{root}/one")
    spark.createDataFrame([("6", "5")], "c string, b string").coalesce(1).write.option(
        "header", True).csv(f"{root}/two")
    got = {tuple(r)[:3] for r in read_csv_by_header(spark, f"{root}/*/*.csv", cols).collect()}
    assert got == {("1", "2", "3"), (None, "5", "6")}


def test_day_split_writes_only_days_with_rows(spark):
    df = spark.createDataFrame([("x", dt.date(2024, 3, 1)), ("y", dt.date(2024, 3, 1)), ("z", dt.date(2024, 3, 3))],
                               "v string, day date")
    path = os.path.join(fresh("split"), "out")
    split_by_day(df, path)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{path}/day=*"))
    assert folders == ["day=2024-03-01", "day=2024-03-03"]
    assert spark.read.parquet(path).count() == 3
