"""The mart kept by day, the table written in full, and the check against a declared catalogue."""

import pytest
from pyspark.sql import functions as F

from martwright.plans import catalogue, mart, mart_days
from martwright.plans.reference_sql import reference_sql
from martwright.sources.tables import run_folder
from tests.builders import BATCH_2, STORE_COLUMNS, TX_COLUMNS, store_row, text_schema, tx_row
from tests.compare import assert_same, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("since", ["2024-12-01 00:00:00", "1999-01-01 00:00:00", "2999-01-01 00:00:00"])
def test_mart_kept_by_day_equals_the_full_mart(spark, duck, sf001, since):
    got = mart_days.mart_incremental_refresh(spark, sf001, since)
    assert_same(rows_of_spark(got.drop("rebuilt")), rows_of_duck(duck, reference_sql("sales_weather_mart")))


def test_only_touched_days_are_rebuilt(spark):
    """A correction moves a line to another day: both days are rebuilt, the third one is not.  All rows are made up."""
    stores = spark.createDataFrame([store_row(1, 60, "1.0", "2.0")], text_schema(STORE_COLUMNS)).selectExpr(
        "1L as str_id", "str_city", "str_cntry", "60 as str_emply_num", "str_lat", "str_lon")
    products = spark.createDataFrame([(5, "Coats")], "prd_id long, prd_ctgry string")
    weather = spark.createDataFrame([], "weather_date date, lat4 decimal(9,4), lon4 decimal(9,4), temperature_avg double, precipitation double")
    old = [tx_row("A", 1, 5, 1, "2024-03-01 10:00:00", 1, "10.00"), tx_row("B", 1, 5, 1, "2024-03-02 10:00:00", 1, "10.00")]
    new = [tx_row("A", 1, 5, 1, "2024-03-03 10:00:00", 2, "20.00", batch=BATCH_2)]
    store = run_folder(spark, "days-test")
    for load, rows in enumerate((old, new, [])):
        mart_days.load_batches(spark, store, load, spark.createDataFrame(rows, text_schema(TX_COLUMNS)), stores, products, weather)
    rows = {str(r.weather_date): (r.load, r.quantity_total) for r in mart_days.stored_mart(spark, store).collect()}
    assert rows == {"2024-03-02": (0, 1), "2024-03-03": (1, 2)}


def test_mart_table_is_replaced_in_full(spark, tiny, odd):
    warehouse = run_folder(spark, "mart-test")
    mart.replaced_mart(spark, tiny, warehouse)
    assert_same(rows_of_spark(mart.replaced_mart(spark, odd, warehouse)), rows_of_spark(mart.daily_mart(spark, odd)))


def test_declared_columns_are_counted_in_one_row(spark):
    """Made-up values around the edges of each declared type."""
    drop = spark.createDataFrame([("1", "1.005", "2024-02-29"), (" 07 ", "1000", "2023-02-29"), ("", " ", None), ("1.0", "-.5", "x")],
                                 "a string, b string, c string")
    declared = [("a", "INTEGER"), ("b", "NUMERIC(5,2)"), ("c", "DATE"), ("c", "CHAR(3)"), ("gone", "TIMESTAMP")]
    got = {(r.physical_name, r.type): (r.row_count, r.missing, r.mistyped) for r in catalogue.column_findings(drop, "t", declared).collect()}
    assert got == {("a", "INTEGER"): (4, 1, 1), ("b", "NUMERIC(5,2)"): (4, 0, 2), ("c", "DATE"): (4, 1, 2),
                   ("c", "CHAR(3)"): (4, 1, 0), ("gone", "TIMESTAMP"): (4, 4, 0)}


def test_every_declaration_of_a_drop_gets_one_row(spark, sf001):
    report = catalogue.catalogue_conformance_report(spark, sf001)
    entries = spark.read.parquet(f"{sf001}/table_catalogue.parquet").where(
        F.col("table_name").isin("transactions", "customers", "products", "stores", "employees", "discounts"))
    assert sorted(r.entry_id for r in report.collect()) == sorted(r.entry_id for r in entries.collect())
