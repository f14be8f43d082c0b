"""Hand-worked cases: quality rules, normalisers, the mart, weather payloads and the calendar."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from martwright.contracts import PRODUCTS, STORES, TRANSACTIONS, contracts_from_rules
from martwright.functions.geo import coordinate_key
from martwright.functions.parse import parse_whole
from martwright.operators.conform import cast_to_contract, conform, normalize
from martwright.plans import dates, mart
from martwright.plans import snapshots as snap
from martwright.sources.files import read_csv_by_header
from tests.builders import BATCH_1, BATCH_2, STORE_COLUMNS, TX_COLUMNS, store_row, text_schema, tx_row

RULES = {
    "global_formats": {"email": r"^[^@\s]+@[^@\s]+$", "phone_global": r"^[0-9+() .x-]+$"},
    "date_formats": ["yyyy-MM-dd", "dd/MM/yyyy"],
    "tables": [{
        "file_name": "people", "table_name": "people", "primary_key": ["id"],
        "fields": {
            "id": {"column_name": "ID", "type": "int", "not_null": True, "unique": True},
            "email": {"column_name": "Email", "type": "string", "not_null": True, "format": "email"},
            "gender": {"column_name": "Gender", "type": "string", "allowed_values": ["M", "F"]},
            "discount": {"column_name": "Discount", "type": "float", "min": 0, "max": 1},
            "phone": {"column_name": "Telephone", "type": "string", "format": "phone_global"},
            "born": {"column_name": "Date of Birth", "type": "date"},
        },
    }],
}

# Made-up people, including deliberately malformed values.
PEOPLE = [
    ("1", " Ann@Example.COM ", "F", "0.5", "+1 (555) 010-9999 x12", "2024-03-15"),
    ("2", "bob@example.com", "M", "1.5", None, "15/03/2024"),
    ("2", "not-an-email", "X", "-0.5", None, "2024-02-30"),
    (None, "", None, "abc", None, None),
    ("3", " ", "M", None, None, None),
]
PEOPLE_HEADERS = ["ID", "Email", "Gender", "Discount", "Telephone", "Date of Birth"]


@pytest.fixture(scope="module")
def people(spark):
    contract = contracts_from_rules(RULES)["people"]
    raw = spark.createDataFrame(PEOPLE, ", ".join(f"`{h}` string" for h in PEOPLE_HEADERS))
    return contract, conform(raw, contract)


def test_normalising_repairs_contacts_and_dates(people):
    contract, conformed = people
    rows = normalize(conformed, contract).collect()
    assert rows[0].email == "ann@example.com"
    assert rows[0].phone == "+1555010999912"
    assert [r.born for r in rows[:3]] == [dt.date(2024, 3, 15), dt.date(2024, 3, 15), None]
    again = normalize(normalize(conformed, contract), contract).collect()
    assert [r.email for r in again] == [r.email for r in rows]
    assert [r.phone for r in again] == [r.phone for r in rows]


def test_strict_cast_fails_and_lenient_cast_nulls(people):
    contract, conformed = people
    lenient = cast_to_contract(conformed, contract).collect()
    assert lenient[3].discount is None and lenient[0].discount == Decimal("0.5")
    with pytest.raises(PySparkException):
        cast_to_contract(conformed, contract, strict=True).collect()


@pytest.fixture(scope="module")
def mart_inputs(spark):
    tx = spark.createDataFrame([
        tx_row("A", 1, 10, 1, "2024-03-15 09:00:00", 1, "10.00", BATCH_1),
        tx_row("A", 1, 10, 1, "2024-03-15 09:00:00", 2, "20.00", BATCH_2),
        tx_row("A", 2, 10, 1, "2024-03-15 09:00:00", 1, "5.50", BATCH_1),
        tx_row("B", 1, 10, 1, "2024-03-15 17:30:00", 1, "4.50", BATCH_1),
        tx_row("C", 1, 11, 2, "2024-03-15 11:00:00", 3, "30.00", BATCH_1),
        tx_row("D", 1, 11, 3, "2024-03-16 12:00:00", 1, "-8.00", BATCH_1, trn_type="Return"),
        tx_row("E", 1, 99, 1, "2024-03-15 10:00:00", 1, "7.00", BATCH_1),
        tx_row("F", 1, 10, 9, "2024-03-15 10:00:00", 1, "7.00", BATCH_1),
    ], text_schema(TX_COLUMNS))
    stores = spark.createDataFrame([
        store_row(1, 50, "40.712800", "-74.006000"),
        store_row(2, 20, "39.904200", "116.407451"),
        store_row(3, None, "38.716700", "-9.133300"),
    ], text_schema(STORE_COLUMNS))
    products = spark.createDataFrame(
        [(str(p), "Cat", "Sub", None, None, None, None, None, None, None, None, "1.00", "products_2024-01-01_00-00-00/p.csv")
         for p in (10, 11)], text_schema([*PRODUCTS.columns, "src_file"]))
    weather = spark.createDataFrame([
        (dt.date(2024, 3, 15), Decimal("40.7128"), Decimal("-74.0060"), 10.0, 1.5),
        (dt.date(2024, 3, 15), Decimal("39.9042"), Decimal("116.4075"), 4.0, 0.0),
    ], "weather_date date, lat4 decimal(9,4), lon4 decimal(9,4), temperature_avg double, precipitation double")
    return (snap.snapshot(tx, TRANSACTIONS), snap.snapshot(stores, STORES), snap.snapshot(products, PRODUCTS), weather)


def test_mart_at_day_grain(mart_inputs):
    rows = mart.sales_weather_mart(*mart_inputs).collect()
    got = sorted((r.weather_date, r.store_id, r.store_tier, r.product_id, r.temperature_avg, r.precipitation,
                  r.sales_total, r.quantity_total, r.transaction_count) for r in rows)
    assert got == [
        (dt.date(2024, 3, 15), 1, "Large", 10, 10.0, 1.5, Decimal("30.00"), 4, 2),
        (dt.date(2024, 3, 15), 2, "Medium", 11, 4.0, 0.0, Decimal("30.00"), 3, 1),
        (dt.date(2024, 3, 16), 3, "Small", 11, None, None, Decimal("-8.00"), 1, 1),
    ]


def test_mart_at_timestamp_grain_splits_the_day(mart_inputs):
    rows = mart.sales_weather_mart(*mart_inputs, grain="timestamp").where("store_id = 1").collect()
    got = sorted((r.sale_time, r.sales_total, r.quantity_total, r.transaction_count) for r in rows)
    assert got == [
        (dt.datetime(2024, 3, 15, 9, 0), Decimal("25.50"), 3, 1),
        (dt.datetime(2024, 3, 15, 17, 30), Decimal("4.50"), 1, 1),
    ]


def test_weather_payload_reduces_with_null_hours(spark):
    # Made-up archive responses.
    fetches = spark.createDataFrame([
        (1, 1.0, 2.0, dt.date(2024, 3, 15), "c", "k", "UTC", 200,
         '{"hourly": {"temperature_2m": [8, null, 12], "rain": [0.5, 1.0], "showers": []}}', dt.datetime(2024, 3, 16)),
        (2, 1.0, 2.0, dt.date(2024, 3, 16), "c", "k", "UTC", 429, '{"error": true}', dt.datetime(2024, 3, 17)),
        (3, 1.0, 2.0, dt.date(2024, 3, 17), "c", "k", "UTC", 200, '{"latitude": 1.0}', dt.datetime(2024, 3, 18)),
        (4, 1.0, 2.0, dt.date(2024, 3, 18), "c", "k", "UTC", 200, None, dt.datetime(2024, 3, 19)),
    ], "fetch_id bigint, latitude double, longitude double, weather_date date, city string, country string, "
       "time_zone string, status_code int, body string, fetched_at timestamp_ntz")
    rows = snap.daily_weather(fetches).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.temperature_avg, r.rain, r.precipitation, r.showers, r.snowfall) == (10.0, 1.5, 1.5, None, None)


def test_calendar_and_fiscal_attributes(spark):
    days = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),),
                                  (dt.date(2024, 10, 1),), (dt.date(2024, 12, 30),)], "day date")
    got = {r.full_date: (r.day_of_week, r.day_in_year, r.week_in_year, r.is_last_day_in_month,
                         r.fiscal_month, r.fiscal_quarter, r.fiscal_year)
           for r in dates.date_dimension(days).collect()}
    assert got == {
        dt.date(2000, 1, 1): ("Saturday", 1, 52, False, 4, 2, 1999),
        dt.date(2024, 2, 29): ("Thursday", 60, 9, True, 5, 2, 2023),
        dt.date(2024, 3, 1): ("Friday", 61, 9, False, 6, 2, 2024),
        dt.date(2024, 10, 1): ("Tuesday", 275, 40, False, 1, 1, 2024),
        dt.date(2024, 12, 30): ("Monday", 365, 1, False, 3, 1, 2024),
    }


def test_default_calendar_span_has_10958_days(spark):
    assert dates.calendar_span(spark, "2000-01-01", "2029-12-31").count() == 10958


def test_padded_ids_match_and_bad_text_is_null(spark):
    tx = spark.createDataFrame([
        tx_row("A", 1, 10, "0017", "2024-03-15T09:00:00", 1, "1.00"),
        tx_row(" A ", 2, 10, "x", "2024-02-30 09:00:00", 1, "abc"),
    ], text_schema(TX_COLUMNS))
    rows = {r.trn_line: r for r in snap.snapshot(tx, TRANSACTIONS).collect()}
    assert rows[1].str_id == 17 and rows[1].trn_date is None
    assert rows[2].trn_invc_id == "A" and rows[2].str_id is None and rows[2].trn_line_ttl is None


def test_unstamped_rows_never_reach_a_snapshot(spark):
    tx = spark.createDataFrame([
        tx_row("A", 1, 10, 1, "2024-03-15 09:00:00", 1, "1.00", "transactions_manual"),
        tx_row("B", 1, 10, 1, "2024-03-15 09:00:00", 1, "1.00", BATCH_1),
        tx_row("B", 1, 10, 1, "2024-03-15 09:00:00", 5, "9.00", "transactions_manual"),
    ], text_schema(TX_COLUMNS))
    rows = snap.snapshot(tx, TRANSACTIONS).collect()
    assert [(r.trn_invc_id, r.trn_qty) for r in rows] == [("B", 1)]


def test_only_weather_series_are_read(spark, sf001):
    plan = snap.current_weather(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("time_zone" not in s and "status_code" in s for s in scans)


def test_mart_plan_has_no_python_or_cartesian_steps(spark, sf001):
    plan = mart.daily_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_wide_files_keep_every_column(spark, tmp_path):
    names = [f"c{i}" for i in range(60)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(60))) + "\n")
    (tmp_path / "narrow.csv").write_text("c41,c2\n7,8\n")
    rows = read_csv_by_header(spark, str(tmp_path / "*.csv"), ["c2", "c41"]).select("c2", "c41").collect()
    assert {tuple(r) for r in rows} == {("2", "41"), ("8", "7")}


def test_strict_typing_fails_whichever_columns_are_read(spark):
    rows = spark.createDataFrame([("x",) * len(STORES.columns)], ", ".join(f"{c} string" for c in STORES.columns))
    with pytest.raises(Exception, match="cannot read"):
        cast_to_contract(rows, STORES, strict=True).count()


def test_odd_numbers_become_null(spark):
    row = spark.createDataFrame([("17\n", "9999")], "n string, lat string").select(parse_whole("n"), coordinate_key("lat")).first()
    assert tuple(row) == (None, None)
