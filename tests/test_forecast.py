"""The forecast on made-up sales that depend on weekday and weather in a known way."""

import datetime as dt
import random

import pytest

from martwright.plans import forecast

LAST = dt.date(2024, 6, 30)


def test_weather_effects_are_recovered(spark):
    rng, history, expected = random.Random(3), [], []
    for store, degree, rain in ((1, 5.0, -2.0), (2, 0.0, 7.0)):
        for i in range(200):
            day, t, p = LAST - dt.timedelta(days=i), rng.uniform(0, 30), rng.uniform(0, 9)
            history.append((store, day, 100 + 10 * day.weekday() + degree * t + rain * p, t, p))
        for i in range(1, 15):
            day, t, p = LAST + dt.timedelta(days=i), rng.uniform(0, 30), rng.uniform(0, 9)
            expected.append((store, day, t, p, 100 + 10 * day.weekday() + degree * t + rain * p))
    history.append((3, LAST, 50.0, None, None))
    table = spark.createDataFrame(history, "str_id long, day date, sales double, temperature_avg double, precipitation double")
    ahead = spark.createDataFrame([r[:4] for r in expected], "str_id long, forecast_day date, temperature_avg double, precipitation double")
    got = {(r.str_id, r.forecast_day): r.forecast_sales for r in forecast.forecast(table, ahead, LAST, 14).collect()}
    assert {k: v for k, v in got.items() if k[0] < 3} == pytest.approx({(s, d): sales for s, d, _, _, sales in expected})
    assert [v for (s, _), v in got.items() if s == 3] == [50.0, 50.0]


def test_only_weather_issued_by_then_is_used(spark):
    rows = [(1, dt.datetime(2024, 6, 29), 1.0, 1.0), (2, dt.datetime(2024, 6, 30, 23), 2.0, 1.0), (3, dt.datetime(2024, 6, 30, 23, 30), None, 1.0),
            (4, dt.datetime(2024, 7, 1, 1), 4.0, 1.0)]
    outlook = spark.createDataFrame([(i, at, 10.0, 20.0, dt.date(2024, 7, 2), t, p) for i, at, t, p in rows],
                                    "outlook_id long, issued_at timestamp_ntz, latitude double, longitude double, weather_date date, temperature_avg double, precipitation double")
    stores = forecast.with_coordinate_key(spark.createDataFrame([(7, 10.0, 20.0)], "str_id long, a double, b double"), "a", "b")
    assert [tuple(r) for r in forecast.known_outlook(outlook, stores, LAST).collect()] == [(7, dt.date(2024, 7, 2), 2.0, 1.0)]


def test_every_store_has_a_forecast_and_an_error(spark, tiny):
    rows = forecast.store_sales_forecast(spark, tiny).collect()
    assert rows and len(rows) == 14 * len({r.str_id for r in rows})
    assert all(r.mean_error is not None for r in rows) and any(r.temperature_avg is not None for r in rows)
