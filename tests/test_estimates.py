"""Estimates and models checked against brute-force computations over the same rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from martwright.plans import mart, reports
from martwright.plans import snapshots as snap


def test_distinct_customer_estimates_within_bounds(spark, sf001):
    est = reports.approx_distinct_customers(spark, sf001)
    tx = snap.snapshot_transactions(spark, sf001).where(F.col("trn_date").isNotNull())
    exact = tx.groupBy("str_id", F.trunc("trn_date", "month").alias("sale_month")).agg(
        F.count_distinct("cstmr_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    e = exact.withColumnsRenamed({"str_id": "s", "sale_month": "m"})
    cond = est["str_id"].eqNullSafe(e["s"]) & (est["sale_month"] == e["m"])
    rows = est.join(e, cond, "full").collect()
    assert rows
    errors = []
    for r in rows:
        assert r.lines == r.n
        if r.exact <= 100:
            assert abs(r.customers_est - r.exact) <= 2
        else:
            errors.append(abs(r.customers_est - r.exact) / r.exact)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_basket_quantiles_are_actual_values_of_the_right_rank(spark, sf001):
    got = {r.str_id: r for r in reports.approx_basket_quantiles(spark, sf001).collect()}
    values = reports.invoice_values(snap.snapshot_transactions(spark, sf001)).collect()
    by_store = {}
    for v in values:
        by_store.setdefault(v.str_id, []).append(None if v.value is None else float(v.value))
    assert set(got) == set(by_store)
    for store, vals in by_store.items():
        r = got[store]
        assert r.invoices == len(vals)
        present = sorted(x for x in vals if x is not None)
        n = len(present)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(present) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_cover_every_large_product(spark, sf001):
    got = {r.trn_prd_id: r.lines_est for r in reports.approx_top_products(spark, sf001).collect()}
    tx = snap.snapshot_transactions(spark, sf001)
    total = tx.count()
    exact = {r.trn_prd_id: r["count"] for r in tx.where("trn_prd_id IS NOT NULL").groupBy("trn_prd_id").count().collect()}
    assert len(got) <= 20
    assert all(p in got for p, n in exact.items() if n > 0.01 * total)
    assert all(exact[p] >= 0.005 * total and abs(est - exact[p]) <= 0.001 * total for p, est in got.items())


def test_regression_matches_least_squares(spark, sf001):
    got = {r.store_tier: r for r in reports.weather_sales_regression(spark, sf001).collect()}
    days = reports.store_days(mart.daily_mart(spark, sf001)).where(
        "temperature_avg IS NOT NULL AND precipitation IS NOT NULL").collect()
    for tier in {d.store_tier for d in days}:
        obs = [d for d in days if d.store_tier == tier]
        x = np.array([[1.0, d.temperature_avg, d.precipitation] for d in obs])
        y = np.array([float(d.sales) for d in obs])
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        r = got[tier]
        assert r.n == len(obs)
        assert np.allclose([r.intercept, r.b_temp, r.b_precip], coef, rtol=1e-6, atol=1e-6)
        resid = y - x @ coef
        assert math.isclose(r.r2, 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-6)


def test_forecast_repeats_recent_weekday_means(spark, sf001):
    series = reports.store_daily_series(spark, sf001)
    last = series.agg(F.max("day")).first()[0]
    fc = reports.store_sales_forecast(spark, sf001, history_weeks=8).collect()
    hist = series.where(F.col("day") > F.date_sub(F.lit(last), 56)).collect()
    assert fc
    for r in fc[:50]:
        same = [float(h.sales_total) for h in hist if h.str_id == r.str_id and h.day.weekday() == r.forecast_day.weekday()]
        assert math.isclose(r.forecast_sales, sum(same) / len(same), rel_tol=1e-9)
        assert r.history_days == len(same)
