"""Whitening against a plain eigendecomposition, odd vectors included."""

import numpy as np
import pytest

from martwright.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, x int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else list(v), "c", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(200, 9)) @ rng.normal(size=(9, 9))).tolist()
    good += [good[3]] * 50
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1e300] * 9, [0.5] * 4]
    rows = whitening.whiten(frame(spark, good + odd), most=5).toPandas()
    assert set(rows.vec_id) == set(range(len(good)))
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    shifted = fit - 1_000_000
    values, vectors = np.linalg.eigh(np.cov(shifted.T, bias=True))
    want = ((x - 1_000_000 - shifted.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :5]
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got) == pytest.approx(np.abs(want), abs=1e-9)
    assert np.abs(np.corrcoef(got.T, want.T)[range(5), range(5, 10)]) == pytest.approx(1)
    assert rows.explained[:5].tolist() == pytest.approx((values[::-1] / values.sum())[:5].tolist())
    assert rows.identity_error.max() < 1e-9 and set(rows.n) == {len(fit)}
    deviation = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(0))) for v in x]
    assert rows.groupby("vec_id").deviation.first().tolist() == deviation


def test_only_components_that_vary_count(spark):
    flat = [[float(i), 2.0 * i, 7.0] for i in range(20)]
    rows = whitening.whiten(frame(spark, flat)).toPandas()
    assert set(rows.component) == {1} and rows.explained[0] == pytest.approx(1)
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(frame(spark, [])).count() == 0


def test_a_huge_component_takes_part(spark):
    rows = whitening.whiten(frame(spark, [[0.0, 1.0], [2e7, 0.0], [1e15, 3.0]])).toPandas()
    assert set(rows.vec_id) == {0, 1, 2} and np.isfinite(rows.whitened).all()
    assert rows.deviation.isna().all()
