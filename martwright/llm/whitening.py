"""Whiten vectors: uncorrelated components of unit variance, largest variance first.

The scatter of the distinct vectors is summed across partitions.  Its pivoted
Cholesky factor is then turned until its columns are orthogonal: their squared
lengths are the variances and their directions the components, without ever
squaring the factor again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.work import written
from martwright.sources.tables import read_table

LARGEST_LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """The distinct vectors' count and sums, and the directions, variances and shares of the components."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Whole vectors less their mean; whole numbers are subtracted first, so nothing cancels."""
    middle = [s // n for s in sums]
    return (x - np.array(middle, np.int64)) - np.array([(s - m * n) / n for s, m in zip(sums, middle)])


def whole_vectors(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``: every component times ``scale``, rounded down, plus ``shift``.

    Vectors that are NULL, empty or hold a NULL, non-finite or (beyond 2**61 once
    scaled) unrepresentable component are left out, as are those of another length than
    most (the longer one, if two are as frequent).
    """
    scaled = F.transform("embedding", lambda c: c.cast("double") * scale)
    usable = F.forall("_scaled", lambda c: F.coalesce(F.abs(c) < 2.0**61, F.lit(False)))
    whole = (vectors.select("vec_id", scaled.alias("_scaled")).where((F.size("_scaled") > 0) & usable)
             .select("vec_id", F.transform("_scaled", lambda c: F.floor(c) + shift).alias("x")))
    length = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (length.length if length else 0))


def summed_products(fit: DataFrame, rows_of, width: int) -> np.ndarray:
    """The sum over all vectors of the products of every two entries of ``rows_of(x)``, which has ``width`` columns."""
    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = rows_of(np.stack(batch["x"]))
                total += rows.T @ rows
        yield pd.DataFrame({"at": range(width), "row": list(total)})

    def add(group):
        return pd.DataFrame({"at": group["at"][:1], "row": [np.sum(np.stack(group["row"]), axis=0)]})

    rows = fit.select("x").mapInPandas(multiply, "at int, row array<double>").groupBy("at").applyInPandas(add, "at int, row array<double>")
    return np.array([r.row for r in sorted(rows.collect(), key=lambda r: r.at)])


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """``g``, triangular but for the order of its rows, with ``g @ g.T == v`` and as many columns as ``v`` has rank."""
    left, g = np.diag(v).copy(), np.zeros_like(v)
    least = len(v) * np.finfo(float).eps * left.max(initial=0)
    for k in range(len(v)):
        pivot = left.argmax()
        if left[pivot] <= least:
            return g[:, :k]
        g[:, k] = (v[:, pivot] - g[:, :k] @ g[pivot, :k]) / np.sqrt(left[pivot])
        left -= g[:, k] ** 2
        left[pivot] = 0
    return g


def orthogonal_columns(g: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Turn pairs of columns until all are orthogonal (one-sided Jacobi), half of all columns against the other half at once."""
    width = g.shape[1]
    g = np.pad(g, ((0, 0), (0, width % 2)))
    order = np.arange(g.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            i, j = order[:len(order) // 2], order[len(order) // 2:][::-1]
            a, b = g[:, i], g[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            lengths = np.sqrt(aa * bb)
            turn = np.abs(ab) > np.finfo(float).eps * lengths
            half = np.where(turn, (bb - aa) / np.where(turn, 2 * ab, 1), 0)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            g[:, i], g[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            worst = max(worst, np.max(np.abs(ab[turn]) / lengths[turn], initial=0))
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst <= len(g) * np.finfo(float).eps:
            break
    return g[:, np.argsort(-(g * g).sum(0), kind="stable")][:, :width]


def fit_whitening(fit: DataFrame, most: int = 16) -> Whitening | None:
    """Components of the distinct vectors ``x`` in ``fit``, at most ``most`` and none without variance; ``None`` without vectors."""
    sums = (fit.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("s"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect())
    if not sums:
        return None
    n, totals = sums[0].n, [int(r.s) for r in sums]
    v = summed_products(fit, lambda x: centred(x, n, totals), len(totals)) / n
    columns = orthogonal_columns(pivoted_cholesky(v))[:, :most]
    variances = (columns * columns).sum(0)
    directions = columns / np.sqrt(variances)
    if directions.size:
        directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(directions.shape[1])])
    return Whitening(n, totals, directions, variances, variances / max(np.trace(v), np.finfo(float).tiny))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Each vector's summed squares of ``n * x`` less the sums, exactly; ``None`` beyond a long."""
    rough = ((x.astype(float) * n - np.array(sums, float)) ** 2).sum(1)
    if rough.max(initial=0) < 2.0**60 and n * float(np.abs(x).max(initial=0)) < 2.0**62:
        return ((x * n - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(1)
    return [int(e) if e <= LARGEST_LONG else None for e in exact]


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """One row for each usable vector (see ``whole_vectors``) and component, numbered from 1.

    ``vectors`` has ``vec_id`` and ``embedding``.  The components are those of the
    distinct vectors, so copies don't count twice.  ``deviation`` is a vector's squared
    distance from their mean, times ``n`` squared (NULL where it exceeds a long);
    ``identity_error`` is how far the covariance of the whitened distinct vectors is
    from the identity at most.  Vectors that don't vary at all have no components
    and give no rows, and neither does an empty table.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    whole = written(whole_vectors(vectors), "whole-vectors")
    fit = written(whole.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, most)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    k = len(model.variances)
    error = float(np.abs(summed_products(fit, model.whitened, k) / model.n - np.eye(k)).max())

    def apply(batches):
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(deviations(x, model.n, model.sums), "Int64"),
                                    "whitened": list(model.whitened(x))})

    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whole.mapInPandas(apply, schema).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
