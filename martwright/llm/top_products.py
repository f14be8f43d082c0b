"""Exact search for the largest inner products, in blocks of vectors sorted by length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.work import written
from martwright.sources.tables import read_table

BLOCK = "ids array<long>, vectors binary, longest double"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``v`` (each component times ``scale``, rounded down) and ``length``; unusable vectors are left out."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(vector_col).isNotNull() & ~bad).select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"))
    return usable.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        out[i, :len(v)] = v
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of all vectors, strongest first, from one width x width matrix summed over all tasks."""
    def products(batches):
        total = np.zeros((width, width))
        for rows in batches:
            m = matrix(rows["v"], width)
            total += m.T @ m
        yield pd.DataFrame({"cell": np.arange(width * width), "x": total.ravel()})

    summed = vectors.select("v").mapInPandas(products, "cell int, x double").groupBy("cell").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros(width * width)
    total[summed["cell"]] = summed["x"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1].copy()


def in_blocks(vectors: DataFrame, width: int, rows_each: int) -> DataFrame:
    """Rows of up to ``rows_each`` vectors of like length, longest first."""
    def packed(batches):
        for rows in batches:
            for i in range(0, len(rows), rows_each):
                part = rows.iloc[i:i + rows_each]
                yield pd.DataFrame({"ids": [part["id"].to_numpy()], "vectors": [matrix(part["v"], width).tobytes()], "longest": [float(part["length"].max())]})

    return vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id").mapInPandas(packed, BLOCK)


def best_of_block(q_ids, q, ids, v, axes, k: int, least: np.ndarray, head: int):
    """The ``k`` best candidates of each query in one block, as (query, id, score) arrays.

    The first ``head`` rotated components give a partial sum; the lengths of the
    rests bound what can be missing.  Queries and candidates with a pair that can still
    reach the query's ``least`` score get their exact whole-number products, all in
    one matrix product; of these only scores that do reach it are sorted.
    """
    qr, vr = q @ axes, v @ axes

    def rest(m: np.ndarray) -> np.ndarray:
        return np.sqrt((m[:, head:] ** 2).sum(axis=1))

    least = least - 1e-9 * (1 + np.sqrt((q ** 2).sum(axis=1)) * np.sqrt((v ** 2).sum(axis=1)).max())
    near = qr[:, :head] @ vr[:, :head].T + np.outer(rest(qr), rest(vr)) >= least[:, None]
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    score = q[rows] @ v[columns].T
    other = q_ids[rows, None] != ids[columns]
    keep = other & (score >= least[rows, None])
    crowded = np.flatnonzero(np.count_nonzero(keep, axis=1) > k)
    if len(crowded):
        some = np.where(other[crowded], score[crowded], -np.inf)
        keep[crowded] &= some >= np.partition(some, -k, axis=1)[:, -k, None]
    i, j = np.nonzero(keep)
    score, i, j = score[i, j].astype(np.int64), rows[i], columns[j]
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    first = np.searchsorted(i, i)
    keep = np.arange(len(i)) - first < k
    return q_ids[i[keep]], ids[j[keep]], score[keep]


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: int = 256, rows_each: int = 2048, head: int = 24) -> DataFrame:
    """The ``k`` largest whole-number inner products of each query with all other vectors.

    Components are multiplied by ``scale`` and rounded down.  The longest block of
    vectors gives each query a first score to beat; a pair of blocks is looked at
    only if the product of their greatest lengths can beat it.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id.
    NULL vectors and those with NULL or non-finite components take no part;
    shorter vectors count as filled up with zeros.  Rows with the query's own id
    are no candidates; other repeated rows each are.
    """
    marked = whole_vectors(vectors, id_col, vector_col, scale).withColumn("asked", F.coalesce(is_query, F.lit(False)))
    usable = written(marked, "products-vectors")
    width = usable.agg(F.max(F.size("v"))).first()[0] or 1
    axes = rotation(usable, width)
    blocks = written(in_blocks(usable, width, rows_each), "products-blocks")
    asked = written(in_blocks(usable.where("asked"), width, rows_each), "products-queries").select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q"))

    def unpacked(b: bytes) -> np.ndarray:
        return np.frombuffer(b).reshape(-1, width)

    def to_beat(batches):
        for rows in batches:
            out = []
            for q_ids, q, ids, v in zip(rows["q_ids"], rows["q"], rows["ids"], rows["vectors"]):
                found, _, score = best_of_block(q_ids, unpacked(q), ids, unpacked(v), axes, k, np.full(len(q_ids), -np.inf), head)
                least = np.full(len(q_ids), -np.inf)
                for i, one in enumerate(q_ids):
                    if len(s := score[found == one]) >= k:
                        least[i] = s.min()
                lengths = np.sqrt((unpacked(q) ** 2).sum(axis=1))
                # Vectors shorter than this can't enter any query's list; a score of zero or less is always beaten.
                needed = np.where(least > 0, least / np.maximum(lengths, 1e-12), 0).min() * (1 - 1e-9)
                out.append((q_ids, q, least, needed))
            yield pd.DataFrame(out, columns=["q_ids", "q", "least", "needed"])

    def search(batches):
        for rows in batches:
            for q_ids, q, least, ids, v in zip(rows["q_ids"], rows["q"], rows["least"], rows["ids"], rows["vectors"]):
                found = best_of_block(q_ids, unpacked(q), ids, unpacked(v), axes, k, least, head)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    longest = blocks.orderBy(F.desc("longest"), "ids").limit(1)
    ready = asked.crossJoin(longest).mapInPandas(to_beat, "q_ids array<long>, q binary, least array<double>, needed double")
    pairs = written(ready, "products-to-beat").join(blocks, F.col("longest") >= F.col("needed"))
    found = pairs.select("q_ids", "q", "least", "ids", "vectors").mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest products of every fiftieth embedding with all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)
