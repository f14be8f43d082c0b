"""Draw the documents that look most like a target collection, by importance resampling of hashed word runs.

Every run of words falls into one of a fixed number of buckets.  A bucket gains
by how much more often the target collection uses it than the corpus does; a
document weighs the sum of the gains of its runs.  Adding Gumbel noise to the
weights and keeping the highest scores draws documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.work import portions, row_numbers, written
from martwright.sources.tables import read_table

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class RunTable:
    """The distinct word runs of a batch in an open-addressed table.

    ``slots`` tells the slot of each occurrence; ``bucket`` and ``count`` belong to
    slots.  Runs meet in a slot by their 64-bit hashes and share it only if all their
    bytes are equal; others move on to the next slot.
    """

    def __init__(self, runs: list[bytes], buckets: int):
        from xxhash import xxh64_intdigest

        keys = np.fromiter(map(xxh64_intdigest, runs), np.uint64, len(runs))
        held = np.empty(len(runs), object)
        held[:] = runs
        size = 1 << (2 * len(runs)).bit_length()
        first = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(runs))
        while len(left):
            at = self.slots[left]
            free = first[at] < 0
            first[at[free]] = left[free]
            holder = first[at]
            same = keys[holder] == keys[left]
            same[same] = held[holder[same]] == held[left[same]]
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        used = np.flatnonzero(first >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(run) % buckets for run in held[first[used]]]
        self.count = np.bincount(self.slots, minlength=size)


def word_runs(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and all its runs of 1 to ``longest`` words."""
    words = (text or "").encode().translate(PLAIN).split()
    return len(words), words + [b" ".join(words[i:i + k]) for k in range(2, longest + 1) for i in range(len(words) - k + 1)]


def tables(texts: pd.Series, longest: int, buckets: int) -> Iterator[tuple[RunTable, list[int], list[int]]]:
    """A table for every few texts, with the number of words and of runs of each."""
    for some in portions(texts):
        found = [word_runs(t, longest) for t in some]
        yield RunTable([run for _, runs in found for run in runs], buckets), [n for n, _ in found], [len(runs) for _, runs in found]


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _, _ in tables(batch["text"], longest, buckets):
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's smoothed share of the target over that of the corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word runs) and ``weight`` (the sum of their gains) of each row."""
    def add_up(batches):
        for batch in batches:
            words, runs, weights = [], [], []
            for table, n_words, n_runs in tables(batch["text"], longest, len(gains)):
                sums = np.append(0, np.cumsum(gains[table.bucket[table.slots]]))
                ends = np.cumsum(n_runs)
                words += n_words
                runs += n_runs
                weights += (sums[ends] - sums[ends - n_runs]).tolist()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_features": runs, "weight": weights})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(add_up, f"doc_id {id_type}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, favouring those like ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of
    ``docs`` (``doc_id``, ``text``); ``rank`` counts the drawn ones from 1 by falling score,
    ties by ``doc_id``, and is NULL for all others.  The noise depends on
    ``seed`` and ``doc_id`` alone.  NULL and empty texts have no words and weigh
    nothing.  Repeated rows are drawn separately; a NULL ``doc_id`` comes last among ties.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    order = [F.col("n_words") < least_words, F.desc("score"), F.asc_nulls_last("doc_id")]
    scored = written(scored, "resampling-scores")
    placed = written(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "resampled", (scored,))
    drawn = placed.where(F.col("n_words") >= least_words).count() * percent // 100
    rank = F.col("_place") + 1
    return row_numbers(placed, "_row", "_place").select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words resemble the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), longest=1)
