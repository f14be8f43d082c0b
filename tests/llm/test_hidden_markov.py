"""The language model's counts and its independence from how Spark deals the work, on invented texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm import hidden_markov

TEXTS = [None, "", "a b A c", "b b\tnew", "d " * 40, *[f"w{i % 17} x{i % 5} The end{i % 3}" for i in range(200)]]


def scores(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
        return {r.doc_id: r for r in hidden_markov.score_texts(docs, F.col("doc_id") % 4 == 3, states=3, passes=2, part=300).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_counts_match_a_plain_loop_and_scores_no_setting(spark):
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(TEXTS)}
    known = Counter(w for i, found in words.items() if i % 4 != 3 for w in found)
    total, distinct = known.total(), len(known)
    few, many = scores(spark, 4), scores(spark, 7)
    for i, found in words.items():
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in found)
        row = few[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(known[w] > 0 for w in found), total)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(many[i].score, rel=1e-5)


def test_words_are_kept_once_however_many_parts_hold_them(spark, monkeypatch):
    sizes, write = [], hidden_markov.written

    def written(df, job, spent=()):
        out = write(df, job, spent)
        if job == "markov-words":
            sizes.append(out.agg(F.sum(F.length("uses"))).first()[0])
        return out

    monkeypatch.setattr(hidden_markov, "written", written)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert hidden_markov.score_texts(docs, F.lit(False), states=3, passes=2, part=100).count() == len(TEXTS)
    words = {w for t in TEXTS for w in [*(t or "").lower().split(), None]}
    assert sizes == [len(words) * 3 * 4] * 3
