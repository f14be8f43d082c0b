"""The stages of the corpus pipeline on made-up documents."""

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def test_each_source_gives_about_its_target(spark):
    """Documents of many blocks, from sources that should give their words 1.8, 0.8 and 2 times."""
    lengths = [300 + 40 * (i % 50) for i in range(600)]
    rows = [(i, " ".join(["w"] * n), "abc"[0 if i < 270 else 1 if i < 480 else 2]) for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    target = {r.source: r.target for r in corpus_pipeline.mixing.mix(docs).select("source", "target").distinct().collect()}
    given = Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        given[r.source] += len(r.text.split())
    assert given == {s: pytest.approx(t, abs=3 * max(lengths)) for s, t in target.items()}


def test_rows_without_id_and_repeated_rows_are_kept_once(spark):
    """Made-up rows: two texts without an id, one row three times, one text under two ids."""
    texts = [" ".join(f"{stem}{i}" for i in range(100)) for stem in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), *[(1, texts[2])] * 3, (2, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], SCHEMA).repartition(3)
    for stage, last in ((corpus_pipeline.drop_exact_copies, 3), (corpus_pipeline.drop_near_copies, 2)):
        kept = Counter((r.doc_id, r.text) for r in stage(spark, docs, "").collect())
        assert kept == Counter([(None, texts[0]), (None, texts[1]), (1, texts[2]), (last, texts[3])])
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert 9 <= sum(mixed.values()) <= 12
    assert all(mixed[t] <= 2 * n for t, n in Counter(t for _, t in rows).items())


def test_columns_with_the_names_of_keys_pass_through(spark):
    rows = [(i, f"text {i // 2} " * 80, "s", f"mine {i}", i) for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA + ", _row string, _copy long")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.collect()} <= set(rows)


def test_the_mix_is_the_same_however_the_rows_are_read(spark):
    rows = [(i, f"w{i % 900} " * (5 + i % 40), "ab"[i % 7 == 0]) for i in range(3000)]
    one = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert sorted(map(tuple, corpus_pipeline.mixing.mix(one, per_shard=50).collect())) == sorted(
        map(tuple, corpus_pipeline.mixing.mix(one.repartition(13), per_shard=50).collect()))


def test_rows_of_a_table_have_keys_that_never_change(spark, tmp_path):
    rows = [(i % 50, f"t{i}", "s") for i in range(2000)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.option("maxRecordsPerFile", 150).parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    table, key = corpus_pipeline.keyed(docs)
    first = {r.text: r[key] for r in table.collect()}
    assert len(set(first.values())) == 2000
    assert {r.text: r[key] for r in table.select("text", key).repartition(3).collect()} == first
    assert table.drop(key).columns == docs.columns
