"""Importance resampling against a plain loop over the same rule, on invented texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

from martwright.llm import resampling


def runs_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return len(words), [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def test_matches_a_plain_loop(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " ,; ", "Ärger ÄRGER A-b_c 7up", *[" ".join(f"W{i}" for i in rng.zipf(1.4, n) % 500) for n in rng.integers(1, 80, 300)]]
    texts += [texts[20]] * 3 + ["long " * 30_000]
    target = ["w1 w2 w3 w1 w2", None, "w7 w8"]
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in enumerate(texts)], "doc_id long, text string, score int, _row string").repartition(4)
    got = resampling.resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"), 25, 10, 2, 64).collect()
    def bucket(run):
        return zlib.crc32(run.encode()) % 64

    s, t = (Counter(bucket(r) for text in some for r in runs_of(text, 2)[1]) for some in (texts, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 64) / ((s[b] + 1) * (t.total() + 64)))) for b in range(64)]
    want = {}
    for i, text in enumerate(texts):
        words, runs = runs_of(text, 2)
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[bucket(r)] for r in runs)
        want[i] = (words, [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None])
    able = sorted((-row[2], i) for i, (words, row) in want.items() if words >= 10)
    for rank, (_, i) in enumerate(able[:len(able) * 25 // 100], 1):
        want[i][1][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == {i: row for i, (_, row) in want.items()}


def test_runs_with_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda run: len(run))
    runs = [b"aa", b"bb", b"aa", b"ccc", b"bb", b"dd", b"aa"]
    table = resampling.RunTable(runs, 1000)
    assert [table.count[s] for s in table.slots] == [runs.count(r) for r in runs]
    assert [table.bucket[s] for s in table.slots] == [zlib.crc32(r) % 1000 for r in runs]


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    rows = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    got = resampling.resample(rows, none, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
