"""The corpus jobs against brute-force versions on small made-up texts, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm import exact_dedup, hidden_markov, language_id, license_scan, packing, repeated_text, set_join, token_files, tokens, top_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string"
RNG = np.random.default_rng(3)


def words(n, stem="w", of=400):
    return [f"{stem}{i}" for i in RNG.integers(0, of, n)]


def made_up_texts():
    """Invented texts: NULL, empty, blank, one word, repeats, near copies of many sizes, a shared passage, one long text."""
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c", "日本語 ok", "x" * 500, "ab " * 200]
    for n in (9, 10, 12, 19, 21, 30, 38, 39, 40, 41, 44, 60, 120, 300):
        base = words(n)
        texts += [" ".join(base)] * 2 + [" ".join(base[:-1]), " ".join(base[1:]), " ".join([*base, "new"])]
        for k in (1, 2):
            changed = list(base)
            for at in RNG.integers(0, n, k):
                changed[at] = f"z{RNG.integers(10**6)}"
            texts.append(" ".join(changed))
    passage = " ".join(words(60, "p"))
    texts += [" ".join(words(20, f"q{i}")) + " " + passage + " " + " ".join(words(20, f"r{i}")) for i in range(12)]
    return [*texts, " ".join(words(9000, "long", 5000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, [None, "a", "b", "b"][i % 4], None, "r", "k") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def groups_of(texts, n, tenths):
    sets = {}
    for i, t in texts.items():
        w = plain(t)
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 10 * len(sets[i] & sets[j]) >= tenths * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n,tenths", [(3, 9), (5, 8)])
def test_similar_groups_match_all_pairs(docs, texts, n, tenths):
    got = {i: (r.n_shingles, r.component_id) for i, r in by_id(set_join.similar_groups(docs, n, tenths)).items()}
    assert got == groups_of(texts, n, tenths)


def test_repeated_strings_are_cut(docs, texts):
    seen = Counter(b[k:k + 200] for b in ((t or "").encode() for t in texts.values()) for k in range(len(b) - 199))
    got = by_id(repeated_text.without_repeats(docs))
    for i, t in texts.items():
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            gone[k:k + 200] |= seen[b[k:k + 200]] > 1
        assert bytes(got[i].kept) == bytes(np.frombuffer(b, np.uint8)[~gone]), i
        assert sum(s["end"] - s["start"] for s in got[i].spans) == gone.sum()


def test_exact_groups_keep_the_largest_id(docs, texts):
    got = by_id(exact_dedup.exact_groups(docs))
    for i, t in texts.items():
        same = [j for j, u in texts.items() if (u or "") == (t or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_a_digest_shared_by_two_texts_stops_the_job(docs):
    with pytest.raises(ValueError, match="share the digest"):
        exact_dedup.exact_groups(docs, digest=lambda text: F.length(text).cast("string"))


def test_top_products_match_brute_force(spark):
    v = RNG.normal(size=(300, 8)).round(2)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, v[0].tolist())]
    got = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, rows_each=64, head=3)
    whole = {i: np.floor(np.array(x) * 256) for i, x in rows if i not in (300, 301, 302)}
    want = {(q, k + 1, i, int(-s)) for q in range(0, 300, 50) for k, (s, i) in enumerate(sorted((-whole[q] @ x, i) for i, x in whole.items() if i != q)[:5])}
    assert {tuple(r) for r in got.collect()} == want


def test_a_block_returns_only_products_that_reach_the_score_to_beat():
    q, v = np.floor(RNG.normal(size=(20, 8)) * 256), np.floor(RNG.normal(size=(400, 8)) * 256)
    q_ids, ids = np.arange(20), np.arange(400)
    product = np.where(q_ids[:, None] != ids, q @ v.T, -np.inf)
    least = np.sort(product, axis=1)[:, -3]
    found = top_products.best_of_block(q_ids, q, ids, v, np.eye(8), 5, least, head=1)
    want = [(i, j, int(product[i, j])) for i in q_ids for j in np.argsort(-product[i], kind="stable")[:5] if product[i, j] >= least[i]]
    assert list(zip(*found)) == want


def test_packing_is_gapless_and_holds_all_ids(docs, texts):
    from tokenizers import Tokenizer

    tokenizer, capacity = Tokenizer.from_file(tokens.word_vocabulary()), 512
    rows = packing.pack_documents(docs, tokens.word_vocabulary(), capacity).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts.items()}
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    least = -(-sum(map(len, ids.values())) // capacity)
    assert max(filled.values()) <= capacity and len(filled) <= least + 1


def test_token_counts_come_from_the_files(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    table, encoder = spark.read.parquet(str(tmp_path / "docs")), tokens.WordEncoder(tokens.word_vocabulary(), special_as_text=True)
    want = {i: len(b) // 4 for i, b in zip(texts, encoder.encode_all(texts.values()))}
    for per_file, block in ((7, 64), (1000, 4096)):
        folder = str(tmp_path / f"flat-{per_file}")
        places = token_files.write_token_files(table, folder, tokens.word_vocabulary(), per_file)
        got = places.join(token_files.count_tokens(spark, folder, per_file, block), "row").collect()
        assert len(got) == len(want) and {r.doc_id: r.n_tokens for r in got} == want


def test_licences_are_found_by_phrase_and_by_passage(spark):
    mit = license_scan.PASSAGES[0][1]
    rows = [(1, "Under the MIT License, or the GNU General Public License; the mit license."), (2, mit.replace("free of", "quite free of")), (3, None), (4, "general public")]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert tuple(got[1])[1:7] == (13, 3, 2, 11, "gpl,mit", "gpl,mit")
    assert (got[2].n_base, got[2].labels) == (0, "mit")
    assert tuple(got[3])[1:] == (0, 0, None, None, "", "", 0.0) and got[4].labels == ""


def test_any_part_of_a_licence_names_the_licence_it_fits_best(spark):
    notice = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
              "the Free Software Foundation.").format
    wanted = {notice("library", "Lesser General"): "lgpl", notice("program", "Affero General"): "agpl", notice("program", "General"): "gpl",
              'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
              "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.": "mit",
              "You may not copy, modify, sublicense, or distribute the Program except as expressly provided under this License.": "gpl",
              "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
              "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
              " ".join(t for _, t in license_scan.PASSAGES[:5]) + " All rights reserved.": "mit,proprietary",
              "All rights reserved. " * 5: "proprietary"}
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    assert {i: r.labels for i, r in by_id(license_scan.scan_licenses(docs)).items()} == dict(enumerate(wanted.values()))
    assert all(len(t.split()) <= 65 for _, t in license_scan.PASSAGES)


def test_words_sum_over_all_segmentations():
    segmenter, p = language_id.Segmenter([" ", " a", "a", "ab", "b"]), np.array([[.1], [.2], [.3], [.1], [.3], [0], [1e-8]])
    assert np.exp(segmenter.log_scores([" ab"], p))[0, 0] == pytest.approx(.1 * .3 * .3 + .1 * .1 + .2 * .3)


def test_long_runs_of_letters_are_scored_whole():
    """Pieces of two letters at odd places, so that any cut at an even place would split one."""
    segmenter, p = language_id.Segmenter([" ", "ab", "ba"]), np.array([[.5], [.25], [.125], [0], [1e-8]])
    for n in (10, 31, 32, 500):
        assert segmenter.log_scores([" " + "ab" * n], p)[0, 0] == pytest.approx(np.log(.5) + n * np.log(.25), abs=1e-6)


def test_held_out_texts_are_identified_and_scored(spark, tiny):
    table = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    found = language_id.document_languages(spark, tiny).join(table, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    scores = hidden_markov.document_scores(spark, tiny).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > scores[1]


def test_forward_pass_sums_over_all_paths():
    model = hidden_markov.HiddenMarkov.initial(np.array([.5, .3, .2]), 2, 1)
    text, total = [0, 2, 1], 0.0
    for path in np.ndindex(2, 2, 2):
        total += np.prod([model.emit[s, k] for s, k in zip(text, path)]) * model.start[path[0]] * model.move[path[0], path[1]] * model.move[path[1], path[2]]
    assert model.log10_likelihood([np.array(text), np.array([1])])[0] == pytest.approx(np.log10(total))


def test_rare_words_have_states_of_their_own(spark):
    """Made-up texts in two vocabularies of 30,000 words that each occur three times, next to a common one; parts of any size learn the same."""
    rng, rows = np.random.default_rng(5), []
    for stem in "ab":
        for _ in range(3):
            rows += [" ".join(f"{stem} {stem}{i}" for i in some) for some in rng.permutation(30_000).reshape(20, -1)]
        rows += [" ".join(f"{stem}{i}" for i in rng.integers(0, 30_000, 500))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string").repartition(2)
    small, large = (by_id(hidden_markov.score_texts(docs, F.col("doc_id").isin(60, 121), states=2, part=n)) for n in (20_000, 10**6))
    for i in (60, 121):
        assert small[i].n_known == small[i].n_tokens == 501
        assert small[i].score - small[i].base_score > 0.25 * 501
    assert all(small[i].score == pytest.approx(large[i].score, rel=1e-4) for i in large)


def test_words_are_encoded_as_the_tokenizer_does():
    """Made-up text around case, accents, marks, control characters and names of special tokens."""
    odd = ["ÀÉß Öl, STRASSE!! a.b don't 's it's", "x\x1cy \x85 a b ΣΑΣ İx ﬁ é", "x<|endoftext|>. <|endoftext|>", "", "\n\t\r ",
           "Æ×÷ÿ Ÿ ... ,a 12,3. a&b& *** #1 $5 %"]
    whole = Tokenizer.from_file(tokens.word_vocabulary())
    for as_text in (False, True):
        whole.encode_special_tokens = as_text
        encoded = tokens.WordEncoder(tokens.word_vocabulary(), special_as_text=as_text).encode_all(odd)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [whole.encode(t, add_special_tokens=False).ids for t in odd]
