"""Language identification with unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.work import written
from martwright.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Longest piece in letters.  Longer runs of letters are learned from in parts of this length, but scored whole.
PART = 32
#: Probability of a letter that no piece of the vocabulary covers.
UNSEEN = 1e-8
UNKNOWN = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)


def fixed_pieces(model_file: str) -> list[str]:
    """The letter-only pieces of a public sentencepiece vocabulary, lower-cased; word starts carry a blank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if re.fullmatch(r" ?[^\W\d_]+", p) and len(p) <= PART)


def words_in(text: str) -> list[str]:
    """Lower-cased runs of letters with a blank in front."""
    return [" " + w for w in WORD.findall(text.lower())]


class Segmenter:
    """Finds every piece inside every word, for many words at a time."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in sorted({len(p) for p in pieces}):
            ids = np.array([i for i, p in enumerate(pieces) if len(p) == n])
            codes = self._codes([pieces[i] for i in ids], n)
            h = np.zeros(len(ids), np.uint64)
            for k in range(n):
                h = h * MIX + codes[:, k]
            order = np.argsort(h)
            self.by_length[n] = h[order], ids[order]

    @staticmethod
    def _codes(words: list[str], n: int) -> np.ndarray:
        return np.array(words, dtype=f"U{n}").view(np.uint32).reshape(len(words), n).astype(np.uint64) + np.uint64(1)

    def grouped(self, words: list[str]) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
        """For each word length: the words' places in the list and, by piece length, the piece at each start.

        Where no piece starts the entry is ``size``; an uncovered single letter has ``size + 1``.
        """
        lengths = np.fromiter(map(len, words), int, len(words))
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            codes = self._codes([words[i] for i in at], n)
            h, found = np.zeros_like(codes), {}
            for k in range(1, min(n, max(self.by_length, default=1)) + 1):
                h = h[:, :n - k + 1] * MIX + codes[:, k - 1:]
                if k in self.by_length:
                    known, ids = self.by_length[k]
                    i = np.minimum(np.searchsorted(known, h), len(known) - 1)
                    found[k] = np.where(known[i] == h, ids[i], self.size)
                if k == 1:
                    one = found.get(1, np.full(h.shape, self.size))
                    found[1] = np.where(one == self.size, self.size + 1, one)
            yield at, found

    def forward(self, found: dict[int, np.ndarray], p: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations of each prefix: words x (length + 1) x languages."""
        count, n = found[1].shape
        a = np.zeros((count, n + 1, p.shape[1]))
        a[:, 0] = 1
        for end in range(1, n + 1):
            for k, ids in found.items():
                if k <= end:
                    a[:, end] += a[:, end - k] * p[ids[:, end - k]]
        return a

    def log_scores(self, words: list[str], p: np.ndarray) -> np.ndarray:
        """Log probability of each word, of any length, summed over all its segmentations.

        Only prefixes that a piece can still reach back to are kept; they are scaled now
        and then, as the probability of a long word is too small for a number.
        """
        out = np.zeros((len(words), p.shape[1]))
        for at, found in self.grouped(words):
            recent = [np.ones((len(at), p.shape[1]))]
            for end in range(1, found[1].shape[1] + 1):
                recent.append(sum(recent[-k] * p[ids[:, end - k]] for k, ids in found.items() if k <= end))
                del recent[:-max(found)]
                if end % PART == 0:
                    out[at] += np.log(recent[-1])
                    recent = [a / recent[-1] for a in recent]
            out[at] += np.log(recent[-1])
        return out

    def expected(self, words: list[str], times: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations; ``times`` is words x languages."""
        uses = np.zeros((self.size + 2, p.shape[1]))
        for at, found in self.grouped(words):
            a = self.forward(found, p)
            n = a.shape[1] - 1
            b = np.zeros_like(a)
            b[:, n] = times[at] / a[:, n]
            for start in range(n - 1, -1, -1):
                for k, ids in found.items():
                    if start + k <= n:
                        through = p[ids[:, start]] * b[:, start + k]
                        b[:, start] += through
                        np.add.at(uses, ids[:, start], a[:, start] * through)
        return uses


def with_floor(uses: np.ndarray) -> np.ndarray:
    """Piece probabilities from expected uses, with a little mass for unused pieces and unseen letters."""
    pieces = uses[:-2] + 0.01
    return np.vstack([pieces / pieces.sum(axis=0), np.zeros(uses.shape[1]), np.full(uses.shape[1], UNSEEN)]).clip(0, 1)


def training_words(labelled: DataFrame, per_language: int) -> DataFrame:
    """Word counts by language over about ``per_language`` texts of each language, chosen by a hash of the text."""
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n") < per_language * 1_000_000
    chosen = labelled.join(F.broadcast(sizes), "lang").where(share).select("lang", "text")

    def count(batches):
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                n = Counter(w[i:i + PART] for t in texts for w in words_in(t) for i in range(0, len(w), PART))
                yield pd.DataFrame({"lang": lang, "word": list(n.keys()), "n": list(n.values())})

    return chosen.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Piece probabilities by language; small enough to ship to every task."""

    def __init__(self, pieces: list[str], languages: list[str], p: np.ndarray):
        self.pieces, self.languages, self.p = pieces, languages, p


def train(labelled: DataFrame, model_file: str, per_language: int = 5_000, passes: int = 3) -> LanguageModel:
    """Fit piece probabilities of each language by expectation maximisation.

    ``labelled`` has ``text`` and ``lang``.  ``per_language`` bounds the texts that
    a language is learned from.  Word counts stay distributed; each pass sends the
    driver one number for each used piece and language.
    """
    pieces = fixed_pieces(model_file)
    counts = written(training_words(labelled.where("lang is not null and text is not null"), per_language), "language-words")
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel(pieces, [], np.zeros((len(pieces) + 2, 0)))
    code = {x: i for i, x in enumerate(languages)}
    p = with_floor(np.ones((len(pieces) + 2, len(languages))))
    for _ in range(passes):
        def uses(batches, p=p):
            segmenter = Segmenter(pieces)
            total = np.zeros_like(p)
            for rows in batches:
                times = np.zeros((len(rows), len(languages)))
                times[np.arange(len(rows)), rows["lang"].map(code)] = rows["n"]
                total += segmenter.expected(list(rows["word"]), times, p)
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "uses": total[piece, lang]})

        seen = counts.mapInPandas(uses, "piece int, lang int, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas()
        total = np.zeros_like(p)
        total[seen["piece"], seen["lang"]] = seen["uses"]
        p = with_floor(total)
    return LanguageModel(pieces, languages, p)


class Identifier:
    """Applies a model to texts; remembers the scores of words it has seen."""

    #: New words scored at a time; their pieces take far more memory than the words.
    together = 10_000

    def __init__(self, model: LanguageModel, limit: int = 400_000):
        self.model, self.limit, self.segmenter = model, limit, Segmenter(model.pieces)
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def predict(self, texts) -> tuple[list[str], list[float]]:
        if len(self.place) > self.limit:
            self.place, self.scores = {}, self.scores[:0]
        place, known, languages = self.place, len(self.place), self.model.languages
        at, lettered = [], []
        for text in texts:
            words = words_in(text or "")
            at.append(np.fromiter((place.setdefault(w, len(place)) for w in words), np.int32, len(words)))
            lettered.append(any(c.isalpha() for w in words for c in w))
        if languages:
            new = list(islice(place, known, None))
            scored = [self.segmenter.log_scores(new[i:i + self.together], self.model.p) for i in range(0, len(new), self.together)]
            self.scores = np.vstack([self.scores, *scored])
        pred, score = [], []
        for ids, letters in zip(at, lettered):
            if not languages or not letters:
                pred.append(UNKNOWN)
                score.append(0.0)
                continue
            total = self.scores[ids].sum(axis=0)
            best = int(total.argmax())
            pred.append(languages[best])
            score.append(float(1 / np.exp(total - total[best]).sum()))
        return pred, score


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the posterior probability of
    that language with equal priors.  NULL texts, texts without a letter, and all
    texts of a model without languages get ``und`` with score 0.  Ties go to the
    first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        identifier = Identifier(shared.value)
        for rows in batches:
            pred, score = identifier.predict(rows["text"])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": pred, "score": score})

    return docs.select("doc_id", "text").mapInPandas(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is in one of the model's languages rather than in none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        identifier = Identifier(shared.value)
        for rows in batches:
            pred, _ = identifier.predict(rows["text"].to_pylist())
            yield rows.filter(pa.array([p != UNKNOWN for p in pred], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Learn from three quarters of the labelled documents and identify all of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()), model_file or vocabulary_file())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
