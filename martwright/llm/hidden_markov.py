"""A hidden Markov language model over words, trained with expected counts summed over all partitions."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from martwright.llm.work import text_or_empty, written
from martwright.sources.tables import read_table

#: Stands for the end of a text; no word holds a blank.
END = b" "


def words_of(text: str) -> list[bytes]:
    """Words between blanks and the control characters 0x09 to 0x0D, with A to Z lower-cased, and the end."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of four bytes with all lowest bytes first, then all next ones, so that small numbers compress well."""
    return numbers.astype("<i4").view("u1").reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(4, -1).T.copy().view("<i4")[:, 0]


def encode(texts: DataFrame, buckets: int, most: int) -> DataFrame:
    """Texts in parts of at most about ``most`` tokens, as numbers of their part's own words, and the words of each part by bucket.

    Rows without a ``bucket`` are texts.  Each part has one more row for every bucket: its
    words there, one a line and the most frequent first, and how often texts to learn from
    hold them.  Word i of bucket b has the number i * buckets + b.
    """
    def counted(texts: list, n: int) -> np.ndarray:
        return sum((np.bincount(np.concatenate(texts[i:i + 1000]), minlength=n) for i in range(0, len(texts), 1000)), np.zeros(n, int))

    def numbered(place: dict, texts: list):
        words, part = list(place), int(texts[0][0])
        learned = counted([at for _, _, held, at in texts if not held], len(words))
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), int, len(words))
        order = np.lexsort((-learned, bucket))
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
        number = np.empty(len(words), "<i4")
        number[order] = (np.arange(len(words)) - ends[bucket[order]]) * buckets + bucket[order]
        yield pd.DataFrame([(part, b, None, None, b"\n".join(words[i] for i in order[x:y]), learned[order[x:y]].astype("<i8").tobytes())
                            for b, (x, y) in enumerate(zip(ends, ends[1:]))], columns=columns)
        for i in range(0, len(texts), 1000):
            yield pd.DataFrame([(part, None, doc, held, packed(number[at]), None) for _, doc, held, at in texts[i:i + 1000]], columns=columns).astype({"bucket": "Int32"})

    def numbers() -> dict:
        """Gives each new word the next number."""
        place = defaultdict()
        place.default_factory = place.__len__
        return place

    def to_parts(batches):
        place, found, n = numbers(), [], 0
        for rows in batches:
            for row, doc, held, text in zip(rows["row"], rows["doc_id"], rows["held_out"], rows["text"]):
                words = words_of(text)
                found.append((row, doc, held, np.fromiter(map(place.__getitem__, words), "<i4", len(words))))
                n += len(words)
                if n >= most:
                    yield from numbered(place, found)
                    place, found, n = numbers(), [], 0
        if found:
            yield from numbered(place, found)

    columns = ["part", "bucket", "doc_id", "held_out", "data", "times"]
    return texts.mapInPandas(to_parts, "part long, bucket int, doc_id string, held_out boolean, data binary, times binary")


#: One row for each bucket: its words' counts and expected counts in each state, the sums over the words of
#: all buckets, and the places here of each part's words, as pairs of part and number of words, and ``at``.
WORDS = "bucket int, parts binary, at binary, n binary, uses binary, sums binary"


def leanings(words: list[bytes], states: int, seed: int) -> np.ndarray:
    """Between 0.5 and 1.5 for each word and state, by the word alone, so that training starts alike however words are dealt."""
    x = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))[:, None] + np.uint64(1 << 32) * np.arange(1, states + 1, dtype=np.uint64) + np.uint64(seed)
    for _ in range(2):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return 0.5 + (x >> np.uint64(11)) / 2.0**53


def placed_words(encoded: DataFrame, states: int, seed: int) -> DataFrame:
    """The words of each bucket with their counts over all parts and first uses; ``total`` and ``distinct`` are those of the bucket."""
    def merged(rows):
        rows = rows.sort_values("part")
        lists = [bytes(b).split(b"\n") if b else [] for b in rows["data"]]
        place = {w: i for i, w in enumerate(sorted(set().union(*lists)))}
        at = [np.fromiter(map(place.get, words), "<i4", len(words)) for words in lists]
        n = np.zeros(len(place), "<i8")
        for a, times in zip(at, rows["times"]):
            n[a] += np.frombuffer(times, "<i8")
        uses = (n + 0.1)[:, None] * leanings(sorted(place), states, seed) / states
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "parts": np.column_stack([rows["part"], [len(a) for a in at]]).astype("<i8").tobytes(),
                             "at": packed(np.concatenate(at)), "n": n.tobytes(), "uses": uses.astype("<f4").tobytes(),
                             "total": n.sum(), "distinct": np.count_nonzero(n)})

    return (encoded.where("bucket >= 0").select("part", "bucket", "data", "times").groupBy("bucket")
            .applyInPandas(merged, "bucket int, parts binary, at binary, n binary, uses binary, total long, distinct long"))


def by_part(parts: bytes, at: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Each part and the places of its words in a bucket."""
    parts, at = np.frombuffer(parts, "<i8").reshape(-1, 2), unpacked(at)
    return zip(parts[:, 0].tolist(), np.split(at, np.cumsum(parts[:-1, 1])))


class HiddenMarkov:
    """Start, transition and emission probabilities; the forward and backward passes run many texts side by side."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def initial(cls, share: np.ndarray, states: int, seed: int) -> HiddenMarkov:
        emit = share[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(share), states))
        move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def from_uses(cls, sums: np.ndarray, uses: np.ndarray, base: np.ndarray, unseen: float) -> HiddenMarkov:
        """Normalised expected counts, a twentieth of them by the overall distribution ``base``, which keeps every word possible.

        ``sums`` holds the starts, the moves and the uses of all words together, so the words at hand may be a few of them.
        A word that was never seen keeps its overall share, ``unseen``, in every state.
        """
        start, move, total = sums[0] + 1, sums[1:-1] + 1, sums[-1]
        whole = 1 + 1.05 * total
        emit = np.where(base[:, None] > unseen, uses + base[:, None] * (1 + 0.05 * total), unseen * whole)
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / (whole + unseen * total))

    @staticmethod
    def blocks(texts: list[np.ndarray], cells: int = 700_000):
        """Texts of like length together, longest first, each block as (places, words of all texts step by step, where steps begin and end)."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        while order:
            n = max(1, cells // max(1, len(texts[order[0]])))
            at, order = order[:n], order[n:]
            lengths = np.array([len(texts[i]) for i in at])
            ends = np.concatenate([[0], np.cumsum(np.searchsorted(-lengths, -np.arange(lengths[0]), side="left"))])
            symbols = np.empty(ends[-1], np.int32)
            for k, i in enumerate(at):
                symbols[ends[:lengths[k]] + k] = texts[i]
            yield at, symbols, ends

    def emitted(self, symbols: np.ndarray) -> np.ndarray:
        """The probability of each word in each state, a row for each state."""
        return self.emit.take(symbols, axis=0).T.astype(float, order="C")

    def forward(self, symbols: np.ndarray, ends: np.ndarray, kept: list[np.ndarray] | None = None) -> np.ndarray:
        """The probability of each word after those before it, by scaled recursion; the scaled states of each step go to ``kept``."""
        scales, now, ends = np.empty(len(symbols)), None, ends.tolist()
        for x, y in zip(ends, ends[1:]):
            before, now = now, self.emitted(symbols[x:y])
            now *= self.start[:, None] if before is None else self.move.T @ before[:, :y - x]
            now /= now.sum(axis=0, out=scales[x:y])
            if kept is not None:
                kept.append(now.astype("f4"))
        return scales

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros(len(texts))
        for at, symbols, ends in self.blocks(texts):
            text = np.arange(len(symbols)) - np.repeat(ends[:-1], np.diff(ends))
            out[at] = np.bincount(text, np.log10(self.forward(symbols, ends)), len(at))
        return out

    def add_uses(self, texts: list[np.ndarray], start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        """Add the expected counts of ``texts`` to the three arrays; ``emit`` has a row for each state."""
        for _, symbols, ends in self.blocks(texts):
            kept, moved = [], np.zeros(move.shape)
            scales = self.forward(symbols, ends, kept)
            after, chances = np.ones((len(self.start), ends[1])), np.empty((len(self.start), len(symbols)), "f4")
            for t in range(len(kept) - 1, -1, -1):
                x, y = ends[t], ends[t + 1]
                now = after[:, :y - x]
                np.multiply(kept.pop(), now, out=chances[:, x:y], casting="same_kind")
                if t:
                    ahead = self.emitted(symbols[x:y])
                    ahead *= now
                    ahead /= scales[x:y]
                    moved += kept[-1][:, :y - x] @ ahead.T
                    now[:] = self.move @ ahead
            move += moved * self.move
            start += chances[:, :ends[1]].sum(axis=1, dtype=float)
            for of_state, chance in zip(emit, chances):
                of_state += np.bincount(symbols, chance, len(of_state))


def smoothed(n: np.ndarray | int, total: int, distinct: int) -> np.ndarray:
    """Overall probability of words by their counts; all words and one that was never seen add up to 1."""
    return (n + 0.1) / (total + 0.1 * (distinct + 1))


def with_words(texts: DataFrame, words: DataFrame, total: int, distinct: int) -> GroupedData:
    """The texts of each part, and before them the probabilities and counts of its own words, a row for each bucket."""
    def deal(batches):
        for rows in batches:
            for row in rows.itertuples():
                n, sums = np.frombuffer(row.n, "<i8"), np.frombuffer(row.sums)
                states = int(np.sqrt(len(sums) + 1)) - 1
                model = HiddenMarkov.from_uses(sums.reshape(-1, states), np.frombuffer(row.uses, "<f4").reshape(-1, states), smoothed(n, total, distinct), smoothed(0, total, distinct))
                emit, moves = model.emit.astype("<f4"), np.vstack([model.start, model.move]).tobytes()
                for part, at in by_part(row.parts, row.at):
                    yield pd.DataFrame({"part": [part], "bucket": row.bucket, "data": emit[at].tobytes(), "n": n[at].tobytes(), "moves": moves})

    dealt = words.mapInPandas(deal, "part long, bucket int, data binary, n binary, moves binary")
    return (dealt.unionByName(texts, allowMissingColumns=True).repartition("part")
            .sortWithinPartitions("part", F.col("bucket").asc_nulls_last()).groupBy("part"))


def opened(batches: Iterator[pd.DataFrame]) -> tuple[HiddenMarkov, np.ndarray, list[int], Iterator[pd.DataFrame]]:
    """From the rows of a part: the model for its words, their counts, how many each bucket has, and the texts, some at a time."""
    words = []
    for rows in batches:
        texts = rows["bucket"].isna()
        words.append(rows[~texts])
        if texts.any():
            batches = chain([rows[texts]], batches)
            break
    words = pd.concat(words)
    n = [np.frombuffer(b, "<i8") for b in words["n"]]
    sizes, moves = [len(x) for x in n], np.frombuffer(words["moves"].iloc[0])
    states = int(np.sqrt(len(moves)))
    moves = moves.reshape(-1, states)
    counts, emit = np.zeros(max(sizes) * len(n), "<i8"), np.ones((max(sizes) * len(n), states), "<f4")
    for b, (size, data) in enumerate(zip(sizes, words["data"])):
        counts[b::len(n)][:size] = n[b]
        emit[b::len(n)][:size] = np.frombuffer(data, "<f4").reshape(-1, states)
    return HiddenMarkov(moves[0], moves[1:], emit), counts, sizes, batches


def train(texts: DataFrame, words: DataFrame, spent: DataFrame, total: int, distinct: int, states: int, passes: int, longest: int = 50_000) -> DataFrame:
    """Baum-Welch: in each pass every part learns with its own words, and each bucket adds up the uses of its words.

    Texts over ``longest`` tokens are learned from in parts of that length, which
    bounds the memory of a pass.  ``spent`` is the written table behind ``words``,
    removed like that of each pass once the next one is complete.
    """
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, counts, sizes, texts = opened(batches)
        part, start, move, emit = None, np.zeros(states), np.zeros((states, states)), np.zeros((states, len(counts)))
        for rows in texts:
            part = rows["part"].iloc[0]
            learned = [unpacked(b) for b in rows["data"][~rows["held_out"].astype(bool)]]
            model.add_uses([t[i:i + longest] for t in learned for i in range(0, len(t), longest)], start, move, emit)
        sums = np.vstack([start, move, emit.sum(axis=1)]).tobytes()
        for b, size in enumerate(sizes):
            yield pd.DataFrame({"part": [part], "bucket": b, "uses": emit[:, b::len(sizes)][:, :size].T.astype("<f4").tobytes(), "sums": sums})

    def add(rows):
        words, used = rows[rows["part"].isna()].iloc[0], rows[rows["part"].notna()].sort_values("part")
        table = np.zeros((len(words["n"]) // 8, states))
        for (_, at), uses in zip(by_part(words["parts"], words["at"]), used["uses"]):
            table[at] += np.frombuffer(uses, "<f4").reshape(-1, states)
        sums = sum(np.frombuffer(b) for b in used["sums"])
        return pd.DataFrame([{**words[["bucket", "parts", "at", "n"]], "uses": table.astype("<f4").tobytes(), "sums": sums.tobytes()}])

    for _ in range(passes):
        used = with_words(texts, words, total, distinct).applyInPandas(learn, "part long, bucket int, uses binary, sums binary")
        added = used.unionByName(words.select("bucket", "parts", "at", "n"), allowMissingColumns=True).groupBy("bucket").applyInPandas(add, WORDS)
        words = spent = written(added, "markov-words", (spent,))
    return words


def score_texts(docs: DataFrame, held_out: Column, states: int = 8, passes: int = 4, part: int = 10_000_000) -> DataFrame:
    """Score whole texts with a model learned from those that are not ``held_out``.

    Every word of the training texts has probabilities of its own in each state.
    They are kept in a table dealt over buckets, and parts of at most about ``part`` tokens get
    those of their own words, so the model grows with the input and no task or
    driver holds all of it.  Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens`` (the end included), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (each word by its own smoothed frequency) and
    ``score``, the model's log10 probability.  A NULL text is an empty one: its end
    alone.  Without any training text every word is unseen.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # Few large parts repeat fewer words than many small ones, but every core should get one.
    texts = (docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, 1 + size // (5 * part)))
             .select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_or_empty("text").alias("text")))
    # A bucket holds places of its words for every part, so buckets grow in number with the parts.
    encoded = written(encode(texts, 16 + size // (4 * part), part), "markov-texts")
    words = placed = written(placed_words(encoded, states, seed=1), "markov-words")
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    first = np.vstack([np.zeros(states), HiddenMarkov.initial(np.ones(1), states, 1).move * 1e6, np.full(states, total / states)])
    words = words.select("bucket", "parts", "at", "n", "uses", F.lit(first.tobytes()).alias("sums"))
    texts = encoded.where("bucket IS NULL").select("part", "doc_id", "held_out", "data")
    words = train(texts, words, placed, total, distinct, states, passes)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, n, _, texts = opened(batches)
        base = np.log10(smoothed(n, total, distinct))
        for rows in texts:
            symbols = [unpacked(b) for b in rows["data"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": [len(t) for t in symbols],
                                "n_known": [np.count_nonzero(n[t]) for t in symbols], "train_tokens": total,
                                "base_score": [base[t].sum() for t in symbols], "score": model.log10_likelihood(symbols)})

    scored = with_words(texts, words, total, distinct).applyInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole documents table; a fixed tenth is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
