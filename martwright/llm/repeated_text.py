"""Removing byte strings that occur elsewhere in the corpus.

Suffix sorting names sampled positions, goes on with the names, and settles the
positions between them last.  The same is done here with positions that the text
itself chooses: equal strings choose equal places, wherever they stand, so about one
position in seventy is enough, and names are hashes, as only equality matters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.work import text_or_empty, written
from martwright.sources.tables import read_table

A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Bytes of the strings that sampled positions are chosen by.
CORE = 40
#: Windows a range may have in each closer look at where repeats begin and end.
WIDTHS = (12, 1)
NAMED = "key long, lo int, hi int, at int, core long, around long"


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * B
    return x ^ (x >> np.uint64(29))


class TextHashes:
    """Hashes of any substrings of many texts laid end to end."""

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self.powers = powers(int(A))
        codes = scrambled(np.arange(1, 257, dtype=np.uint64) * A)[data]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(pow(int(A), -1, 2**64))[:-1], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]``; equal strings have equal hashes wherever they stand."""
        return scrambled((self.sums[end] - self.sums[start]) * self.powers[start] + (end - start).astype(np.uint64))


def sampled(hashes: TextHashes, starts: np.ndarray, ends: np.ndarray, length: int):
    """For each run of windows of ``length`` bytes that choose the same position: first window, last window, position.

    A window chooses the position with the least hash of the next ``CORE`` bytes, so
    equal windows choose the same place within them.
    """
    size = int(ends[-1]) if len(ends) else 0
    if size < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(size - CORE + 1)
    key = (hashes.of(at, at + CORE) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    width, span = length - CORE + 1, 1
    while span * 2 <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if width > span:
        key = np.minimum(key[:len(key) - (width - span)], key[width - span:])
    chosen = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
    window = np.arange(len(chosen))
    text = np.searchsorted(ends, window, side="right")
    inside = window + length <= ends[np.minimum(text, len(ends) - 1)]
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return first, stop, chosen[first]


def laid_out(texts) -> tuple[TextHashes, np.ndarray, np.ndarray]:
    """Hashes of the texts end to end, and where each starts and ends."""
    ends = np.cumsum([len(t) for t in texts])
    return TextHashes(np.frombuffer(b"".join(texts), np.uint8)), ends - [len(t) for t in texts], ends


def parts(rows: pd.DataFrame, most: int = 2 << 20):
    """Slices of a batch with about ``most`` bytes of text, which bounds the memory of hashing."""
    group = (rows["text"].map(len).cumsum() // most).to_numpy()
    for g in np.unique(group):
        yield rows[group == g]


def samples(texts: DataFrame, length: int) -> DataFrame:
    """Sampled positions (``at``) with the windows that choose them (``lo`` to ``hi``), named by their core and by all bytes of any such window."""
    reach = length - CORE

    def find(batches):
        for batch in batches:
            for rows in parts(batch):
                hashes, starts, ends = laid_out(list(rows["text"]))
                lo, hi, at = sampled(hashes, starts, ends, length)
                text = np.searchsorted(ends, at, side="right")
                around = hashes.of(np.maximum(at - reach, starts[text]), np.minimum(at + length, ends[text]))
                yield pd.DataFrame({"key": rows["key"].to_numpy()[text], "lo": lo - starts[text], "hi": hi - starts[text], "at": at - starts[text],
                                    "core": hashes.of(at, at + CORE).view(np.int64), "around": (around + (at - lo).astype(np.uint64)).view(np.int64)})

    return texts.select("key", "text").mapInPandas(find, NAMED)


def narrowed(texts: DataFrame, doubtful: DataFrame, length: int, width: int) -> DataFrame:
    """The ``doubtful`` ranges cut into ranges of up to ``width`` windows, named in the same way.

    Cuts lie at fixed distances from the sampled position, so equal windows fall into
    the same cut.  A range's core is what all windows of its cut share.
    """
    def cut(batches):
        for batch in batches:
            for rows in parts(batch):
                hashes, starts, _ = laid_out(list(rows["text"]))
                lo, hi, at = (np.concatenate([[x[end] for x in xs] for xs in rows["ranges"]]).astype(np.int64) for end in ("lo", "hi", "at"))
                text = np.repeat(np.arange(len(rows)), rows["ranges"].map(len))
                near, far = (at - hi) // width, (at - lo) // width
                n = far - near + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(near, n)
                text, lo, hi, at = (np.repeat(x, n) for x in (text, lo, hi, at))
                first, last = at - step * width - width + 1, at - step * width
                lo, hi, base = np.maximum(lo, first), np.minimum(hi, last), starts[text]
                # A single window is its own core; half of it then serves as its second name.
                around = hashes.of(base + lo, base + hi + (length if width > 1 else length // 2)) + (at - lo).astype(np.uint64)
                yield pd.DataFrame({"key": rows["key"].to_numpy()[text], "lo": lo, "hi": hi, "at": at,
                                    "core": hashes.of(base + last, base + first + length).view(np.int64), "around": around.view(np.int64)})

    ranges = doubtful.groupBy("key").agg(F.collect_set(F.struct("lo", "hi", "at")).alias("ranges"))
    return texts.select("key", "text").join(ranges.hint("shuffle_hash"), "key").mapInPandas(cut, NAMED)


def judged(found: DataFrame, job: str) -> DataFrame:
    """The named ranges whose core occurs again: ``whole`` if all their windows do, ``doubtful`` if they need a closer look."""
    found = written(found, f"{job}-named")
    named = found.groupBy("core", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "lo")).alias("one"))
    cores = named.groupBy("core").agg(F.sum("n").alias("total"), F.count_if(F.col("n") == 1).alias("single")).where("total > 1")
    known = found.join(named.join(cores, "core"), ["core", "around"])
    # One place stands for all equal surroundings, so others can be compared with them.
    stands = (F.col("n") == 1) | ((F.col("single") > 0) & (F.col("one") == F.struct("key", "lo")))
    return written(known.select("key", "lo", "hi", "at", (F.col("n") > 1).alias("whole"), stands.alias("doubtful")), f"{job}-judged", spent=(found,))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Strings never cross texts; the other place may be in the same text, and both may
    overlap.  All are judged on the texts as given.  Positions whose surroundings
    occur again as a whole settle all windows around them; where a repeat begins or ends,
    ever shorter ranges of windows are compared, down to single ones.  Counts are combined in each task first,
    so a passage that most texts share spreads over all tasks.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed
    runs, start and end) and ``kept``, the other bytes.  NULL is an empty text; texts
    shorter than ``length`` stay whole.  Repeated rows are repeats of each other.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), text_or_empty("text").cast("binary").alias("text"))
    marked = judged(samples(texts.where(F.length("text") >= length), length), "repeats")
    settled = marked.where("whole").select("key", "lo", "hi")
    for width in WIDTHS:
        marked = judged(narrowed(texts, marked.where("doubtful"), length, width), f"repeats-{width}")
        settled = settled.union(marked.where("whole").select("key", "lo", "hi"))
    ranges = settled.groupBy("key").agg(F.collect_list("lo").alias("lo"), F.collect_list("hi").alias("hi"))

    def cut(batches):
        for rows in batches:
            spans, kept = [], []
            for text, lo, hi in zip(rows["text"], rows["lo"], rows["hi"]):
                if lo is None:
                    spans.append([])
                    kept.append(text)
                    continue
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, np.asarray(lo), 1)
                np.add.at(depth, np.asarray(hi) + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": rows["text"].map(len), "spans": spans, "kept": kept})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(ranges.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "lo", "hi")
            .mapInPandas(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of the whole table, as counts and a digest of the kept bytes."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
