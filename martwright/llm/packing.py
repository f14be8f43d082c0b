"""Packing documents into fixed-length training sequences with a grouping genetic algorithm."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.tokens import WordEncoder, word_vocabulary
from martwright.llm.work import text_or_empty, written
from martwright.sources.tables import read_table

END = 1


def pieces_of(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """Tokenise whole texts, add the end id, and cut only what is longer than ``capacity``."""
    def cut(batches):
        encoder, end = WordEncoder(tokenizer_file), np.array([END], "<u4").tobytes()
        for rows in batches:
            out = []
            for row, doc_id, ids in zip(rows["row"], rows["doc_id"], encoder.encode_all(rows["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((row, doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["row", "doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": rows["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_or_empty("text").alias("text"))
    return texts.mapInPandas(cut, f"row long, doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, items: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Place ``items``, longest first, each into the fullest bin with room for it."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - int(lengths[b].sum()), i) for i, b in enumerate(bins))
    for item in items[np.argsort(-lengths[items], kind="stable")].tolist():
        size = int(lengths[item])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, i = room.pop(at)
            bins[i].append(item)
        else:
            free, i = capacity, len(bins)
            bins.append([item])
        if free > size:
            insort(room, (free - size, i))
    return bins


def fitness(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> float:
    """Mean squared fill: prefers few, full bins."""
    return float(np.mean([(lengths[b].sum() / capacity) ** 2 for b in bins]))


def cross(ours: list[list[int]], theirs: list[list[int]], lengths: np.ndarray, capacity: int, rng) -> list[list[int]]:
    """Inject well-filled bins of ``theirs`` whole, drop our bins that repeat their items, and best-fit what fell out."""
    full = [b for b in theirs if lengths[b].sum() >= 0.98 * capacity]
    taken = [full[i] for i in rng.permutation(len(full))[:max(1, len(full) // 3)]]
    inside = np.zeros(len(lengths), bool)
    for b in taken:
        inside[b] = True
    kept = [b for b in ours if not inside[b].any()]
    placed = inside.copy()
    for b in kept:
        placed[b] = True
    return best_fit(lengths, np.flatnonzero(~placed), taken + kept, capacity)


def evolve(lengths: np.ndarray, elites: list[list[list[int]]], capacity: int, seed: int, population: int, generations: int) -> list[list[int]]:
    """The best packing an island finds, starting from best-fit packings and the ``elites`` that migrated to it."""
    least = -(-int(lengths.sum()) // capacity)
    rng, everything = np.random.default_rng(seed), np.arange(len(lengths))
    people = elites + [best_fit(lengths, everything, [], capacity)]
    while len(people) < population and min(map(len, people)) > least:
        start = rng.permutation(everything)[:len(everything) // 4]
        people.append(best_fit(lengths, np.setdiff1d(everything, start), best_fit(lengths, start, [], capacity), capacity))
    for _ in range(generations):
        people.sort(key=lambda b: (len(b), -fitness(b, lengths, capacity)))
        if len(people[0]) <= least or len(people) < 2:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people[-1] = cross(people[min(a, b)], people[max(a, b)], lengths, capacity, rng)
    return min(people, key=lambda b: (len(b), -fitness(b, lengths, capacity)))


def _labels(bins: list[list[int]], n: int) -> list[int]:
    out = np.zeros(n, np.int64)
    for i, b in enumerate(bins):
        out[b] = i
    return out.tolist()


def _bins(labels) -> list[list[int]]:
    labels = np.asarray(labels)
    order = np.argsort(labels, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)] if len(labels) else []


def pack_groups(items: DataFrame, capacity: int, islands: int, epochs: int, population: int, generations: int) -> DataFrame:
    """Pack each ``part`` of ``items`` (bounded in size) and return its items with their ``bin`` and the bin's ``fill``.

    Several islands evolve packings of the same part in different tasks; after
    each epoch the best packing of an island migrates to the next one.
    """
    listed = F.sort_array(F.collect_list(F.struct("row", "piece", "length")))
    world = (items.groupBy("part").agg(listed.alias("items"))
             .select("part", "items", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                     F.array().cast("array<bigint>").alias("elite")))
    for epoch in range(epochs):
        def live(batches, epoch=epoch):
            for rows in batches:
                best = []
                for part, listed, island, elite in zip(rows["part"], rows["items"], rows["island"], rows["elite"]):
                    lengths = np.array([x["length"] for x in listed])
                    seed = [int(part) % 2**32, int(island), epoch]
                    best.append(_labels(evolve(lengths, [_bins(elite)] if len(elite) else [], capacity, seed, population, generations), len(lengths)))
                yield rows.assign(elite=best)

        world = world.repartition("part", "island").mapInPandas(live, world.schema).withColumn("island", (F.col("island") + 1) % islands)
    quality = F.struct(-F.array_max("elite"), "island").alias("quality")
    best = world.groupBy("part").agg(F.max_by(F.struct("items", "elite"), quality).alias("best"))
    placed = (best.select("part", F.explode(F.arrays_zip("best.items", "best.elite")).alias("x"))
              .select("part", "x.items.*", F.col("x.elite").alias("bin")))
    return written(placed, "packing-placed")


def pack(pieces: DataFrame, capacity: int = 4096, per_part: int = 2048, islands: int = 2, epochs: int = 2,
         population: int = 4, generations: int = 6) -> DataFrame:
    """Assign every piece to a sequence of at most ``capacity`` tokens, in as few sequences as possible.

    Pieces (``row``, ``piece``, ``length``) are dealt at random over parts of about
    ``per_part``, which are packed side by side.  The least filled sequences of
    all parts are then opened again and packed together, until one part is left.
    Adds ``sequence_id`` and ``offset``.
    """
    whole = pieces.where(F.col("length") == capacity).select("row", "piece", "length", F.lit(0).alias("level"), F.lit(-1).cast("long").alias("part"),
                                                            F.xxhash64("row", "piece").alias("bin"))
    rest, done, level = pieces.where(F.col("length") < capacity).select("row", "piece", "length"), [whole], 1
    count = rest.count()
    while count:
        parts = -(-count // per_part)
        dealt = rest.withColumn("part", F.pmod(F.xxhash64("row", "piece", F.lit(level)), F.lit(parts)))
        placed = pack_groups(dealt, capacity, islands, epochs, population, generations)
        if parts > 1:
            fills = placed.groupBy("part", "bin").agg(F.sum("length").alias("fill"))
            least = fills.groupBy("part").agg(F.min_by("bin", "fill").alias("bin")).withColumn("open", F.lit(True))
            marked = placed.join(least, ["part", "bin"], "left")
            placed, rest = marked.where("open is null"), marked.where("open").select("row", "piece", "length")
        done.append(placed.select("row", "piece", "length", F.lit(level).alias("level"), "part", "bin"))
        count, level = (rest.count(), level + 1) if parts > 1 else (0, level)
    places = done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    inside = F.sort_array(F.collect_list(F.struct("row", "piece", "length")))
    starts = F.aggregate(F.slice("xs", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda total, x: total + x["length"])
    return (places.groupBy("level", "part", "bin").agg(inside.alias("xs"))
            .withColumn("sequence_id", F.xxhash64("level", "part", "bin"))
            .select("sequence_id", "xs", F.posexplode("xs").alias("i", "x"))
            .select("sequence_id", starts.alias("offset"), "x.row", "x.piece"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Every document gets one end token; a NULL or empty text is that token alone.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset`` in that sequence.  Repeated rows
    are packed each; an empty table gives no rows.
    """
    pieces = written(pieces_of(docs, tokenizer_file, capacity), "packing-pieces")
    return (pieces.join(pack(pieces, capacity), ["row", "piece"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The whole documents table packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file or word_vocabulary())
