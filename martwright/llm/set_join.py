"""Documents that share at least nine tenths of their word triples, found exactly with a size-aware join."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.components import components
from martwright.llm.work import text_or_empty, written
from martwright.sources.tables import read_table

A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Sets below this size may be joined by their subsets; beyond it a set has too many.
MOST_LIGHT = 40


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * B
    return x ^ (x >> np.uint64(29))


def shingles(text: str, hashes: WordHashes, words: int = 3) -> np.ndarray:
    """Sorted distinct hashes of each ``words`` neighbouring words; all words together if there are fewer."""
    if len(hashes) > 1_000_000:
        hashes.clear()
    h = np.array([hashes[w] for w in text.encode("utf-8", "replace").lower().split()], np.uint64)
    out, n = np.zeros(max(1, len(h) - words + 1) if len(h) else 0, np.uint64), min(words, len(h))
    for k in range(n):
        out = scrambled(out * A + h[k:len(h) - n + 1 + k] + np.uint64(n))
    return np.unique(out)


def missing(n, tenths: int):
    """How many members of a set of ``n`` may lie outside a set it is linked with."""
    return n * (10 - tenths) // 10


def describe(docs: DataFrame, words: int, tenths: int) -> DataFrame:
    """Size, two checksums and the first hashes of each document's set; small sets are kept whole."""
    def summarised(batches):
        hashes = WordHashes()
        for rows in batches:
            out = []
            for text in rows["text"]:
                s = shingles(text, hashes, words)
                n = len(s)
                first = s if n < MOST_LIGHT else s[:missing(n, tenths) + 1 + n // 20]
                sums = scrambled(s).sum(dtype=np.uint64), scrambled(s * A).sum(dtype=np.uint64)
                out.append((n, *np.array(sums).view(np.int64).tolist(), first.view(np.int64)))
            yield pd.concat([rows[["doc_id"]], pd.DataFrame(out, columns=["n", "sum1", "sum2", "first"])], axis=1)

    return docs.mapInPandas(summarised, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, sum1 long, sum2 long, first array<long>")


def boundary(sets: DataFrame, tenths: int) -> int:
    """The size from which scanning inverted lists costs less than listing subsets, from the sizes and lists at hand."""
    small = sets.where(F.col("n") < MOST_LIGHT)
    sizes = {r.n: r["count"] for r in small.groupBy("n").count().collect()}
    lists = small.select(F.explode("first").alias("t")).groupBy("t").count()
    usual = lists.agg(F.sum(F.col("count") * F.col("count")) / F.sum("count")).first()[0] or 1.0
    step = 10 // (10 - tenths)

    def cost(limit: int) -> float:
        return sum(c * (sum(comb(n, d) for d in range(missing(n, tenths) + 1)) if n < limit else (missing(n, tenths) + 1) * usual) for n, c in sizes.items())

    return min(range(step, MOST_LIGHT + 1, step), key=cost)


def links_of_small(sets: DataFrame, limit: int, tenths: int) -> DataFrame:
    """Links between sets below ``limit``: two linked sets share the subset that is their intersection.

    In the group of one subset ``s`` two different sets that hold ``d`` and ``e``
    members more have at least the similarity ``|s| / (|s| + d + e)``, and exactly that
    where ``s`` is all they share.  So linking each to the set with the fewest more
    finds every link without comparing pairs.
    """
    def subsets(batches):
        for rows in batches:
            for doc, first in zip(rows["doc_id"], rows["first"]):
                m, n = scrambled(np.asarray(first).view(np.uint64)), len(first)
                keys, more = [m.sum(dtype=np.uint64)], [0]
                for d in range(1, missing(n, tenths) + 1):
                    out = np.array(list(combinations(range(n), d)))
                    keys += list(keys[0] - m[out].sum(axis=1, dtype=np.uint64))
                    more += [d] * len(out)
                yield pd.DataFrame({"doc": doc, "kept": n - np.array(more), "more": more, "subset": np.array(keys, np.uint64).view(np.int64)})

    kind = sets.schema["doc_id"].dataType.simpleString()
    listed = sets.where((F.col("n") < limit) & (F.col("n") > 0)).select("doc_id", "first").mapInPandas(subsets, f"doc {kind}, kept long, more long, subset long")
    group = listed.groupBy("kept", "subset").agg(F.min(F.struct("more", "doc")).alias("c"), F.count(F.lit(1)).alias("members")).where("members > 1")
    near = 10 * F.col("kept") >= tenths * (F.col("kept") + F.col("more") + F.col("c.more"))
    return listed.join(group, ["kept", "subset"]).where(near & (F.col("doc") != F.col("c.doc"))).select(F.col("doc").alias("a"), F.col("c.doc").alias("b"))


def possible(sets: DataFrame, least: int, tenths: int) -> DataFrame:
    """Sets from size ``least`` that share enough of their first hashes with others to have a link at all."""
    most = F.expr(f"n * {10 - tenths} div 10")
    first = (sets.where(F.col("n") >= least).withColumn("listed", most + 1 + F.expr("n div 20"))
             .select("doc_id", "n", "listed", F.explode(F.slice("first", F.lit(1), F.col("listed").cast("int"))).alias("t")))
    shared = first.groupBy("t").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("t")
    return (first.join(shared, "t").groupBy("doc_id", "n", "listed").agg(F.count(F.lit(1)).alias("common"))
            .where(F.least("listed", "n") - F.col("common") <= most).select("doc_id", "n"))


def inverted_lists(members: DataFrame, tenths: int) -> DataFrame:
    """The rarest hashes of each set, enough that two linked sets share one; hashes of one set only are left out.

    ``alone`` is the number of hashes that no other set has, ``place`` the position
    of a hash from the rarest on.
    """
    each = members.select("doc_id", "n", F.explode("members").alias("t"))
    often = each.groupBy("t").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = each.join(often, "t")
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("sets", "t")) - 1
    return (shared.withColumn("alone", alone).withColumn("place", F.col("alone") + place)
            .where(F.col("place") <= F.expr(f"n * {10 - tenths} div 10")).select("t", "doc_id", "n", "alone", "place"))


def reachable(x: str, y: str, tenths: int):
    """Whether two sets can still be linked when they first meet at these places of their lists."""
    left = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    return (10 + tenths) * left >= tenths * (F.col(f"{x}.n") + F.col(f"{y}.n"))


def confirmed(pairs: DataFrame, members: DataFrame, tenths: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose whole sets are similar enough."""
    one, other = members.select(F.col("doc_id").alias("a"), F.col("members").alias("x")), members.select(F.col("doc_id").alias("b"), F.col("members").alias("y"))

    def similar(batches):
        for rows in batches:
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(rows["x"], rows["y"])], int)
            total = rows["x"].map(len).to_numpy(int) + rows["y"].map(len).to_numpy(int) - common
            yield rows.loc[10 * common >= tenths * total, ["a", "b"]]

    kind = members.schema["doc_id"].dataType.simpleString()
    return pairs.distinct().join(one, "a").join(other, "b").mapInPandas(similar, f"a {kind}, b {kind}")


def links_of_large(members: DataFrame, limit: int, tenths: int) -> DataFrame:
    """Links with at least one set from size ``limit`` on, found by scanning inverted lists.

    First each set of a list is compared with the one that has the fewest hashes of
    its own, the likeliest origin of a group of near copies.  Then only sets outside
    the largest component of a list are compared with all others in it.  Links inside
    a component that is already known are not needed.
    """
    lists = written(inverted_lists(members, tenths), "set-join-lists")
    origin = lists.groupBy("t").agg(F.min(F.struct(F.col("alone") / F.col("n"), "doc_id", "n", "place")).alias("y"), F.count(F.lit(1)).alias("length")).where("length > 1")
    met = lists.alias("x").join(origin, "t").where((F.col("x.doc_id") != F.col("y.doc_id")) & (F.greatest("x.n", "y.n") >= limit) & reachable("x", "y", tenths))
    links = written(confirmed(met.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")), members, tenths), "set-join-links")

    known = components(links)
    placed = written(lists.join(known, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node"), "set-join-placed", (lists,))
    largest = (placed.groupBy("t", "component").agg(F.count(F.lit(1)).alias("k")).groupBy("t")
               .agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    outside = placed.join(largest, "t").where("component <> main")
    met = (outside.alias("x").join(placed.alias("y"), F.col("x.t") == F.col("y.t"))
           .where((F.col("x.component") != F.col("y.component")) & (F.greatest("x.n", "y.n") >= limit) & reachable("x", "y", tenths)))
    pairs = met.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
    return links.union(confirmed(pairs, members, tenths))


def similar_groups(docs: DataFrame, words: int = 3, tenths: int = 9) -> DataFrame:
    """Group documents by links between sets of ``words`` neighbouring words.

    Two documents are linked when their sets share ``tenths`` tenths of their union.
    Equal sets are joined first and go on as one.  Small sets are joined by listing
    their subsets, large ones by scanning inverted lists; the boundary is where the
    lists become cheaper.  No pair of near copies needs to be compared once both are
    known to belong together, and no link between components is missed.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id it is linked with over any number of links, itself included.  NULL
    and empty texts have an empty set and stand alone.  Repeated rows share their
    group; a row without an id gets the component of equal sets, or none.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    sets = written(describe(texts, words, tenths), "set-join-sets")
    key = ["n", "sum1", "sum2"]
    equal = sets.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("head"))
    heads = written(sets.select("doc_id", *key).join(equal, key, "left").select("doc_id", "n", F.coalesce("head", "doc_id").alias("head")), "set-join-heads")
    single = heads.where("doc_id = head and n > 0").select("doc_id").distinct()
    apart = written(sets.join(single, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "n", "first"), "set-join-distinct", (sets,))

    limit = boundary(apart, tenths)
    chosen = written(possible(apart, limit * tenths // 10, tenths), "set-join-possible")

    def whole(batches):
        hashes = WordHashes()
        for rows in batches:
            yield rows[["doc_id", "n"]].assign(members=[shingles(t, hashes, words).view(np.int64) for t in rows["text"]])

    kind = docs.schema["doc_id"].dataType.simpleString()
    again = texts.join(chosen.hint("shuffle_hash"), "doc_id").mapInPandas(whole, f"doc_id {kind}, n long, members array<long>")
    members = written(again.dropDuplicates(["doc_id"]), "set-join-members", (chosen,))
    found = components(links_of_small(apart, limit, tenths).union(links_of_large(members, limit, tenths)))
    return (heads.join(found, F.col("head") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "head").alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts over the whole documents table."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
