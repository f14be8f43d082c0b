"""From raw documents to packed training sequences: identify, deduplicate, mix and pack.

Each stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet
and read again as the next stage's ``docs``.  All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm import exact_dedup, language_id, mixing, packing, set_join, tokens
from martwright.llm.work import concluded, written
from martwright.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without any letter go."""
    return language_id.recognised(docs, language_id.train(docs, language_id.vocabulary_file()))


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that is unique also where ids are missing or repeated, and the key's name, new to ``docs``.

    Rows of a table are known by their file and their place in it, which never
    change, so nothing has to be written.  Any other ``docs`` are written with their keys.
    """
    key = "_row"
    while any(c.startswith(key) for c in docs.columns):
        key = f"_{key}"
    file, place = f"{key}_file", f"{key}_place"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        return written(docs.withColumn(key, F.monotonically_increasing_id()), "pipeline-keyed"), key
    number = F.row_number().over(Window.orderBy(file)).cast("long")
    files = written(placed.select(file).distinct().withColumn(key, F.shiftleft(number, 40)), "pipeline-files")
    return placed.join(files, file).withColumn(key, F.col(key) + F.col(place)).drop(file, place), key


def without(rows: DataFrame, dropped: Callable[[], DataFrame], key: str) -> DataFrame:
    """The rows whose key isn't among the dropped ones, a narrow table that Spark broadcasts if it is small."""
    return rows.join(concluded(rows.sparkSession, dropped, "pipeline-dropped"), key, "left_anti").drop(key)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of identical texts, the one with the largest id."""
    rows, key = keyed(docs)

    def copies() -> DataFrame:
        groups = exact_dedup.exact_groups(rows.select(F.struct("doc_id", key).alias("doc_id"), "text"), locator=F.col(f"doc_id.{key}").cast("string"))
        return groups.where("not kept").select(f"doc_id.{key}")

    return without(rows, copies, key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group whose sets of five neighbouring words are linked at a similarity of 0.8."""
    rows, key = keyed(docs)

    def copies() -> DataFrame:
        groups = set_join.similar_groups(rows.select(F.col(key).alias("doc_id"), "text"), words=5, tenths=8)
        members = written(rows.select(F.col(key).alias("row"), "doc_id").join(groups.withColumnRenamed("doc_id", "row"), "row"), "pipeline-groups")
        first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
        kept = members.groupBy("component_id").agg(first.alias("row"))
        return members.join(kept, "row", "left_anti").select(F.col("row").alias(key))

    return without(rows, copies, key)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    rows, key = keyed(docs)

    def repeated() -> DataFrame:
        copies = mixing.whole_copies(mixing.mix(rows.select(F.col(key).alias("doc_id"), "text", "source"))).where("copies > 0")
        return copies.select(F.col("doc_id").alias(key), F.explode(F.expr("sequence(1, copies)")).alias("copy")).drop("copy")

    return rows.join(concluded(spark, repeated, "pipeline-copies"), key).drop(key)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokens.word_vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
