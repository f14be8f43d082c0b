"""Exact deduplication with a disk-backed streaming state that never expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.work import CLEAN_SHUFFLES, settings, text_or_empty, written
from martwright.sources.tables import read_table, run_folder

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Off: each of many small stores would reserve megabytes of disk for its logs.
RESERVE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def update_state(spark: SparkSession, arrivals: str, schema, work: str) -> None:
    """Bring the digest state in ``work`` up to date with the files in ``arrivals``.

    The state keeps, for every digest ever seen, the largest id, the file that
    row came from and the number of rows.  It lives in RocksDB on the executors'
    disks, is checkpointed below ``work`` and has no time limit, so later calls
    with new files continue it.  Rows of one digest are combined in each task
    before the shuffle.
    """
    with settings(spark, {STATE_STORE: ROCKSDB, RESERVE: "false", CLEAN_SHUFFLES: "true"}):
        stream = spark.readStream.schema(schema).parquet(arrivals)
        state = stream.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"),
                                             F.max_by("locator", "doc_id").alias("keep_locator"))
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(lambda rows, n: rows.write.mode("overwrite").parquet(f"{work}/state/batch={n}"))
         .trigger(availableNow=True).start().awaitTermination())


def current_state(spark: SparkSession, work: str) -> DataFrame:
    """The latest state of every digest: counts only grow, so the largest count is the newest."""
    last = F.max(F.struct("group_size", "keep_id", "keep_locator")).alias("s")
    return spark.read.parquet(f"{work}/state").groupBy("digest").agg(last).select("digest", "s.*")


def differing_digests(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Digests that stand for more than one text, found by comparing the full bytes of all hits.

    Only rows whose digest occurs again are compared.  Equal texts are combined
    in each task before the shuffle, so a large group of copies stays small.
    """
    hits = members.where("group_size > 1").select("doc_id", "digest").distinct()
    return (texts.join(hits.hint("shuffle_hash"), "doc_id").groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"))


def exact_groups(docs: DataFrame, digest=lambda text: F.sha2(text, 256), locator: Column | None = None) -> DataFrame:
    """Group documents whose texts are the same bytes; the row with the largest id of each group stays.

    Takes ``doc_id`` and ``text`` of ``docs`` and returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (the digest).
    A NULL text counts as empty.  Rows without an id stay only if no row of their
    group has one.  Rows that repeat both id and text count in ``group_size`` and
    share one answer.  ``locator`` tells where a row's text is kept, by default its
    file.  An empty table gives an empty result.  Should two texts
    ever share a digest, the job stops rather than lose one.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    place = F.input_file_name() if locator is None else locator
    keyed = written(docs.select("doc_id", digest(text_or_empty("text")).alias("digest"), place.alias("locator")), "exact-dedup-digests")
    if keyed.isEmpty():
        return keyed.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
                            F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    work = run_folder(spark, "exact-dedup-state")
    update_state(spark, keyed.inputFiles()[0].rpartition("/")[0], keyed.schema, work)
    members = keyed.join(current_state(spark, work), "digest")
    with settings(spark, {CLEAN_SHUFFLES: "true"}):
        clash = differing_digests(texts, members).head(1)
    if clash:
        raise ValueError(f"two different texts share the digest {clash[0].digest}")
    return members.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts over the whole documents table."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
