"""Flat token files and the token count of every document in them, found by their end ids alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.tokens import WordEncoder, word_vocabulary
from martwright.llm.work import settings, text_or_empty, written
from martwright.sources.tables import read_table, run_folder

#: Ids are big-endian unsigned 16-bit numbers.
ID_TYPE, ID_BYTES = ">u2", 2
#: The character whose UTF-8 bytes are the end id, so that Spark's text writer can set it after each document.
END = "\u07ff"
#: Above every id of the word vocabulary.
END_ID = int.from_bytes(END.encode(), "big")
#: Documents in one file; a file is read as a whole and must stay below 2 GB.
PER_FILE = 20_000


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, per_file: int = PER_FILE) -> DataFrame:
    """Write all texts as flat files of 16-bit ids, each text followed by the end id.

    The files hold nothing else: no index, no lengths, no document ids.  Documents
    stay in the order of the input, so no text is shuffled.  ``docs`` must be a table
    read from files, whose rows come in the same order each time.  Returns the place
    of each document (``row``: the part's number above bit 33, its place in that part
    below) with its ``doc_id``.
    """
    spark = docs.sparkSession

    def encode(batches):
        encoder = WordEncoder(tokenizer_file, special_as_text=True)
        if encoder.whole.get_vocab_size() > END_ID:
            raise ValueError("the vocabulary is too large for 16-bit ids")
        for rows in batches:
            yield pd.DataFrame({"ids": [np.frombuffer(ids, "<u4").astype(ID_TYPE).tobytes() for ids in encoder.encode_all(rows["text"])]})

    # Otherwise the files would be split by the number of executors, which may change between the two scans.
    with settings(spark, {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)}):
        (docs.select(text_or_empty("text").alias("text")).mapInPandas(encode, "ids binary").select(F.col("ids").cast("string"))
         .write.option("lineSep", END).option("maxRecordsPerFile", per_file).text(folder))
        return written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id"), "token-file-places")


def count_tokens(spark: SparkSession, folder: str, per_file: int = PER_FILE, block_bytes: int = 4 << 20) -> DataFrame:
    """The number of tokens of each document in the files of ``write_token_files``, without its end id.

    The files are cut into blocks.  Every block is searched for the end id at once; a
    running total over the block summaries of a file, one small row for each block,
    tells where the document at a block's edge began, be it many blocks earlier.
    Ids after the last end id of a file make no document.  Returns ``row``, the
    document's place as the writer gave it, and ``n_tokens``.
    """
    if block_bytes % ID_BYTES:
        raise ValueError("a block must hold whole ids")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    part, chunk = (F.regexp_extract("path", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    blocks = (files.select((F.shiftleft(part, 33) + chunk * per_file).alias("file"), "content",
                           F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})")).alias("block"))
              .select("file", "block", F.expr(f"substring(content, int(block * {block_bytes} + 1), {block_bytes})").alias("ids")))

    def search(batches):
        for rows in batches:
            found = [np.flatnonzero(np.frombuffer(b, ID_TYPE) == END_ID) for b in rows["ids"]]
            yield pd.DataFrame({"file": rows["file"], "block": rows["block"], "ends": found})

    ends = written(blocks.mapInPandas(search, "file long, block long, ends array<long>"), "token-file-ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("block") * (block_bytes // ID_BYTES)
    summary = ends.select("file", "block", F.size("ends").alias("n"), (offset + F.try_element_at("ends", F.lit(-1))).alias("last"))
    scanned = summary.select("file", "block", (F.col("file") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("first"),
                             F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(-1)).alias("previous"))
    lengths = F.expr("transform(ends, (e, i) -> offset + e - IF(i = 0, previous, offset + ends[greatest(i - 1, 0)]) - 1)")
    return (ends.withColumn("offset", offset).join(scanned, ["file", "block"]).select("first", F.posexplode(lengths).alias("i", "n_tokens"))
            .select((F.col("first") + F.col("i")).alias("row"), "n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the whole documents table as flat token files and count the tokens of each document from them.

    A NULL or empty text has none.  Returns ``doc_id`` and ``n_tokens``.
    """
    folder = run_folder(spark, "token-files")
    places = write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file or word_vocabulary())
    return places.join(count_tokens(spark, folder), "row").select("doc_id", "n_tokens")
