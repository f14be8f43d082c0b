"""Helpers the corpus jobs share: tables written once, and running totals that spread hot groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from threading import local
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.sources.files import remove_folder, settings
from martwright.sources.tables import run_folder


#: Deletes a finished query's shuffle files at once rather than when the driver next collects garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of every table that ``written`` made and that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: The same folders in order, for each thread.
_thread = local()


def written(df: DataFrame, job: str, spent: tuple[DataFrame, ...] = ()) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Later steps then read finished files instead of repeating the work, also
    after the loss of an executor.  ``spent`` are earlier results of this function
    that nothing but ``df`` still reads; their files are removed once ``df`` is complete.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    with settings(spark, {CLEAN_SHUFFLES: "true"}):
        df.write.parquet(folder)
    for table in spent:
        remove_folder(spark, _folders.pop(table))
    out = spark.read.schema(df.schema).parquet(folder)
    _folders[out] = folder
    _thread.made = [*getattr(_thread, "made", []), folder]
    return out


def concluded(spark: SparkSession, make: Callable[[], DataFrame], job: str) -> DataFrame:
    """The result of ``make`` written, and all tables that ``make`` wrote on the way removed."""
    before = set(getattr(_thread, "made", []))
    out = written(make(), job)
    for folder in set(_thread.made) - before - {_folders[out]}:
        remove_folder(spark, folder)
    return out


def row_numbers(rows: DataFrame, row: str, out: str) -> DataFrame:
    """Add ``out``: the place, from 0, of each row in the order of ``row``, as ``monotonically_increasing_id`` gave it.

    Such ids hold the number of a partition above bit 33 and the place in it below,
    so only the partitions' sizes have to be summed.
    """
    part = F.shiftright(row, 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.col("_start") + F.col(row).bitwiseAND((1 << 33) - 1)
    return rows.withColumn("_part", part).join(starts, "_part").withColumn(out, place).drop("_part", "_start")


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def portions(texts: pd.Series, characters: int = 2_000_000) -> Iterator[pd.Series]:
    """The texts of a batch in order, a few at a time: up to about ``characters``, or a single longer text."""
    ends = np.cumsum([len(t or "") for t in texts]) // characters
    for _, some in texts.groupby(ends, sort=False):
        yield some


def starts_within(df: DataFrame, group: str, row: str, size: str, out: str, per_bucket: int = 20_000) -> DataFrame:
    """Add ``out``: the total ``size`` of all earlier rows of the same ``group``.

    Rows are ordered by a hash of ``row``, then by ``row`` itself; rows that share it come in any order.  Each group is dealt
    over buckets of about ``per_bucket`` rows; only the bucket totals are summed
    group-wide, so a group that holds most rows still spreads over many tasks.
    A NULL group is a group of its own.
    """
    buckets = max(1, df.count() // per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(row), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy(group, "_bucket").agg(F.sum(size).alias("_sum"))
              .select(F.col(group).alias("_group"), F.col("_bucket").alias("_of"),
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(group, "_bucket").orderBy(row).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_inner", F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(firsts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(out, F.col("_first") + F.col("_inner"))
            .drop("_bucket", "_inner", "_group", "_of", "_first"))
