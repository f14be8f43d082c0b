"""File sources and sinks: header CSV batches, appends, replacements, day folders.

CSV options are chosen so text survives a round trip exactly: spaces are not
trimmed, quotes are doubled (RFC 4180), values may span lines, and an empty
text (written quoted) stays apart from NULL (written as nothing).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce, wraps

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"

# Reader stand-in for NULL: an unquoted empty field reads as NULL and a quoted
# empty field as empty text only when the reader's own null marker is
# something that never occurs in the data.
_READ_NULL_MARKER = "\u0001"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

CSV_READ_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": _READ_NULL_MARKER,
    "mode": "PERMISSIVE",
}


_STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@contextmanager
def joint_listing(spark: SparkSession) -> Iterator[None]:
    """List many files or folders in as many tasks as run at once; Spark would start one for each."""
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * spark.sparkContext.defaultParallelism)}):
        yield


def lists_jointly(job: Callable) -> Callable:
    """``job``, whose first argument is the session, with ``joint_listing`` throughout."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with joint_listing(spark):
            return job(spark, *args, **kwargs)

    return run


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Paths of all files below ``folder`` whose names match ``pattern``, in order; contents are not read."""
    with joint_listing(spark):
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", pattern).load(folder).select("path"))
    return sorted(r.path for r in found.collect())


def path_below(folder: str, path: str) -> str:
    """``path`` relative to ``folder``; either may name its store (``file:``, ``hdfs://host``) or not."""
    return posixpath.relpath(re.sub(_STORE, "", path), re.sub(_STORE, "", folder))


def file_below(folder: str, path_col: str) -> Column:
    """The same for a column of URL-encoded file paths, as Spark's file metadata gives them."""
    plain = F.regexp_replace(F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B"))), _STORE, "")
    return F.substr(plain, F.lit(len(posixpath.normpath(re.sub(_STORE, "", folder))) + 2))


def move_files(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Move files within their store, several at once, making the folders that the new paths need.

    ``moves`` are pairs of an old and a new path.
    """
    if not moves:
        return
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(moves[0][0]).getFileSystem(spark._jsc.hadoopConfiguration())

    def move(pair: tuple[str, str]) -> None:
        if not store.rename(path(pair[0]), path(pair[1])):
            raise OSError(f"cannot move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda folder: store.mkdirs(path(folder)), {posixpath.dirname(target) for _, target in moves}))
        list(pool.map(move, moves))


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move one file within its store."""
    move_files(spark, [(source, target)])


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def claim(spark: SparkSession, paths: Sequence[str], hours: float = 6.0) -> list[str]:
    """Create the files that don't exist yet, each atomically; returns those that this caller now holds.

    A file older than ``hours`` belongs to a run that broke off: one caller can take it
    over, by moving it aside first.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def take(name: str) -> bool:
        path = jvm.org.apache.hadoop.fs.Path(name)
        store = path.getFileSystem(conf)
        if store.createNewFile(path):
            return True
        try:
            age = time.time() - store.getFileStatus(path).getModificationTime() / 1000
            aside = jvm.org.apache.hadoop.fs.Path(path.getParent(), f"_broken-off-{uuid.uuid4().hex}")
            return age > hours * 3600 and store.rename(path, aside) and store.createNewFile(path)
        except Py4JJavaError:  # its holder has just released it
            return False

    with ThreadPoolExecutor(16) as pool:
        return [name for name, mine in zip(paths, pool.map(take, paths)) if mine]


def release(spark: SparkSession, claimed: Sequence[str]) -> None:
    """Remove files that ``claim`` gave to this caller."""
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda name: remove_folder(spark, name), claimed))


def batch_folder_name(table: str, run_time: dt.datetime) -> str:
    """``<table>_<yyyy-MM-dd_HH-mm-ss>`` for a run time."""
    return f"{table}_{run_time.strftime(STAMP_FORMAT)}"


def write_csv_batch(df: DataFrame, root: str, table: str, run_time: dt.datetime) -> str:
    """Write ``df`` as header CSV under ``<root>/<table>_<stamp>/``, replacing that folder.

    Returns the folder written.
    """
    path = f"{root.rstrip('/')}/{batch_folder_name(table, run_time)}"
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read header CSV files of one known layout as text, columns in ``columns`` order."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.options(**CSV_READ_OPTIONS).option("header", "true")
            .option("enforceSchema", "false").schema(schema).csv(paths))


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The names in the first line of a CSV file; no more than the start of the file is read."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    stream = file.getFileSystem(conf).open(file)
    text, ends = b"", []
    try:
        stream = codec.createInputStream(stream) if codec else stream
        while more := bytes(stream.readNBytes(8192)):
            text += more
            ends = [m.start() for m in re.finditer(b"[\r\n]", text) if text.count(b'"', 0, m.start()) % 2 == 0][:1]
            if ends:
                break
    finally:
        stream.close()
    line = text[:ends[0]] if ends else text
    return tuple(next(csv.reader(io.StringIO(line.decode("utf-8-sig"), newline="")), []))


@lists_jointly
def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Read many header CSV files as one text table, binding every value by its own file's header.

    Files may list the columns in any order or lack some.  Those with the same header are
    read together, each value by its place in it, so all rows are scanned once
    and a reordered header never swaps values.  A column absent from a file's header is
    NULL text.  Adds ``src_path``, the file each row came from.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(paths).select("path").collect()]
    layouts: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda f: csv_header(spark, f), files)):
            layouts.setdefault(header, []).append(file)
    tables = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, "src_path"]))]
    for header, same in layouts.items():
        if header:
            schema = ", ".join(f"_c{i} string" for i in range(len(header)))
            rows = spark.read.options(**CSV_READ_OPTIONS).option("header", "true").schema(schema).csv(same)
            picked = [(F.col(f"_c{header.index(c)}") if c in header else F.lit(None).cast("string")).alias(c) for c in columns]
            tables.append(rows.select(*picked, F.col("_metadata.file_path").alias("src_path")))
    return reduce(DataFrame.unionByName, tables[1:] or tables)


def if_present(reader, *args, **kwargs) -> DataFrame | None:
    """Run a reader; ``None`` when its path does not exist.  Every other read error propagates."""
    try:
        return reader(*args, **kwargs)
    except AnalysisException as exc:
        if getattr(exc, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def optional_input(reader, *args, **kwargs) -> DataFrame | None:
    """The same; ``None`` also when there are no rows."""
    df = if_present(reader, *args, **kwargs)
    return None if df is None or df.isEmpty() else df


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, creating it on first write."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a Parquet table in full with ``df`` (drop and recreate)."""
    df.write.mode("overwrite").parquet(path)


def clustered_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring rows of equal ``keys`` together in one pass, before a write partitioned by them.

    A small key then becomes one file instead of one for each input task; Spark
    splits a key that holds a large share of the rows over several tasks.
    """
    return df.hint("rebalance", *[F.col(k) for k in keys])


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` replacing only the partitions it contains.

    Re-running the same batches replaces their partitions instead of adding
    rows a second time, so a retried load is exactly-once per partition.
    """
    (clustered_by(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def split_by_day(df: DataFrame, path: str, day: str = "day") -> None:
    """Write rows into one folder per ``day`` value (``day=yyyy-MM-dd``); rows
    with a NULL day must be removed first.  Rows are clustered by day (see
    ``clustered_by``), so a day is written by few tasks and a very large day
    by several."""
    clustered_by(df, [day]).write.mode("overwrite").partitionBy(day).parquet(path)
