"""Checking drops against a catalogue table that declares their columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.contracts import RAW_TABLE
from martwright.functions.parse import parse_date, parse_decimal, parse_timestamp, parse_whole
from martwright.sources.tables import read_table

FOUND = "table_name string, physical_name string, type string, row_count bigint, missing bigint, mistyped bigint"


def read_as(column: str, declared: str) -> Column | None:
    """The value of a text column in its declared type, NULL where it doesn't read as one; None if any text does."""
    kind = declared.strip().upper()
    if kind == "INTEGER":
        return parse_whole(column)
    if size := re.fullmatch(r"NUMERIC\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", kind):
        return parse_decimal(column, int(size[1]), int(size[2]))
    if kind == "DATE":
        return parse_date(column, ("yyyy-MM-dd",))
    return parse_timestamp(column) if kind == "TIMESTAMP" else None


def column_findings(drop: DataFrame, table: str, declared: list[tuple[str, str]]) -> DataFrame:
    """Missing and mistyped values of each declared (column, type), all counted in one pass over the drop."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, (name, kind) in enumerate(declared):
        quoted = f"`{name}`"
        missing = F.col(quoted).isNull() | (F.col(quoted) == "") if name in drop.columns else F.lit(True)
        typed = read_as(quoted, kind) if name in drop.columns else None
        counts += [F.count_if(missing).alias(f"missing{i}"),
                   (F.lit(0) if typed is None else F.count_if(~missing & typed.isNull())).cast("bigint").alias(f"mistyped{i}")]
    found = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("physical_name"), F.lit(kind).alias("type"),
                      F.col("rows").alias("row_count"), F.col(f"missing{i}").alias("missing"), F.col(f"mistyped{i}").alias("mistyped"))
             for i, (name, kind) in enumerate(declared)]
    return drop.agg(*counts).select(F.inline(F.array(*found)))


def catalogue_conformance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared column with its missing values and those that don't read as the declared type.

    Only the declarations reach the driver: they decide which counts each drop's single scan makes.
    """
    catalogue = read_table(spark, tables_dir, "table_catalogue").where(F.col("table_name").isin(*RAW_TABLE))
    declared: dict[str, list[tuple[str, str]]] = {}
    for table, name, kind in sorted(catalogue.select("table_name", "physical_name", "type").distinct().collect()):
        declared.setdefault(table, []).append((name, kind))
    found = spark.createDataFrame([], FOUND)
    for table, columns in declared.items():
        found = found.unionByName(column_findings(read_table(spark, tables_dir, RAW_TABLE[table]), table, columns))
    required = F.coalesce(F.col("mode") == "REQUIRED", F.lit(False))
    return catalogue.join(found, ["table_name", "physical_name", "type"]).select(
        "entry_id", "table_name", F.col("physical_name").alias("column_name"), required.alias("required"),
        F.coalesce(F.col("primary_key") == "Y", F.lit(False)).alias("is_key"), "row_count", "missing", "mistyped",
        ((F.col("mistyped") == 0) & (~required | (F.col("missing") == 0))).alias("passed"))
