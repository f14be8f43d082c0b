"""Reading tables from a relational database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC.

    With a numeric ``partition_column`` and its bounds, Spark issues
    ``num_partitions`` range queries in parallel instead of one query read
    by one task; filters and column selections on the result are pushed
    into those queries.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        raise ValueError("partitioned reads need lower_bound and upper_bound")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table, creating it on first write."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
