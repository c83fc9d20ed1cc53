"""Relational tables over JDBC, read in parallel by ranges of a numeric
column.

Needs the database's JDBC driver on the class path and a database every
executor can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                          properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``column``; each
    range is one query and one task, and every row falls in exactly one
    range (the first and last ranges are open-ended)."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=properties or {})
