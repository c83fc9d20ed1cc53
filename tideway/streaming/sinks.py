"""Idempotent micro-batch sinks.

``foreachBatch`` runs a micro-batch at least once: after a failure the
same batch id is replayed with the same rows. Every sink here writes a
batch into its own ``batch_id=<n>`` partition with dynamic partition
overwrite, so a replay replaces exactly what the failed attempt wrote and
nothing is written twice. Readers fold the batch partitions (an append
log) into the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id`` (replacing a previous
    attempt of the same batch). Rows are dealt by the folders they go to, so a
    folder gets few files; adaptive execution splits a folder that has many rows."""
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    out = df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, BATCH_COL).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """The rows of all written batches (only those below ``before`` when
    given), or None when nothing was written yet. Without ``schema`` the folder
    must hold a file to infer it from."""
    if not _exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < F.lit(before))
    return df


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
