"""Reading a partitioned log onward, each partition from its own offset.

Every micro-batch delivers the rows past the offsets known before it and saves
the offsets it reached under its own id. A batch that runs again after a failure
starts from the same offsets and replaces what its first attempt wrote, so a
restart neither repeats nor skips a position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.streaming.change_logs import SNAPSHOT_EVERY, ChangeLog
from tideway.streaming.runner import run_until_caught_up
from tideway.streaming.sinks import BATCH_COL, read_batches, write_batch

OFFSETS_SCHEMA = "src_partition int, rows_read bigint, next_offset bigint, batch_id bigint"


def _furthest(log: DataFrame) -> DataFrame:
    return log.groupBy("src_partition").agg(F.sum("rows_read").alias("rows_read"), F.max("next_offset").alias("next_offset"),
                                            F.max(BATCH_COL).alias(BATCH_COL))


def _offset_log(path: str, every: int = SNAPSHOT_EVERY) -> ChangeLog:
    return ChangeLog(f"{path}/offsets", OFFSETS_SCHEMA, _furthest, every=every)


def partition_offsets(spark: SparkSession, path: str, saved: DataFrame, before: int | None = None) -> DataFrame:
    """``(src_partition, rows_read, next_offset)`` after the batches below ``before``, or all.

    ``saved(src_partition, next_offset)`` is where the first run started.
    """
    reached = saved.select("src_partition", F.lit(0).cast("bigint").alias("rows_read"), "next_offset",
                           F.lit(-1).cast("bigint").alias(BATCH_COL))
    changes = _offset_log(path).changes(spark, before)
    return _furthest(reached if changes is None else reached.unionByName(changes)).drop(BATCH_COL)


def read_partitions_onward(log: DataFrame, saved: DataFrame, path: str, checkpoint: str,
                           snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Deliver the new rows of ``log`` to ``path``/rows, each partition from its own offset.

    Partitions that ``saved`` doesn't list are read from their start. A position
    below its partition's offset was delivered by an earlier batch and is left
    out; within one batch every copy of a position is delivered. Rows without a
    partition or offset have no place in the log and are left out.
    """
    spark = log.sparkSession

    def deliver(batch: DataFrame, batch_id: int) -> None:
        known = partition_offsets(spark, path, saved, batch_id).drop("rows_read")
        fresh = batch.where(F.col("src_partition").isNotNull()).join(known, "src_partition", "left").where(
            F.col("src_offset") >= F.coalesce("next_offset", "src_offset"))
        write_batch(fresh.select(*batch.columns), f"{path}/rows", batch_id)
        delivered = read_batches(spark, f"{path}/rows", f"src_partition int, src_offset bigint, {BATCH_COL} bigint")
        _offset_log(path, snapshot_every).append(
            delivered.where(F.col(BATCH_COL) == batch_id).groupBy("src_partition").agg(
                F.count("*").alias("rows_read"), (F.max("src_offset") + 1).alias("next_offset")), batch_id)

    run_until_caught_up(log.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint))
