"""Change logs with snapshots: keyed tables that micro-batches keep current.

A batch appends its changes under its own id. Folding a log gives a shorter log
that means the same, and every few batches the folded log is written as a
snapshot. Readers take the last snapshot and the batches after it, so what they
read follows the size of the table and not the length of its history.

Snapshots are written by the batch they end with. A batch that runs again after a
failure reads only snapshots older than itself, and replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.streaming.sinks import BATCH_COL, read_batches, write_batch

#: Batches between two snapshots.
SNAPSHOT_EVERY = 8


@dataclass(frozen=True)
class ChangeLog:
    """A log at ``path`` whose rows have ``schema``, which ends in the batch id.

    ``fold(changes)`` keeps what later changes leave of earlier ones, as rows of
    the same schema: folding a folded log with newer changes must equal folding
    all of them. ``parts`` are columns the files are parted by; filters on them
    skip files."""

    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    parts: tuple[str, ...] = ()
    every: int = SNAPSHOT_EVERY

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, and a snapshot if one is due."""
        spark = changes.sparkSession
        write_batch(changes, self.path, batch_id, self.parts)
        if (batch_id + 1) % self.every == 0:
            folded = self.fold(self.changes(spark, batch_id + 1, snapshots_before=batch_id))
            if self.parts:
                folded = folded.hint("rebalance", *self.parts)
            folded.write.mode("overwrite").partitionBy(*self.parts).parquet(self._snapshot(batch_id))

    def changes(self, spark: SparkSession, before: int | None = None, where: Column | None = None,
                snapshots_before: int | None = None) -> DataFrame | None:
        """The last snapshot and all later changes of batches below ``before``; None before the
        first batch. ``where`` filters both, by ``parts`` without reading the rest."""
        log = read_batches(spark, self.path, self.schema, before)
        if log is None:
            return None
        last = self._last_snapshot(spark, before if snapshots_before is None else snapshots_before)
        if last is not None:
            held = spark.read.schema(self.schema).parquet(self._snapshot(last))
            log = log.where(F.col(BATCH_COL) > last).unionByName(held)
        return log if where is None else log.where(where)

    def table(self, spark: SparkSession, before: int | None = None, where: Column | None = None) -> DataFrame | None:
        """The folded log."""
        changes = self.changes(spark, before, where)
        return None if changes is None else self.fold(changes)

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.path}_snapshots/upto={batch_id}"

    def _last_snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        """The last batch below ``before`` with a whole snapshot."""
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}_snapshots/upto=*/_SUCCESS")
        found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        ends = [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]
        return max((n for n in ends if before is None or n < before), default=None)
