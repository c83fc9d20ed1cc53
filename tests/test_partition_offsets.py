"""A partitioned log is read onward over restarts, each partition from its own offset."""

from __future__ import annotations

from pyspark.sql import functions as F

from tideway.sources.tables import SCHEMAS
from tideway.streaming.runner import table_stream
from tideway.streaming.state import partition_offsets, read_partitions_onward


def test_each_partition_continues_from_its_own_offset(spark, scratch_dir):
    source, out, checkpoint = (f"{scratch_dir}/{name}" for name in ("source", "out", "checkpoint"))
    saved = spark.createDataFrame([(0, 2), (1, 5), (9, 4)], "src_partition int, next_offset bigint")

    def commit(*positions):
        rows = spark.createDataFrame(positions, "src_partition int, src_offset bigint")
        given = rows.columns
        rows.select(*[F.col(n) if n in given else F.lit(None).cast(kind).alias(n) for n, kind in
                      (field.strip().split(" ") for field in SCHEMAS["page_events"].split(","))]
                    ).write.mode("append").parquet(source)
        read_partitions_onward(table_stream(spark, source, "page_events"), saved, out, checkpoint, snapshot_every=2)
        delivered = sorted((r.batch_id, r.src_partition, r.src_offset) for r in spark.read.parquet(f"{out}/rows").collect())
        return delivered, {r.src_partition: (r.rows_read, r.next_offset) for r in partition_offsets(spark, out, saved).collect()}

    first = [(0, 0, 2), (0, 0, 3), (0, 0, 3), (0, 2, 0)]
    assert commit((0, 1), (0, 2), (0, 3), (0, 3), (1, 4), (2, 0), (None, 7), (2, None)) == (
        first, {0: (3, 4), 1: (0, 5), 2: (1, 1), 9: (0, 4)})
    second = first + [(1, 0, 4), (1, 1, 5)]
    assert commit((0, 3), (0, 4), (1, 5)) == (second, {0: (4, 5), 1: (1, 6), 2: (1, 1), 9: (0, 4)})
    # after a snapshot of the offsets
    assert commit((0, 4), (0, 6), (2, 1)) == (second + [(2, 0, 6), (2, 2, 1)], {0: (5, 7), 1: (1, 6), 2: (2, 2), 9: (0, 4)})
