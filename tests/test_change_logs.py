"""Change logs with snapshots: same tables as without, from fewer rows."""

from __future__ import annotations

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from tideway.sources.tables import SCHEMAS
from tideway.streaming import stateful
from tideway.streaming.change_logs import ChangeLog
from tideway.streaming.runner import table_stream

SCHEMA = "k int, v int, batch_id bigint"


def newest(log):
    return log.groupBy("k").agg(F.max_by(F.struct("v", "batch_id"), "batch_id").alias("c")).select("k", "c.*")


@pytest.mark.parametrize("every", [1, 3, 100])
def test_tables_do_not_depend_on_snapshots(spark, scratch_dir, every):
    rng, log, expected = random.Random(every), ChangeLog(f"{scratch_dir}/log", SCHEMA, newest, every=every), {}
    assert log.table(spark) is None
    for batch in range(7):
        changes = {rng.randrange(20): rng.randrange(100) for _ in range(8)}
        rows = spark.createDataFrame([*changes.items()], "k int, v int")
        log.append(rows, batch)
        if batch % 2:
            # a failed attempt of the batch is replaced, its snapshot too
            log.append(rows.withColumn("v", F.col("v") + 1), batch)
            log.append(rows, batch)
        before = dict(expected)
        expected |= changes
        assert {r.k: r.v for r in log.table(spark).collect()} == expected
        if before:
            assert {r.k: r.v for r in log.table(spark, before=batch).collect()} == before


def test_rows_read_do_not_grow_with_history(spark, scratch_dir):
    log = ChangeLog(f"{scratch_dir}/log", SCHEMA, newest, every=2)
    read = []
    for batch in range(8):
        log.append(spark.createDataFrame([(k, batch) for k in range(10)], "k int, v int"), batch)
        read.append(log.changes(spark).count())
    assert max(read) <= 20 and read[-1] == 10


def test_repeats_are_found_in_any_earlier_batch(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    rng, arrival, rows = random.Random(4), 0, []
    for _ in range(4):
        part = []
        for _ in range(60):
            arrival += 1
            # made-up events over three days, some without a time, user or page
            time = rng.choice([None, rng.randrange(3) * stateful.DAY_MS + 5])
            part.append((arrival, rng.choice([None, 1, 2, 3]), rng.choice("ab"), time, rng.choice([None, "p", "q"]),
                         datetime.datetime.fromtimestamp(arrival * 60, datetime.UTC), 0, arrival))
        rows += part
        spark.createDataFrame(part, SCHEMAS["page_events"]).write.mode("append").parquet(src)
        stateful.duplicates_stream(table_stream(spark, src, "page_events"), out, ck, snapshot_every=2)
    copies, expected = {}, set()
    for seq, *payload, _, _, _ in rows:
        first, n = copies.get(tuple(payload), (seq, 0))
        copies[tuple(payload)] = first, n + 1
        expected |= {(seq, first, n + 1)} if n else set()
    assert {tuple(r) for r in stateful.read_output(spark, out, stateful.REPEAT_SCHEMA).collect()} == expected
    day = stateful.payload_log(f"{out}_payloads", 2).changes(spark, where=F.col("event_day") == 1)
    assert {r.event_time for r in day.collect()} == {stateful.DAY_MS + 5}
