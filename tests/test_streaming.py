"""Streaming jobs across several runs on one checkpoint, with input that
arrives in several commits, equal the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import assert_matches
from tideway.sources.tables import read_table
from tideway.streaming.runner import table_stream


def _commit_in_parts(spark, small_dir, folder, parts=3):
    """Write page_events to ``folder`` in ``parts`` commits by arrival order."""
    events = read_table(spark, small_dir, "page_events")
    cuts = events.approxQuantile("event_seq", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = events
        if bounds[i] is not None:
            part = part.where(F.col("event_seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("event_seq") <= bounds[i + 1])
        yield part


def test_inactivity_alerts_with_state_and_timers(spark, small_dir, scratch_dir):
    from tideway.plans import events as event_jobs
    from tideway.streaming.stateful import ALERT_SCHEMA, inactivity_alerts_stream, read_output

    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    log = read_table(spark, small_dir, "page_events")
    for part in _commit_in_parts(spark, small_dir, src):
        part.write.mode("append").parquet(src)
    # made-up end-of-input row: one far-future arrival moves the watermark
    # past every pending timer (its own user gets no alert before it)
    end = log.agg(F.max("arrival_ts").alias("t")).select(
        F.lit(-1).cast("bigint").alias("event_seq"), F.lit(-1).cast("bigint").alias("guid"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("bigint").alias("event_time"),
        F.lit(None).cast("string").alias("page_id"),
        (F.col("t") + F.expr("INTERVAL 2 DAYS")).alias("arrival_ts"),
        F.lit(0).alias("src_partition"), F.lit(0).cast("bigint").alias("src_offset"))
    end.write.mode("append").parquet(src)
    inactivity_alerts_stream(table_stream(spark, src, "page_events", max_files_per_trigger=1),
                             out, ck)
    # a further run moves nothing but lets the last timers fire
    inactivity_alerts_stream(table_stream(spark, src, "page_events"), out, ck)
    got = {(r.guid, r.last_seen) for r in read_output(spark, out, ALERT_SCHEMA).collect()}
    want = {(r.guid, r.last_seen) for r in
            event_jobs.inactivity_alerts(spark, small_dir).collect()}
    assert got == want


def test_count_changelog_stream_matches_batch(spark, small_dir, scratch_dir):
    from tideway.plans import people
    from tideway.streaming.stateful import CHANGELOG_SCHEMA, count_changelog_stream, read_output

    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    rows = read_table(spark, small_dir, "people")
    cuts = rows.approxQuantile("id", [0.5], 0.0)
    for part in (rows.where(F.col("id") <= cuts[0]), rows.where(F.col("id") > cuts[0])):
        part.write.mode("append").parquet(src)
        count_changelog_stream(table_stream(spark, src, "people"), out, ck)
    assert_matches(read_output(spark, out, CHANGELOG_SCHEMA), small_dir, people.GENDER_COUNT_CHANGELOG_SQL)


def test_duplicates_stream_matches_batch(spark, small_dir, scratch_dir):
    from tideway.plans import events as event_jobs
    from tideway.streaming.stateful import REPEAT_SCHEMA, duplicates_stream, read_output

    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    for part in _commit_in_parts(spark, small_dir, src):
        part.write.mode("append").parquet(src)
        duplicates_stream(table_stream(spark, src, "page_events"), out, ck)
    assert_matches(read_output(spark, out, REPEAT_SCHEMA), small_dir, event_jobs.DUPLICATE_PAYLOADS_SQL)


def test_ttl_histories_stream_match_batch(spark, small_dir, scratch_dir):
    from tideway.plans import events as event_jobs
    from tideway.streaming.stateful import HISTORY_SCHEMA, read_output, ttl_history_stream, written_history_stream

    src = os.path.join(scratch_dir, "src")
    events = read_table(spark, small_dir, "page_events")
    median = events.select(F.percentile_approx(F.unix_micros("arrival_ts"), 0.5).alias("m")) \
        .first()["m"]
    early = events.where(F.unix_micros("arrival_ts") <= median)
    late = events.where(F.unix_micros("arrival_ts") > median)
    for job, sql in ((ttl_history_stream, event_jobs.TTL_HISTORY_REFRESH_SQL),
                     (written_history_stream, event_jobs.TTL_HISTORY_WRITE_SQL)):
        out, ck = (os.path.join(scratch_dir, f"{p}-{job.__name__}") for p in ("out", "ck"))
        folder = f"{src}-{job.__name__}"
        for part in (early, late):
            part.write.mode("append").parquet(folder)
            job(table_stream(spark, folder, "page_events"), out, ck)
        assert_matches(read_output(spark, out, HISTORY_SCHEMA), small_dir, sql)


def test_running_aggregates_stream_match_batch(spark, small_dir, scratch_dir):
    from tideway.plans import cars
    from tideway.streaming.stateful import running_aggregates_stream

    src, out, ck = (os.path.join(scratch_dir, p) for p in ("src", "out", "ck"))
    readings = read_table(spark, small_dir, "car_positions")
    # commits split by minute, so each car's readings keep arriving in order
    median = readings.approxQuantile("minute", [0.5], 0.0)[0]
    for part in (readings.where(F.col("minute") <= median), readings.where(F.col("minute") > median)):
        part.write.mode("append").parquet(src)
        running_aggregates_stream(table_stream(spark, src, "car_positions"), "car", "minute",
                                  "speed", out, ck)
    got = spark.read.parquet(out)
    assert_matches(got.select("car", "minute", F.col("running_max").cast("int").alias("max_speed")),
                   small_dir, cars.RUNNING_MAX_SPEED_SQL)
    scored = got.join(readings.where(F.col("speed").isNotNull()).select("car", "minute"),
                      ["car", "minute"], "left_semi")
    assert_matches(scored.select("car", "minute", F.col("running_sum").alias("speed_sum")),
                   small_dir, cars.RUNNING_SPEED_SUM_SQL)
    assert_matches(scored.select("car", "minute",
                                 F.expr("running_sum div running_count").alias("avg_speed")),
                   small_dir, cars.RUNNING_AVG_SPEED_SQL)
