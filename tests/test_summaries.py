"""Loads of the daily page summary: corrections by late events, and repeats."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import functions as F

from tideway.plans.summaries import create_summary_tables, load_arrival_day

DAY = 86_400_000
# made-up events for the test: arrival day, event_seq, guid, event_time, page_id, src_offset
ROWS = [(1, 1, 7, DAY + 5, "a", 1), (1, 2, 7, DAY + 9, "a", 2), (1, 3, 8, DAY + 1, None, 3), (1, 4, 8, None, "a", 4),
        (2, 5, 7, DAY + 9, "a", 2), (2, 6, 9, DAY + 2, "a", 5), (2, 7, 8, DAY + 1, "a", 3), (2, 8, 8, 2 * DAY, "a ", 4)]


def test_late_events_correct_earlier_days_and_repeats_change_nothing(spark):
    database = f"summary_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    create_summary_tables(spark, database)
    events = spark.createDataFrame(ROWS, "d int, event_seq bigint, guid bigint, event_time bigint, page_id string, "
                                         "src_offset bigint").withColumns(
        {"src_partition": F.lit(0), "arrival_ts": F.timestamp_seconds(F.col("d") * 86_400)})

    def load(day: int) -> set:
        load_arrival_day(events.where(F.col("d") == day), datetime.date(1970, 1, 1 + day), database)
        return {(r.day.day - 1, r.page_id, r.views, r.users, r.first_time - DAY, r.last_time - DAY)
                for r in spark.table(f"{database}.daily_page_summary").collect()}

    assert load(1) == {(1, "a", 2, 1, 5, 9)}
    after = {(1, "a", 3, 2, 2, 9), (2, "a ", 1, 1, DAY, DAY)}
    assert load(2) == after
    assert load(1) == after
    assert load(2) == after
    assert load(3) == after


def test_a_load_of_one_day_is_written_by_several_tasks(spark):
    database = f"summary_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    create_summary_tables(spark, database)
    events = spark.range(200).select(
        F.col("id").alias("event_seq"), F.col("id").alias("guid"), F.lit(DAY).alias("event_time"), F.lit("a").alias("page_id"),
        F.timestamp_seconds(F.lit(86_400)).alias("arrival_ts"), F.lit(0).alias("src_partition"), F.col("id").alias("src_offset"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        load_arrival_day(events, datetime.date(1970, 1, 2), database)
    finally:
        spark.conf.set(merging, "true")
    assert len(spark.table(f"{database}.page_users").inputFiles()) > 1
    assert [(r.views, r.users) for r in spark.table(f"{database}.daily_page_summary").collect()] == [(200, 200)]
