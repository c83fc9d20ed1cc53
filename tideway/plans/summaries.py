"""A daily summary of page traffic, kept in tables and loaded one arrival day at
a time. Events that arrive late correct the days they belong to, and a load can
be repeated without changing anything.

Each load writes only its own partitions of the two tables behind the summary:
``first_arrivals``, the events it brought first, and ``page_users``, the same
events added up per user. From the second it renews the touched days.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.time import utc_date_of_ms
from tideway.sinks import insert_select, run_folder
from tideway.sources.tables import read_table

#: Columns of each table, and what it is partitioned by.
SUMMARY_TABLES = {
    "first_arrivals": ("src_partition INT, src_offset BIGINT, guid BIGINT, event_time BIGINT, page_id STRING, "
                       "loaded DATE", "loaded"),
    "page_users": ("page_id STRING, guid BIGINT, views BIGINT, first_time BIGINT, last_time BIGINT, "
                   "day DATE, loaded DATE", "day, loaded"),
    "daily_page_summary": ("page_id STRING, views BIGINT, users BIGINT, first_time BIGINT, last_time BIGINT, "
                           "day DATE", "day"),
}


def create_summary_tables(spark: SparkSession, database: str) -> None:
    """Create the summary and the tables behind it in ``database`` where they are
    missing. An overwriting insert replaces only the partitions it has rows for."""
    for name, (columns, partitions) in SUMMARY_TABLES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
                  f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partitions})")


def load_arrival_day(arrivals: DataFrame, loaded: datetime.date, database: str) -> None:
    """Bring the events that arrived on the day ``loaded`` into the summary.

    A source position that an earlier day delivered is a redelivery and is left
    out. Positions are looked up only in the range of offsets this load brings.
    """
    spark, day = arrivals.sparkSession, F.lit(loaded)
    timed = arrivals.where(F.col("event_time").isNotNull())
    low, high = timed.agg(F.min("src_offset"), F.max("src_offset")).first()
    if low is None:
        return
    position = ["src_partition", "src_offset"]
    first = timed.groupBy(*position).agg(F.min_by(
        F.struct("guid", "event_time", "page_id"), F.struct("arrival_ts", "event_seq")).alias("row"))
    known = spark.table(f"{database}.first_arrivals").where(
        (F.col("loaded") < day) & F.col("src_offset").between(low, high)).select(*position)
    insert_select(first.join(known, position, "left_anti").select(*position, "row.*", day),
                  f"{database}.first_arrivals", overwrite=True)

    views = spark.table(f"{database}.first_arrivals").where((F.col("loaded") == day) & F.col("page_id").isNotNull())
    per_user = views.groupBy("page_id", "guid", utc_date_of_ms("event_time").alias("day")).agg(
        F.count("*").alias("views"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    # written as they were added up: dealt out by day, a load's few days would keep only few tasks busy
    insert_select(per_user.select("page_id", "guid", "views", "first_time", "last_time", "day", day),
                  f"{database}.page_users", overwrite=True)

    users = spark.table(f"{database}.page_users")
    touched = [row.day for row in users.where(F.col("loaded") == day).select("day").distinct().collect()]
    summary = users.where(F.col("day").isin(touched)).groupBy("page_id", "day").agg(
        F.sum("views").alias("views"), F.count_distinct("guid").alias("users"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    insert_select(summary.select("page_id", "views", "users", "first_time", "last_time", "day")
                  .hint("rebalance", F.col("day")), f"{database}.daily_page_summary", overwrite=True)


def daily_page_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Views and users per day and page after loading each arrival day in turn.
    Arrivals are dealt out by day once, so each load reads only its own."""
    run, database = run_folder(spark, "page_traffic"), f"page_traffic_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run}/tables'")
    create_summary_tables(spark, database)
    events = read_table(spark, root, "page_events").select(
        "event_seq", "guid", "event_time", "page_id", "arrival_ts", "src_partition", "src_offset",
        F.to_date("arrival_ts").alias("arrived"))
    events.hint("rebalance", F.col("arrived")).write.partitionBy("arrived").parquet(f"{run}/arrivals")
    arrivals = spark.read.schema(events.schema).parquet(f"{run}/arrivals")
    for (day,) in arrivals.select("arrived").distinct().orderBy("arrived").collect():
        load_arrival_day(arrivals.where(F.col("arrived") == F.lit(day)), day, database)
    return spark.table(f"{database}.daily_page_summary").select(
        "day", "page_id", "views", "users", "first_time", "last_time")


DAILY_PAGE_SUMMARY_TABLE_SQL = """
WITH d AS (SELECT * FROM page_events WHERE event_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY arrival_ts, event_seq) = 1)
SELECT CAST(make_timestamp(event_time * 1000) AS DATE) AS day, page_id, count(*) AS views,
       count(DISTINCT guid) AS users, min(event_time) AS first_time, max(event_time) AS last_time
FROM d WHERE page_id IS NOT NULL GROUP BY 1, 2
"""
