"""Jobs over the event log that describe traffic: how users move from page to
page, and how completely the collector delivered its source partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.scan import FOLLOWING_EXCLUSIVE, bucket_of, cut_lineage, ordered_scan
from tideway.session import scan_width
from tideway.sources.tables import read_table


def session_page_transitions(spark: SparkSession, root: str, gap_ms: int = 1_800_000) -> DataFrame:
    """How often, and by how many users, each page is followed by each other
    page within a session. A silence of more than ``gap_ms`` ends a session.

    Redeliveries count once. One scan finds the next row of each user; whether it
    still belongs to the session shows from the two times alone.
    """
    timed = read_table(spark, root, "page_events").where(F.col("event_time").isNotNull())
    row = F.struct("guid", "event_time", "event_seq", "page_id")
    first = timed.groupBy("src_partition", "src_offset").agg(
        F.min_by(row, F.struct("arrival_ts", "event_seq")).alias("r")).select("r.*")
    rows = cut_lineage(first.where(F.col("page_id").isNotNull()))
    following = ordered_scan(
        rows, ["guid"], [F.col("event_time"), F.col("event_seq")],
        bucket_of("event_time", scan_width(spark, "userEventMillis")),
        {"next": ("min", F.struct("event_time", "event_seq", "page_id"))}, frame=FOLLOWING_EXCLUSIVE)
    moves = following.where(F.col("next.event_time") - F.col("event_time") <= gap_ms).select(
        F.col("page_id").alias("from_page"), F.col("next.page_id").alias("to_page"), "guid")
    return (moves.groupBy("from_page", "to_page", "guid").agg(F.count("*").alias("n"))
            .groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("guid").alias("users")))


SESSION_PAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT * FROM page_events WHERE event_time IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY arrival_ts, event_seq) = 1),
n AS (SELECT guid, event_time, page_id, lead(page_id) OVER w AS to_page, lead(event_time) OVER w AS next_time
      FROM d WHERE page_id IS NOT NULL WINDOW w AS (PARTITION BY guid ORDER BY event_time, event_seq))
SELECT page_id AS from_page, to_page, count(*) AS moves, count(DISTINCT guid) AS users
FROM n WHERE next_time - event_time <= 1800000 GROUP BY ALL
"""


def source_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source partition: rows delivered, distinct positions, repeated and
    missing ones, and positions that came with differing content.

    Rows are first reduced to one per position, where the smallest and the
    largest payload tell whether all are equal.
    """
    payload = F.struct("guid", "event_id", "event_time", "page_id")
    positions = read_table(spark, root, "page_events").groupBy("src_partition", "src_offset").agg(
        F.count("*").alias("n"), F.min(payload).alias("least"), F.max(payload).alias("most"))
    counted = positions.groupBy("src_partition").agg(
        F.sum("n").alias("deliveries"), F.count("src_offset").alias("positions"),
        (F.max("src_offset") - F.min("src_offset") + 1).alias("span"),
        F.count_if(F.col("src_offset").isNotNull() & ~F.col("least").eqNullSafe(F.col("most"))).alias("conflicts"))
    return counted.select("src_partition", "deliveries", "positions",
                          (F.col("deliveries") - F.col("positions")).alias("repeats"),
                          (F.coalesce("span", F.lit(0)) - F.col("positions")).alias("missing"), "conflicts")


SOURCE_DELIVERY_AUDIT_SQL = """
WITH p AS (SELECT src_partition, src_offset, count(*) AS n,
                  count(DISTINCT {'g': guid, 'e': event_id, 't': event_time, 'p': page_id}) AS payloads
           FROM page_events GROUP BY ALL)
SELECT src_partition, sum(n)::BIGINT AS deliveries, count(src_offset) AS positions,
       sum(n)::BIGINT - count(src_offset) AS repeats,
       coalesce(max(src_offset) - min(src_offset) + 1, 0) - count(src_offset) AS missing,
       count(*) FILTER (WHERE payloads > 1 AND src_offset IS NOT NULL) AS conflicts
FROM p GROUP BY src_partition
"""
