"""Watermark and late-data jobs over ``page_events``.

One-minute tumbling windows, a watermark delay of ten seconds and one
minute of grace, judged per row in arrival order ``(arrival_ts,
event_seq)``. The global watermark scan buckets the log by minute of
arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.lateness import (TOO_LATE, lateness_status, window_firings,
                                        with_slowest_watermark, with_watermark)
from tideway.operators.scan import bucket_of, cut_lineage, ordered_scan, time_bucket
from tideway.operators.windows import window_start
from tideway.plans.events import HOUR_MS, arrival_order, timed_events
from tideway.session import scan_width

DELAY_MS = 10_000
WINDOW_MS = 60_000
GRACE_MS = 60_000


def _arrival_bucket(spark: SparkSession):
    return time_bucket("arrival_ts", scan_width(spark, "arrivalSeconds"))


def watermarked_events(events: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Timed events with the watermark each met on arrival."""
    return with_watermark(events, "event_time", arrival_order(), _arrival_bucket(events.sparkSession),
                          delay_ms)


def classified_events(events: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                      grace_ms: int = GRACE_MS) -> DataFrame:
    """Timed events with ``wm``, ``window_start`` and lateness ``status``."""
    marked = watermarked_events(events, delay_ms).withColumn(
        "window_start", window_start("event_time", window_ms))
    return cut_lineage(marked.withColumn("status", lateness_status(
        F.col("wm"), F.col("window_start") + F.lit(window_ms), grace_ms)))


def watermark_per_row(spark: SparkSession, root: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """For every timed event, the bounded-out-of-orderness watermark it met."""
    events = timed_events(spark, root).select("event_seq", "event_time", "arrival_ts")
    return watermarked_events(events, delay_ms).select("event_seq", "event_time", "wm")


WATERMARK_PER_ROW_SQL = """
SELECT event_seq, event_time,
  max(event_time) OVER (ORDER BY arrival_ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - 10000 AS wm
FROM page_events WHERE event_time IS NOT NULL
"""


def watermark_slowest_partition(spark: SparkSession, root: str,
                                delay_ms: int = DELAY_MS) -> DataFrame:
    """Per event, the combined watermark of the source partitions: the slowest one's."""
    events = timed_events(spark, root).select("event_seq", "event_time", "arrival_ts",
                                              "src_partition")
    return with_slowest_watermark(events, "event_time", "src_partition", arrival_order(),
                                  _arrival_bucket(spark), bucket_of("event_time", scan_width(spark, "eventMillis")), delay_ms) \
        .select("event_seq", "src_partition", "wm")


def late_events_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every timed event as on_time, late_accepted or too_late."""
    events = timed_events(spark, root).select("event_seq", "guid", "event_time", "arrival_ts")
    return classified_events(events).select("event_seq", "guid", "window_start", "status")


LATE_EVENTS_CLASSIFY_SQL = """
WITH w AS (SELECT event_seq, guid, event_time - (event_time % 60000) AS s,
  max(event_time) OVER (ORDER BY arrival_ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - 10000 AS wm
  FROM page_events WHERE event_time IS NOT NULL)
SELECT event_seq, guid, s AS window_start,
  CASE WHEN wm IS NULL OR wm < s + 60000 THEN 'on_time'
       WHEN wm < s + 120000 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM w
"""


def late_window_firings(spark: SparkSession, root: str) -> DataFrame:
    """Per user and window, the count at the first firing and at each re-firing."""
    events = timed_events(spark, root).select("event_seq", "guid", "event_time", "arrival_ts")
    classified = classified_events(events)
    return window_firings(classified, ["guid", "window_start"])


LATE_WINDOW_FIRINGS_SQL = """
WITH w AS (SELECT event_seq, guid, arrival_ts, event_time - (event_time % 60000) AS s,
  max(event_time) OVER (ORDER BY arrival_ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - 10000 AS wm
  FROM page_events WHERE event_time IS NOT NULL),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < s + 60000 THEN 'on_time'
       WHEN wm < s + 120000 THEN 'late_accepted' ELSE 'too_late' END AS status FROM w),
o AS (SELECT guid, s, count(*) AS n FROM c WHERE status = 'on_time' GROUP BY guid, s),
l AS (SELECT guid, s, row_number() OVER (PARTITION BY guid, s ORDER BY arrival_ts, event_seq) AS k
      FROM c WHERE status = 'late_accepted')
SELECT guid, s AS window_start, 1 AS firing, n AS cnt FROM o
UNION ALL
SELECT l.guid, l.s, CAST(l.k + CASE WHEN o.n IS NULL THEN 0 ELSE 1 END AS INTEGER),
       l.k + coalesce(o.n, 0)
FROM l LEFT JOIN o ON l.guid = o.guid AND l.s = o.s
"""


def late_side_output_rows(spark: SparkSession, root: str) -> DataFrame:
    """Too-late events as a side output; the main per-(user, window) counts of
    the remaining rows are written to a table below the shared folder."""
    from tideway.sinks import run_folder, write_keyed_table

    events = timed_events(spark, root).select("event_seq", "guid", "event_time", "arrival_ts")
    classified = classified_events(events)
    main = classified.where(F.col("status") != TOO_LATE).groupBy("guid", "window_start") \
        .agg(F.count(F.lit(1)).alias("events"))
    write_keyed_table(main, run_folder(spark, "late_side_output_rows/main"))
    return classified.where(F.col("status") == TOO_LATE) \
        .select("event_seq", "guid", "event_time", "window_start", "wm")


LATE_SIDE_OUTPUT_ROWS_SQL = """
WITH w AS (SELECT event_seq, guid, event_time, event_time - (event_time % 60000) AS s,
  max(event_time) OVER (ORDER BY arrival_ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - 10000 AS wm
  FROM page_events WHERE event_time IS NOT NULL)
SELECT event_seq, guid, event_time, s AS window_start, wm FROM w WHERE wm >= s + 120000
"""


STREAM_PAGE_COUNTS_WITH_GRACE_SQL = """
WITH w AS (SELECT page_id, event_time - (event_time % 60000) AS s,
  max(event_time) OVER (ORDER BY arrival_ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - 10000 AS wm
  FROM page_events WHERE event_time IS NOT NULL AND page_id IS NOT NULL),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < s + 60000 THEN 'on_time'
       WHEN wm < s + 120000 THEN 'late_accepted' ELSE 'too_late' END AS status FROM w)
SELECT page_id, s AS window_start, s + 60000 AS window_end, count(*) AS events,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_events
FROM c WHERE status <> 'too_late' GROUP BY page_id, s
"""


def watermark_delay_report(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of arrival, how far events come out of order: the watermark delays
    that 99 % and 99.9 % of the rows, and all of them, would have kept to.

    A row's lag is its distance from the largest event time that arrived before it.
    Rows of equal lag become one count, and a running sum over the counts finds the
    exact quantiles however many rows an hour has.
    """
    marked = watermarked_events(timed_events(spark, root).select("event_seq", "event_time", "arrival_ts"), 0)
    hour = F.floor(F.unix_millis("arrival_ts") / HOUR_MS) * HOUR_MS
    lags = cut_lineage(marked.groupBy(
        hour.alias("hour_start"), F.greatest(F.col("wm") - F.col("event_time"), F.lit(0)).alias("lag"))
        .agg(F.count("*").alias("n")))
    running = ordered_scan(lags, ["hour_start"], [F.col("lag")], bucket_of("lag", scan_width(spark, "eventMillis")),
                           {"upto": ("sum", F.col("n"))})
    totals = lags.groupBy("hour_start").agg(F.sum("n").alias("events"))
    reached = lambda thousandths: F.min(F.when(F.col("upto") * 1000 >= F.col("events") * thousandths, F.col("lag")))
    return running.join(totals, "hour_start").groupBy("hour_start", "events").agg(
        F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("disordered"),
        reached(990).alias("delay_99"), reached(999).alias("delay_999"), F.max("lag").alias("max_lag"))


WATERMARK_DELAY_REPORT_SQL = """
WITH l AS (SELECT epoch_ms(arrival_ts) // 3600000 * 3600000 AS hour_start, greatest(0, coalesce(
             max(event_time) OVER (ORDER BY arrival_ts, event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - event_time, 0)) AS lag
           FROM page_events WHERE event_time IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY hour_start ORDER BY lag) AS upto, count(*) OVER (PARTITION BY hour_start) AS n FROM l)
SELECT hour_start, count(*) AS events, count(*) FILTER (WHERE lag > 0) AS disordered,
       min(lag) FILTER (WHERE upto * 100 >= n * 99) AS delay_99,
       min(lag) FILTER (WHERE upto * 1000 >= n * 999) AS delay_999, max(lag) AS max_lag
FROM r GROUP BY hour_start
"""
