"""Jobs over the collector's ``page_events`` log: time windows, sessions,
window functions, time fields, keyed state with expiry and timers,
duplicate detection and simple sinks.

Event time is ``event_time`` (epoch ms); arrival order is
``(arrival_ts, event_seq)``. Per-user scans bucket a user's rows by hour
of arrival or of event time, global scans by minute, so no task ever
holds a whole user -- user 1 alone carries about a tenth of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.time import epoch_ms_to_timestamp, utc_clock_text
from tideway.operators.keyed_state import (history_expire_after_write, history_refresh_on_access,
                                           inactivity_timeouts, repeated_rows, repeats)
from tideway.operators.scan import bucket_of, cut_lineage, time_bucket
from tideway.operators.sessions import session_totals
from tideway.operators.windows import cumulate_counts, hop_counts, window_start
from tideway.session import scan_width
from tideway.sources.tables import read_table

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
SECOND_US = 1_000_000


def page_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_events")


def timed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events with an event time; the others cannot be placed in a window."""
    return page_events(spark, root).where(F.col("event_time").isNotNull())


def arrival_order():
    return [F.col("arrival_ts"), F.col("event_seq")]


def window_assign_rows(spark: SparkSession, root: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Tag each event with its tumbling window, without aggregating."""
    return timed_events(spark, root).select(
        "event_seq", "guid", "event_time", window_start("event_time", size_ms).alias("window_start")
    ).withColumn("window_end", F.col("window_start") + size_ms)


WINDOW_ASSIGN_ROWS_SQL = """
SELECT event_seq, guid, event_time, event_time - (event_time % 60000) AS window_start,
       event_time - (event_time % 60000) + 60000 AS window_end
FROM page_events WHERE event_time IS NOT NULL
"""


def tumble_events_global(spark: SparkSession, root: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Events and distinct users in every tumbling window over the whole log."""
    return (timed_events(spark, root)
            .groupBy(window_start("event_time", size_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("guid").alias("users"))
            .select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                    "events", "users"))


TUMBLE_EVENTS_GLOBAL_SQL = """
SELECT event_time - (event_time % 3600000) AS window_start,
       event_time - (event_time % 3600000) + 3600000 AS window_end,
       count(*) AS events, count(DISTINCT guid) AS users
FROM page_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def tumble_events_per_page(spark: SparkSession, root: str, size_ms: int = 600_000) -> DataFrame:
    """Events per page (exact text) and tumbling window."""
    return (timed_events(spark, root).where(F.col("page_id").isNotNull())
            .groupBy("page_id", window_start("event_time", size_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("page_id", "window_start",
                    (F.col("window_start") + size_ms).alias("window_end"), "events"))


TUMBLE_EVENTS_PER_PAGE_SQL = """
SELECT page_id, event_time - (event_time % 600000) AS window_start,
       event_time - (event_time % 600000) + 600000 AS window_end, count(*) AS events
FROM page_events WHERE event_time IS NOT NULL AND page_id IS NOT NULL GROUP BY 1, 2, 3
"""


def hop_events_per_user(spark: SparkSession, root: str, size_ms: int = 1_800_000,
                        slide_ms: int = 600_000) -> DataFrame:
    """Each user's events in hopping windows."""
    return hop_counts(timed_events(spark, root), ["guid"], "event_time", size_ms, slide_ms) \
        .select("guid", "window_start", "window_end", "events")


HOP_EVENTS_PER_USER_SQL = """
SELECT guid, s AS window_start, s + 1800000 AS window_end, count(*) AS events FROM (
  SELECT guid, unnest(range(event_time - (event_time % 600000) - 1200000,
                            event_time - (event_time % 600000) + 1, 600000)) AS s
  FROM page_events WHERE event_time IS NOT NULL)
GROUP BY 1, 2, 3
"""


def hop_events_global(spark: SparkSession, root: str, size_ms: int = HOUR_MS,
                      slide_ms: int = 900_000) -> DataFrame:
    """All events in hopping windows."""
    return hop_counts(timed_events(spark, root), [], "event_time", size_ms, slide_ms) \
        .select("window_start", "window_end", "events")


HOP_EVENTS_GLOBAL_SQL = """
SELECT s AS window_start, s + 3600000 AS window_end, count(*) AS events FROM (
  SELECT unnest(range(event_time - (event_time % 900000) - 2700000,
                      event_time - (event_time % 900000) + 1, 900000)) AS s
  FROM page_events WHERE event_time IS NOT NULL)
GROUP BY 1, 2
"""


def cumulate_events_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-date event counts at every hour, restarting each UTC day."""
    return cumulate_counts(timed_events(spark, root), [], "event_time", 24 * HOUR_MS, HOUR_MS)


CUMULATE_EVENTS_DAILY_SQL = """
WITH r AS (SELECT event_time - (event_time % 86400000) AS p, event_time FROM page_events
           WHERE event_time IS NOT NULL),
w AS (SELECT DISTINCT p, p + k * 3600000 AS e FROM r, range(1, 25) t(k)
      WHERE p + k * 3600000 > event_time)
SELECT w.p AS window_start, w.e AS window_end, count(*) AS events
FROM w JOIN r ON r.p = w.p AND r.event_time < w.e GROUP BY 1, 2
"""


def sessions_per_user(spark: SparkSession, root: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each user's sessions: activity separated by more than ``gap_ms`` of silence."""
    found = session_totals(
        timed_events(spark, root), ["guid"], F.col("event_time"),
        bucket_of("event_time", scan_width(spark, "userEventMillis")), gap_ms,
        {"events": ("count", F.lit(1))}, ("pages", F.col("page_id")))
    return found.select("guid", "session_start", (F.col("session_last") + gap_ms).alias("session_end"),
                        "events", "pages")


SESSIONS_PER_USER_SQL = """
WITH g AS (SELECT guid, event_seq, event_time, page_id,
  CASE WHEN event_time - lag(event_time) OVER (PARTITION BY guid ORDER BY event_time, event_seq)
            <= 1800000 THEN 0 ELSE 1 END AS st
  FROM page_events WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(st) OVER (PARTITION BY guid ORDER BY event_time, event_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT guid, min(event_time) AS session_start, max(event_time) + 1800000 AS session_end,
       count(*) AS events, count(DISTINCT page_id) AS pages
FROM s GROUP BY guid, sid
"""


def sessions_global(spark: SparkSession, root: str, gap_ms: int = 10_000) -> DataFrame:
    """Bursts of activity over the whole log, separated by more than ``gap_ms``."""
    found = session_totals(
        timed_events(spark, root), [], F.col("event_time"),
        bucket_of("event_time", scan_width(spark, "eventMillis")), gap_ms,
        {"events": ("count", F.lit(1))}, ("users", F.col("guid")))
    return found.select("session_start", (F.col("session_last") + gap_ms).alias("session_end"),
                        "events", "users")


SESSIONS_GLOBAL_SQL = """
WITH g AS (SELECT guid, event_seq, event_time,
  CASE WHEN event_time - lag(event_time) OVER (ORDER BY event_time, event_seq) <= 10000
       THEN 0 ELSE 1 END AS st
  FROM page_events WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(st) OVER (ORDER BY event_time, event_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT min(event_time) AS session_start, max(event_time) + 10000 AS session_end,
       count(*) AS events, count(DISTINCT guid) AS users
FROM s GROUP BY sid
"""


def window_evict_then_count(spark: SparkSession, root: str, size_ms: int = 300_000) -> DataFrame:
    """Per user and tumbling window, rows kept after evicting those without a page."""
    return (timed_events(spark, root)
            .groupBy("guid", window_start("event_time", size_ms).alias("window_start"))
            .agg(F.count("page_id").alias("kept"),
                 F.count_if(F.col("page_id").isNull()).alias("evicted"))
            .select("guid", "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                    "kept", "evicted"))


WINDOW_EVICT_THEN_COUNT_SQL = """
SELECT guid, event_time - (event_time % 300000) AS window_start,
       event_time - (event_time % 300000) + 300000 AS window_end,
       count(page_id) AS kept, count(*) - count(page_id) AS evicted
FROM page_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def user_window_summary(spark: SparkSession, root: str, size_ms: int = 300_000) -> DataFrame:
    """Per user and tumbling window, the event count and a summary line."""
    counts = (timed_events(spark, root)
              .groupBy("guid", window_start("event_time", size_ms).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("events"))
              .withColumn("window_end", F.col("window_start") + size_ms))
    return counts.select("guid", "window_start", "window_end", "events",
                         F.concat_ws("|", "guid", "window_start", "window_end", "events")
                         .alias("summary"))


USER_WINDOW_SUMMARY_SQL = """
SELECT guid, ws AS window_start, ws + 300000 AS window_end, count(*) AS events,
       concat_ws('|', guid, ws, ws + 300000, count(*)) AS summary
FROM (SELECT guid, event_time - (event_time % 300000) AS ws FROM page_events
      WHERE event_time IS NOT NULL) GROUP BY guid, ws
"""


def window_reduce_events(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Reduce each event type's rows per tumbling window to one record.

    The pairwise reducer sums guids and writes time 0 and page "return";
    it is never called for a one-row window, which passes through.
    """
    events = timed_events(spark, root).where(F.col("event_id").isNotNull())
    agg = events.groupBy("event_id", window_start("event_time", size_ms).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("guid").alias("_sum"),
             F.min("event_time").alias("_time"), F.min("page_id").alias("_page"))
    single = F.col("n") == 1
    return agg.select("event_id", "window_start", "n", F.col("_sum").alias("guid"),
                      F.when(single, F.col("_time")).otherwise(F.lit(0).cast("bigint"))
                      .alias("event_time"),
                      F.when(single, F.col("_page")).otherwise(F.lit("return")).alias("page_id"))


WINDOW_REDUCE_EVENTS_SQL = """
SELECT event_id, ws AS window_start, count(*) AS n, CAST(sum(guid) AS BIGINT) AS guid,
       CASE WHEN count(*) = 1 THEN min(event_time) ELSE 0 END AS event_time,
       CASE WHEN count(*) = 1 THEN min(page_id) ELSE 'return' END AS page_id
FROM (SELECT *, event_time - (event_time % 10000) AS ws FROM page_events
      WHERE event_time IS NOT NULL AND event_id IS NOT NULL) GROUP BY event_id, ws
"""


def window_sum_guid(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """64-bit sum of guids per event type and tumbling window."""
    events = timed_events(spark, root).where(F.col("event_id").isNotNull())
    return (events.groupBy("event_id", window_start("event_time", size_ms).alias("window_start"))
            .agg(F.sum("guid").cast("bigint").alias("guid_sum"))
            .select("event_id", "window_start",
                    (F.col("window_start") + size_ms).alias("window_end"), "guid_sum"))


WINDOW_SUM_GUID_SQL = """
SELECT event_id, ws AS window_start, ws + 10000 AS window_end, CAST(sum(guid) AS BIGINT) AS guid_sum
FROM (SELECT *, event_time - (event_time % 10000) AS ws FROM page_events
      WHERE event_time IS NOT NULL AND event_id IS NOT NULL) GROUP BY event_id, ws
"""


def event_time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Time fields derived from epoch ms: timestamp, timestamp minus 1 ms,
    HH:mm:ss clock text, minute of the day and a ``guid@clock`` label."""
    events = page_events(spark, root)
    ts = epoch_ms_to_timestamp("event_time")
    clock = utc_clock_text("event_time")
    return events.select(
        "event_seq", ts.alias("event_ts"), (ts - F.expr("INTERVAL '0.001' SECOND")).alias("wm_ts"),
        clock.alias("clock"),
        F.floor(F.pmod("event_time", F.lit(86_400_000)) / F.lit(MINUTE_MS)).cast("bigint")
        .alias("minute_of_day"),
        F.concat(F.col("guid").cast("string"), F.lit("@"), clock).alias("label"))


EVENT_TIME_FIELDS_SQL = """
SELECT event_seq, make_timestamp(event_time * 1000) AS event_ts,
       make_timestamp(event_time * 1000 - 1000) AS wm_ts,
       strftime(make_timestamp(event_time * 1000), '%H:%M:%S') AS clock,
       CAST(floor((event_time % 86400000) / 60000) AS BIGINT) AS minute_of_day,
       CAST(guid AS VARCHAR) || '@' || strftime(make_timestamp(event_time * 1000), '%H:%M:%S') AS label
FROM page_events
"""


def event_text_lines(events: DataFrame, label: str = "event> ") -> DataFrame:
    """``label`` followed by guid, event_id, event_time and page_id joined by
    commas, NULL written as empty text."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(""))
              for c in ("guid", "event_id", "event_time", "page_id")]
    return events.select("event_seq", F.concat(F.lit(label), F.concat_ws(",", *fields))
                         .alias("line"))


def events_to_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events as labelled comma-separated text lines, written to a text folder
    below the session's shared folder; returns the lines with their event_seq."""
    from tideway.sinks import run_folder, write_text

    lines = event_text_lines(page_events(spark, root))
    write_text(lines, run_folder(spark, "events_to_text_lines"))
    return lines


EVENTS_TO_TEXT_LINES_SQL = """
SELECT event_seq, 'event> ' || concat_ws(',', coalesce(CAST(guid AS VARCHAR), ''),
  coalesce(event_id, ''), coalesce(CAST(event_time AS VARCHAR), ''), coalesce(page_id, '')) AS line
FROM page_events
"""


def last_page_per_user(events: DataFrame) -> DataFrame:
    """Per user, the page of the last event (in arrival order) that has one."""
    last = events.where(F.col("page_id").isNotNull()).groupBy("guid").agg(
        F.max_by(F.struct("page_id", "event_seq"), F.struct(*arrival_order())).alias("_last"))
    return last.select("guid", F.col("_last.page_id").alias("last_page"),
                       F.col("_last.event_seq").alias("last_seq"))


def last_page_per_user_hash(spark: SparkSession, root: str) -> DataFrame:
    """The per-user hash of last pages, written as a keyed table (last write
    wins) below the shared folder and returned."""
    from tideway.sinks import run_folder, write_keyed_table

    table = last_page_per_user(page_events(spark, root))
    return write_keyed_table(table, run_folder(spark, "last_page_per_user_hash"))


LAST_PAGE_PER_USER_HASH_SQL = """
SELECT guid, arg_max(page_id, (arrival_ts, event_seq)) AS last_page,
       arg_max(event_seq, (arrival_ts, event_seq)) AS last_seq
FROM page_events WHERE page_id IS NOT NULL GROUP BY guid
"""


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Second and later copies of each event payload, in arrival order."""
    events = page_events(spark, root).select("event_seq", "guid", "event_id", "event_time",
                                             "page_id", "arrival_ts")
    payload = ["guid", "event_id", "event_time", "page_id"]
    # few payloads repeat, so only their rows are numbered
    numbered = repeats(cut_lineage(repeated_rows(events, payload)), payload, arrival_order(),
                       time_bucket("arrival_ts", scan_width(spark, "userArrivalSeconds")), "event_seq")
    return numbered.where(F.col("copy_no") > 1).select("event_seq", "first_event_seq", "copy_no") \
        .withColumnRenamed("first_event_seq", "first_seq")


DUPLICATE_PAYLOADS_SQL = """
SELECT event_seq, first_seq, copy_no FROM (
  SELECT event_seq,
    first_value(event_seq) OVER w AS first_seq,
    row_number() OVER w AS copy_no
  FROM page_events
  WINDOW w AS (PARTITION BY guid, event_id, event_time, page_id ORDER BY arrival_ts, event_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE copy_no > 1
"""


def ttl_history_refresh(spark: SparkSession, root: str, ttl_s: int = 600) -> DataFrame:
    """Per user, a page history whose entries expire ``ttl_s`` after the last
    access; every event reads and writes it."""
    events = page_events(spark, root).select("event_seq", "guid", "arrival_ts")
    out = history_refresh_on_access(events, "guid", F.unix_micros("arrival_ts"), arrival_order(),
                                    time_bucket("arrival_ts", scan_width(spark, "userArrivalSeconds")), ttl_s * SECOND_US,
                                    "event_seq")
    return out.select("event_seq", "guid", F.col("history_len").cast("bigint"),
                      F.col("oldest_event_seq").alias("oldest_seq"))


TTL_HISTORY_REFRESH_SQL = """
WITH g AS (SELECT event_seq, guid, arrival_ts,
  CASE WHEN epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER (PARTITION BY guid ORDER BY arrival_ts, event_seq))
            < 600000000 THEN 0 ELSE 1 END AS st
  FROM page_events),
s AS (SELECT *, sum(st) OVER (PARTITION BY guid ORDER BY arrival_ts, event_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT event_seq, guid,
  row_number() OVER (PARTITION BY guid, sid ORDER BY arrival_ts, event_seq) AS history_len,
  first_value(event_seq) OVER (PARTITION BY guid, sid ORDER BY arrival_ts, event_seq) AS oldest_seq
FROM s
"""


def ttl_history_write(spark: SparkSession, root: str, ttl_s: int = 600) -> DataFrame:
    """Per user, a page history whose entries expire ``ttl_s`` after their write."""
    events = page_events(spark, root).select("event_seq", "guid", "arrival_ts")
    out = history_expire_after_write(events, "guid", F.unix_micros("arrival_ts"), "event_seq",
                                     ttl_s * SECOND_US)
    return out.select("event_seq", "guid", F.col("history_len").cast("bigint"),
                      F.col("oldest_event_seq").alias("oldest_seq"))


TTL_HISTORY_WRITE_SQL = """
SELECT a.event_seq, a.guid, count(*) AS history_len,
       arg_min(b.event_seq, (b.arrival_ts, b.event_seq)) AS oldest_seq
FROM page_events a JOIN page_events b ON a.guid = b.guid
  AND b.arrival_ts <= a.arrival_ts AND b.arrival_ts > a.arrival_ts - INTERVAL 600 SECOND
GROUP BY a.event_seq, a.guid
"""


def inactivity_alerts(spark: SparkSession, root: str, timeout_s: int = 1800) -> DataFrame:
    """One alert whenever a user has been silent for ``timeout_s`` seconds."""
    events = page_events(spark, root).select("event_seq", "guid", "arrival_ts")
    quiet = inactivity_timeouts(events, "guid", F.unix_micros("arrival_ts"), arrival_order(),
                                time_bucket("arrival_ts", scan_width(spark, "userArrivalSeconds")), timeout_s * SECOND_US)
    return quiet.select("guid", F.col("arrival_ts").alias("last_seen"),
                        (F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(timeout_s)))
                        .alias("alert_at"))


INACTIVITY_ALERTS_SQL = """
SELECT guid, arrival_ts AS last_seen, arrival_ts + INTERVAL 1800 SECOND AS alert_at FROM (
  SELECT guid, arrival_ts,
    lead(arrival_ts) OVER (PARTITION BY guid ORDER BY arrival_ts, event_seq) AS nxt FROM page_events)
WHERE nxt IS NULL OR nxt > arrival_ts + INTERVAL 1800 SECOND
"""


def processing_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Stamp each event with the processing clock (one value per query run)."""
    return page_events(spark, root).select("event_seq", "guid",
                                           F.current_timestamp().alias("proc_ts"))


def event_messages_for_topic(events: DataFrame) -> DataFrame:
    """Events as topic messages: key = guid as text, value = JSON object with
    guid, eventId, eventTime and pageId (NULL fields omitted)."""
    value = F.to_json(F.struct(F.col("guid"), F.col("event_id").alias("eventId"),
                               F.col("event_time").alias("eventTime"),
                               F.col("page_id").alias("pageId")))
    return events.select("event_seq", F.col("guid").cast("string").alias("key"),
                         value.alias("value"))


def events_to_topic(spark: SparkSession, root: str, topic: str = "page-events") -> DataFrame:
    """Publish every event to a topic as a string message (written to a topic
    folder below the shared folder) and return the messages."""
    from tideway.sinks import run_folder, write_topic

    messages = event_messages_for_topic(page_events(spark, root))
    write_topic(messages, topic, path=run_folder(spark, "events_to_topic"))
    return messages


EVENTS_TO_TOPIC_SQL = """
SELECT event_seq, CAST(guid AS VARCHAR) AS key,
  '{' || concat_ws(',', '"guid":' || guid, '"eventId":' || to_json(event_id),
                   '"eventTime":' || event_time, '"pageId":' || to_json(page_id)) || '}' AS value
FROM page_events
"""
