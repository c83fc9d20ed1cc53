"""Join jobs: window joins of page events, point-in-time enrichment of
events with user profiles, currency conversion at the valid rate, and the
daily per-city activity report that combines them with sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.time import utc_date_of_ms
from tideway.operators.joins import asof_join, not_in_window_anti
from tideway.operators.scan import bucket_of
from tideway.operators.sessions import session_totals
from tideway.operators.windows import window_start
from tideway.plans.events import page_events, timed_events
from tideway.session import scan_width
from tideway.sources.tables import read_table

WINDOW_MS = 60_000


def _join_sides(spark: SparkSession, root: str, size_ms: int = WINDOW_MS):
    events = timed_events(spark, root).withColumn("window_start",
                                                  window_start("event_time", size_ms))
    left = events.where(F.col("event_id") == "e01").select(
        "guid", "window_start", F.col("event_seq").alias("left_seq"),
        F.col("page_id").alias("left_page"))
    right = events.where(F.col("event_id") == "e02").select(
        "guid", "window_start", F.col("event_seq").alias("right_seq"),
        F.col("page_id").alias("right_page"))
    return left, right


_PAIR_COLS = ["window_start", "guid", "left_seq", "right_seq", "left_page", "right_page"]


def _window_join(spark: SparkSession, root: str, how: str) -> DataFrame:
    left, right = _join_sides(spark, root)
    return left.join(right, ["guid", "window_start"], how).select(*_PAIR_COLS)


def window_join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Each user's e01 events paired with their e02 events of the same minute window."""
    return _window_join(spark, root, "inner")


def window_join_left(spark: SparkSession, root: str) -> DataFrame:
    """The window join, keeping e01 events with no partner."""
    return _window_join(spark, root, "left")


def window_join_right(spark: SparkSession, root: str) -> DataFrame:
    """The window join, keeping e02 events with no partner."""
    return _window_join(spark, root, "right")


def window_join_full(spark: SparkSession, root: str) -> DataFrame:
    """The window join, keeping unmatched events of both sides."""
    return _window_join(spark, root, "full")


def window_join_semi(spark: SparkSession, root: str) -> DataFrame:
    """e01 events whose user has an e02 event in the same window (once each)."""
    left, right = _join_sides(spark, root)
    return left.join(right.select("guid", "window_start"), ["guid", "window_start"], "left_semi") \
        .select(F.col("left_seq").alias("event_seq"), "guid", "window_start")


def window_join_anti(spark: SparkSession, root: str) -> DataFrame:
    """e01 events whose guid is NOT IN the e02 guids of the same window."""
    left, right = _join_sides(spark, root)
    return not_in_window_anti(left, right.select("guid", "window_start"), "guid", "window_start") \
        .select(F.col("left_seq").alias("event_seq"), "guid", "window_start")


_SIDES_SQL = """
WITH e AS (SELECT *, event_time - (event_time % 60000) AS ws FROM page_events
           WHERE event_time IS NOT NULL),
l AS (SELECT guid, ws, event_seq AS left_seq, page_id AS left_page FROM e WHERE event_id = 'e01'),
r AS (SELECT guid, ws, event_seq AS right_seq, page_id AS right_page FROM e WHERE event_id = 'e02')
"""
WINDOW_JOIN_INNER_SQL = _SIDES_SQL + """
SELECT l.ws AS window_start, l.guid, left_seq, right_seq, left_page, right_page
FROM l JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""
WINDOW_JOIN_LEFT_SQL = _SIDES_SQL + """
SELECT l.ws AS window_start, l.guid, left_seq, right_seq, left_page, right_page
FROM l LEFT JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""
WINDOW_JOIN_RIGHT_SQL = _SIDES_SQL + """
SELECT r.ws AS window_start, r.guid, left_seq, right_seq, left_page, right_page
FROM l RIGHT JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""
WINDOW_JOIN_FULL_SQL = _SIDES_SQL + """
SELECT coalesce(l.ws, r.ws) AS window_start, coalesce(l.guid, r.guid) AS guid,
       left_seq, right_seq, left_page, right_page
FROM l FULL JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""
WINDOW_JOIN_SEMI_SQL = _SIDES_SQL + """
SELECT left_seq AS event_seq, guid, ws AS window_start FROM l
WHERE EXISTS (SELECT 1 FROM r WHERE r.guid = l.guid AND r.ws = l.ws)
"""
WINDOW_JOIN_ANTI_SQL = _SIDES_SQL + """
SELECT left_seq AS event_seq, guid, ws AS window_start FROM l
WHERE guid NOT IN (SELECT r.guid FROM r WHERE r.ws = l.ws)
"""


def profiles_at_arrival(events: DataFrame, profiles: DataFrame, how: str) -> DataFrame:
    """Attach to each event the user's latest profile version with
    ``updated_at <= arrival_ts`` (ties by update_seq); adds age, city and
    ``has_profile``."""
    width_us = scan_width(events.sparkSession, "userArrivalSeconds") * 1_000_000
    return asof_join(events, profiles, ["guid"], F.unix_micros("arrival_ts"),
                     F.unix_micros("updated_at"), F.col("update_seq"), ["age", "city"],
                     F.col("event_seq"), width_us, how=how, found="has_profile")


def lookup_join_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Events enriched with the profile as it stood when each was processed;
    events without one are dropped."""
    events = page_events(spark, root).select("event_seq", "guid", "page_id", "arrival_ts")
    profiles = read_table(spark, root, "profile_updates")
    return profiles_at_arrival(events, profiles, "inner").select("event_seq", "guid", "page_id",
                                                                 "age", "city")


_PROFILE_SQL = """
WITH m AS (SELECT e.event_seq, e.guid, e.page_id,
    arg_max({'age': p.age, 'city': p.city}, (p.updated_at, p.update_seq)) AS v
  FROM page_events e JOIN profile_updates p ON p.guid = e.guid AND p.updated_at <= e.arrival_ts
  GROUP BY e.event_seq, e.guid, e.page_id)
"""
LOOKUP_JOIN_PROFILES_SQL = _PROFILE_SQL + """
SELECT event_seq, guid, page_id, v.age AS age, v.city AS city FROM m
"""


def broadcast_enrich_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each event with the latest profile seen so far on the dimension stream,
    or NULLs when none arrived yet."""
    events = page_events(spark, root).select("event_seq", "guid", "arrival_ts")
    profiles = read_table(spark, root, "profile_updates")
    return profiles_at_arrival(events, profiles, "left").select("event_seq", "guid", "age", "city",
                                                                "has_profile")


BROADCAST_ENRICH_PROFILES_SQL = _PROFILE_SQL + """
SELECT e.event_seq, e.guid, m.v.age AS age, m.v.city AS city, m.event_seq IS NOT NULL AS has_profile
FROM page_events e LEFT JOIN m ON m.event_seq = e.event_seq
"""


def converted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to the rate version valid at the order's time (inner,
    exact currency text), with amount = price * rate."""
    orders = read_table(spark, root, "fx_orders")
    rates = read_table(spark, root, "fx_rates")
    joined = asof_join(orders, rates, ["currency"], F.col("order_time"), F.col("version_time"),
                       F.col("version_id"), ["rate", "version_id"], F.col("order_id"),
                       scan_width(spark, "versionMillis"),
                       how="inner")
    return joined.withColumn("amount", F.col("price") * F.col("rate"))


def temporal_join_fx(spark: SparkSession, root: str) -> DataFrame:
    """Each order converted with the currency rate version valid at its time."""
    return converted_orders(spark, root).select("order_id", "currency", "price", "rate",
                                                "version_id", "amount")


_FX_SQL = """
WITH m AS (SELECT o.order_id, o.currency, o.price, o.order_time,
    arg_max({'rate': r.rate, 'version_id': r.version_id}, (r.version_time, r.version_id)) AS v
  FROM fx_orders o JOIN fx_rates r ON r.currency = o.currency AND r.version_time <= o.order_time
  GROUP BY o.order_id, o.currency, o.price, o.order_time)
"""
TEMPORAL_JOIN_FX_SQL = _FX_SQL + """
SELECT order_id, currency, price, v.rate AS rate, v.version_id AS version_id,
       price * v.rate AS amount FROM m
"""


def fx_daily_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Daily converted order totals per currency."""
    conv = converted_orders(spark, root).where(F.col("amount").isNotNull())
    return conv.groupBy(utc_date_of_ms("order_time").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))


FX_DAILY_AMOUNTS_SQL = _FX_SQL + """
SELECT CAST(make_timestamp(order_time * 1000) AS DATE) AS day, currency, count(*) AS orders,
       sum(price * v.rate) AS amount
FROM m WHERE price * v.rate IS NOT NULL GROUP BY 1, 2
"""


def first_deliveries(events: DataFrame) -> DataFrame:
    """Valid events (guid and event_time present), keeping only the first row
    in arrival order of each source position ``(src_partition, src_offset)``.

    Written as a min-by aggregate, so copies combine map-side before the
    shuffle however many redeliveries one position has."""
    valid = events.where(F.col("guid").isNotNull() & F.col("event_time").isNotNull())
    cols = [c for c in valid.columns]
    first = valid.groupBy("src_partition", "src_offset").agg(
        F.min_by(F.struct(*cols), F.struct("arrival_ts", "event_seq")).alias("_row"))
    return first.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


#: About how many events one task of ``daily_city_activity`` sorts into sessions.
SESSION_ROWS_PER_TASK = 1_500_000


def daily_city_activity(spark: SparkSession, root: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Daily sessions, users and events per city: events enriched with the
    profile known at arrival, split into 30-minute-gap user sessions; a
    session counts on the UTC day and in the city of its first event."""
    events = first_deliveries(page_events(spark, root).select(
        "event_seq", "guid", "event_time", "arrival_ts", "src_partition", "src_offset")).select(
        "event_seq", "guid", "event_time", "arrival_ts")
    profiles = read_table(spark, root, "profile_updates")
    enriched = profiles_at_arrival(events, profiles, "left").select(
        "guid", "event_time", "event_seq", F.trim(F.col("city")).alias("city"),
        bucket_of("event_time", scan_width(spark, "userEventMillis")).alias("bucket"))
    # these rows are small once compressed, so Spark would merge them into few large tasks
    tasks = max(spark.sparkContext.defaultParallelism, page_events(spark, root).count() // SESSION_ROWS_PER_TASK + 1)
    sessions = session_totals(
        enriched.repartition(tasks, "guid", "bucket"), ["guid"], F.col("event_time"), F.col("bucket"), gap_ms,
        {"events": ("count", F.lit(1)), "first": ("min", F.struct("event_time", "event_seq", "city"))})
    return sessions.groupBy(utc_date_of_ms("session_start").alias("day"), F.col("first.city").alias("city")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("guid").alias("users"),
        F.sum("events").cast("bigint").alias("events"))


DAILY_CITY_ACTIVITY_SQL = """
WITH v AS (SELECT * FROM page_events WHERE guid IS NOT NULL AND event_time IS NOT NULL),
d AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset
                                                  ORDER BY arrival_ts, event_seq) = 1),
c AS (SELECT d.event_seq, d.guid, d.event_time,
        trim(arg_max({'c': p.city}, (p.updated_at, p.update_seq)).c) AS city
      FROM d LEFT JOIN profile_updates p ON p.guid = d.guid AND p.updated_at <= d.arrival_ts
      GROUP BY d.event_seq, d.guid, d.event_time),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY guid ORDER BY event_time, event_seq)
                     <= 1800000 THEN 0 ELSE 1 END AS st FROM c),
s AS (SELECT *, sum(st) OVER (PARTITION BY guid ORDER BY event_time, event_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
ss AS (SELECT guid, sid, arg_min(event_time, (event_time, event_seq)) AS t0,
              arg_min({'c': city}, (event_time, event_seq)).c AS city, count(*) AS n FROM s GROUP BY guid, sid)
SELECT CAST(make_timestamp(t0 * 1000) AS DATE) AS day, city, count(*) AS sessions,
       count(DISTINCT guid) AS users, CAST(sum(n) AS BIGINT) AS events
FROM ss GROUP BY 1, 2
"""
