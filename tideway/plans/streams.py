"""Streaming jobs over the platform's tables, run to completion.

Each job streams its table from the data folder, writes below a fresh
run folder inside the session's shared folder (``spark.checkpoint.dir``)
and returns the written result read back.

``commits`` stands for a table that grows: streams over it, each taken after
new files came in. The job then runs once for each, on one checkpoint, and
every run goes on where the one before it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.scan import cut_lineage
from tideway.plans.cdc import CDC_TABLE_CURRENT_SQL
from tideway.plans.messages import INGEST_EVENT_MESSAGES_SQL, joined_before_and_after, person_messages
from tideway.sinks import run_folder
from tideway.sources.messages import typed_event_messages
from tideway.sources.tables import declare_table, read_table
from tideway.streaming import jobs
from tideway.streaming.change_logs import ChangeLog
from tideway.streaming.runner import run_until_caught_up, table_stream
from tideway.streaming.sinks import BATCH_COL, read_batches, write_batch
from tideway.streaming.stateful import read_output, run_with_state


def ingest_page_events(spark: SparkSession, root: str,
                       commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """The collector log as a clean event table: validated, redeliveries
    removed, event time converted, bad rows quarantined."""
    run = run_folder(spark, "ingest_page_events")
    for events in commits or [table_stream(spark, root, "page_events")]:
        jobs.ingest_events(events, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint")
    return jobs.read_ingested(spark, f"{run}/table")


def events_to_lake_table(spark: SparkSession, root: str,
                         commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """The event stream appended to a lake table partitioned by event date,
    read back after the stream has consumed its input."""
    run = run_folder(spark, "events_to_lake_table")
    for events in commits or [table_stream(spark, root, "page_events")]:
        jobs.append_to_lake_table(events, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(
        "event_seq", "guid", "event_id", "page_id", "event_time", "event_date")


def event_count_resume(spark: SparkSession, root: str,
                       commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """Per-user event totals kept by a resumable streaming count."""
    run = run_folder(spark, "event_count_resume")
    for events in commits or [table_stream(spark, root, "page_events")]:
        jobs.resumable_counts(events, "guid", f"{run}/state", f"{run}/checkpoint")
    return jobs.latest_counts(spark, f"{run}/state", "guid")


def stream_page_counts_with_grace(spark: SparkSession, root: str,
                                  commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """Streaming per-page minute counts with one minute of grace for late rows."""
    run = run_folder(spark, "stream_page_counts_with_grace")
    for events in commits or [table_stream(spark, root, "page_events")]:
        jobs.page_counts_with_grace(events, f"{run}/out", f"{run}/checkpoint")
    return jobs.read_page_counts(spark, f"{run}/out")


INGEST_PAGE_EVENTS_SQL = """
SELECT event_seq, guid, event_id, page_id, make_timestamp(event_time * 1000) AS event_ts,
       CAST(make_timestamp(event_time * 1000) AS DATE) AS event_date, arrival_ts
FROM page_events WHERE guid IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_partition, src_offset ORDER BY arrival_ts, event_seq) = 1
"""

EVENTS_TO_LAKE_TABLE_SQL = """
SELECT event_seq, guid, event_id, page_id, event_time,
       CAST(make_timestamp(event_time * 1000) AS DATE) AS event_date
FROM page_events WHERE event_time IS NOT NULL
"""

EVENT_COUNT_RESUME_SQL = "SELECT guid, count(*) AS total FROM page_events GROUP BY guid"


def sessions_upsert_table(spark: SparkSession, root: str,
                          commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """User sessions kept in a keyed table that each micro-batch merges into."""
    run = run_folder(spark, "sessions_upsert_table")
    for events in commits or [table_stream(spark, root, "page_events")]:
        jobs.session_table_stream(events, f"{run}/log", f"{run}/checkpoint", snapshot_every=2)
    return jobs.read_session_table(spark, f"{run}/log")


SESSIONS_UPSERT_TABLE_SQL = """
WITH g AS (SELECT guid, event_seq, event_time,
  CASE WHEN event_time - lag(event_time) OVER (PARTITION BY guid ORDER BY event_time, event_seq)
            <= 1800000 THEN 0 ELSE 1 END AS st
  FROM page_events WHERE event_time IS NOT NULL),
s AS (SELECT *, sum(st) OVER (PARTITION BY guid ORDER BY event_time, event_seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT guid, min(event_time) AS session_start, max(event_time) + 1800000 AS session_end,
       count(*) AS events
FROM s GROUP BY guid, sid
"""


def cdc_table_current(spark: SparkSession, root: str,
                      commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """The captured table kept current by a streaming job that applies change
    envelopes in micro-batches and resumes after its last applied change."""
    run = run_folder(spark, "cdc_table_current")
    for envelopes in commits or [table_stream(spark, root, "cdc_envelopes")]:
        jobs.apply_changes_stream(envelopes, f"{run}/log", f"{run}/checkpoint", snapshot_every=2)
    return jobs.current_from_changes(spark, f"{run}/log")


def captured_line_history(spark: SparkSession, root: str, commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """Every version of the captured table's lines with the changes and times it was
    valid between, so that the table can be read as it stood after any change.

    The versions with ``from_seq <= s`` and no ``to_seq`` up to ``s`` are the table
    after change ``s``. A restarted job resumes after its last applied change.
    """
    run = run_folder(spark, "captured_line_history")
    for envelopes in commits or [table_stream(spark, root, "cdc_envelopes")]:
        jobs.apply_changes_stream(envelopes, f"{run}/log", f"{run}/checkpoint")
    return jobs.versions_from_changes(spark, f"{run}/log")


CAPTURED_LINE_HISTORY_SQL = """
WITH f AS (SELECT min(change_seq) AS seq, envelope::JSON AS j FROM cdc_envelopes GROUP BY envelope),
e AS (SELECT seq, j->>'op' AS op, CAST(j->>'ts_ms' AS BIGINT) AS ms, j->'after'->>'line' AS line,
             CAST(CASE WHEN j->>'op' = 'd' THEN j->'before'->>'id' ELSE j->'after'->>'id' END AS BIGINT) AS id FROM f),
n AS (SELECT *, lead(seq) OVER w AS to_seq, lead(ms) OVER w AS to_ms FROM e WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, line, seq AS from_seq, to_seq, ms AS from_ms, to_ms FROM n WHERE op <> 'd'
"""


def lookup_join_profiles(spark: SparkSession, root: str, commits: Iterable[DataFrame] | None = None,
                         load_profiles: Callable[[], DataFrame] | None = None) -> DataFrame:
    """Events enriched, batch by batch, with the profile table re-read as it
    stands when each batch is processed; events without a profile are dropped."""
    run = run_folder(spark, "lookup_join_profiles")
    load = load_profiles or (lambda: read_table(spark, root, "profile_updates"))
    for events in commits or [table_stream(spark, root, "page_events")]:
        jobs.lookup_join_stream(events, load, f"{run}/out", f"{run}/checkpoint")
    out = read_batches(spark, f"{run}/out", jobs.ENRICHED_SCHEMA)
    return out.select("event_seq", "guid", "page_id", "age", "city")


def captured_word_counts(spark: SparkSession, root: str, commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """Words in the lines of a captured table: how often, and in how many lines.

    Counted over the table as its applied changes leave it, so the words of
    changed and deleted lines are gone. Spaces and commas part words.
    """
    lines = cdc_table_current(spark, root, commits)
    words = lines.select("id", F.explode(F.split("line", "[ ,]")).alias("word")).where("word != ''")
    return (words.groupBy("word", "id").agg(F.count("*").alias("n"))
            .groupBy("word").agg(F.sum("n").alias("cnt"), F.count("*").alias("line_count")))


CAPTURED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt, count(DISTINCT id) AS line_count
FROM (SELECT id, unnest(regexp_split_to_array(line, '[ ,]')) AS word FROM ({CDC_TABLE_CURRENT_SQL}))
WHERE word <> '' GROUP BY word
"""


PERSON_CHANGES = ("topic string, msg_partition int, msg_offset bigint, ord int, op string, id bigint, "
                  "gender string, name string")
LATEST_MESSAGES = ("topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, id bigint, "
                   "removed boolean, attr string, batch_id bigint")


def _latest_messages(log: DataFrame) -> DataFrame:
    """The last message of each topic and id, removals included."""
    held = [c for c in log.columns if c not in ("topic", "id")]
    return log.groupBy("topic", "id").agg(F.max_by(
        F.struct(*held), F.struct("msg_timestamp", "msg_partition", "msg_offset")).alias("_last")).select("topic", "id", "_last.*")


def stream_person_join_changes(spark: SparkSession, root: str, commits: Iterable[DataFrame] | None = None) -> DataFrame:
    """Genders left-joined to names while both topics run, as changes of the joined rows.

    A person is shown as soon as they have a gender. When a name arrives, or
    either side changes, their old row is taken back (``-D``) and the new one given
    (``+I``). State holds the last message of each id and topic; a batch puts
    those of the ids it touches before its own messages.
    """
    run = run_folder(spark, "stream_person_join_changes")
    log = ChangeLog(f"{run}/latest", LATEST_MESSAGES, _latest_messages, every=2)

    def step(batch: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
        own = cut_lineage(person_messages(batch))
        known = latest.drop(BATCH_COL).join(own.select("id").distinct(), "id", "left_semi")
        rows = joined_before_and_after(own.withColumn("fresh", F.lit(True)).unionByName(known.withColumn("fresh", F.lit(False))))
        change = lambda place, op, row: F.struct(F.lit(place).alias("ord"), F.lit(op).alias("op"), row.alias("row"))
        changes = F.filter(F.array(change(1, "-D", F.col("old")), change(2, "+I", F.col("new"))), lambda c: c["row"].isNotNull())
        found = rows.where(F.col("fresh") & ~F.col("old").eqNullSafe(F.col("new"))).select(
            "topic", "msg_partition", "msg_offset", "id", F.inline(changes))
        return (found.select("topic", "msg_partition", "msg_offset", "ord", "op", "id", "row.gender", "row.name"),
                _latest_messages(own))

    for topics in commits or [table_stream(spark, root, "person_topics")]:
        run_with_state(topics, log, f"{run}/out", f"{run}/checkpoint", step)
    return read_output(spark, f"{run}/out", PERSON_CHANGES)


def topic_table_hourly_counts(spark: SparkSession, root: str, commits: Iterable[DataFrame] | None = None,
                              delay: str = "2 days") -> DataFrame:
    """Events and users per hour and event name, from the JSON event topic
    declared as a table with event time and watermark and queried through its view.

    The stream counts per user, so state leaves with the watermark and no task
    holds all users of an hour; users are counted when the result is read.
    """
    run = run_folder(spark, "topic_table_hourly_counts")

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/counts", batch_id)

    for messages in commits or [table_stream(spark, root, "event_messages")]:
        declare_table(typed_event_messages(messages), {"event_ts": "timestamp_millis(event_time)"},
                      "event_ts", delay, view="event_topic")
        counts = spark.sql("""
            SELECT unix_millis(hour.start) AS window_start, event_id, guid, events FROM (
              SELECT window(event_ts, '1 hour') AS hour, event_id, guid, count(*) AS events
              FROM event_topic WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3)""")
        run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(save)
                            .option("checkpointLocation", f"{run}/checkpoint"))
    log = read_batches(spark, f"{run}/counts",
                       "window_start bigint, event_id string, guid bigint, events bigint, batch_id bigint")
    latest = log.groupBy("window_start", "event_id", "guid").agg(F.max_by("events", BATCH_COL).alias("events"))
    return latest.groupBy("window_start", "event_id").agg(
        F.sum("events").alias("events"), F.count("guid").alias("users")).select(
        "window_start", (F.col("window_start") + 3_600_000).alias("window_end"), "event_id", "events", "users")


TOPIC_TABLE_HOURLY_COUNTS_SQL = f"""
SELECT event_time - event_time % 3600000 AS window_start,
       event_time - event_time % 3600000 + 3600000 AS window_end,
       event_id, count(*) AS events, count(DISTINCT guid) AS users
FROM ({INGEST_EVENT_MESSAGES_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""
