"""Keyed state on streams: alerts, changelogs, top lists, histories and repeats.

State is a small keyed table beside the output (``ChangeLog``). Each micro-batch
reads it, puts what it holds before its own rows as if it had just arrived, and
runs the same ordered scans as the batch operators. A key's rows are thus spread
over tasks however many a batch has, results don't depend on how the input is cut
into batches, and a batch that runs again after a failure finds the state it
found at first.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tideway.operators.changelog import count_changelog
from tideway.operators.keyed_state import history_expire_after_write, history_refresh_on_access, repeats
from tideway.operators.ranking import top_list_changes, top_n
from tideway.operators.scan import FOLLOWING_EXCLUSIVE, bucket_of, cut_lineage, ordered_scan, time_bucket
from tideway.session import scan_width
from tideway.streaming.change_logs import SNAPSHOT_EVERY, ChangeLog
from tideway.streaming.runner import run_until_caught_up
from tideway.streaming.sinks import BATCH_COL, read_batches, write_batch

DAY_MS = 86_400_000

#: What each job writes, read back with ``read_output``.
ALERT_SCHEMA = "guid bigint, last_seen timestamp, alert_at timestamp"
CHANGELOG_SCHEMA = "id bigint, ord int, op string, gender string, cnt bigint"
TOP_SCHEMA = "id bigint, ord int, op string, gender string, person_id bigint, name string, score double"
HISTORY_SCHEMA = "event_seq bigint, guid bigint, history_len bigint, oldest_seq bigint"
REPEAT_SCHEMA = "event_seq bigint, first_seq bigint, copy_no bigint"


def read_output(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """What the batches of a job wrote, without the batch ids."""
    rows = read_batches(spark, out_path, f"{schema}, {BATCH_COL} bigint")
    if rows is None:
        raise FileNotFoundError(out_path)
    return rows.drop(BATCH_COL)


def run_with_state(stream: DataFrame, log: ChangeLog, out_path: str, checkpoint: str,
                   step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> None:
    """Run ``step(rows, state)`` on every micro-batch; it gives the rows to write and the changes of the state."""
    spark = stream.sparkSession

    def advance(batch: DataFrame, batch_id: int) -> None:
        state = log.table(spark, batch_id)
        found, changes = step(batch, spark.createDataFrame([], log.schema) if state is None else state)
        write_batch(found, out_path, batch_id)
        log.append(changes, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint))


def _latest(key: str, held: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps each key's row of the latest batch while ``held`` is true of it."""
    def fold(log: DataFrame) -> DataFrame:
        columns = [c for c in log.columns if c != key]
        return log.groupBy(key).agg(F.max_by(F.struct(*columns), BATCH_COL).alias("_row")).select(key, "_row.*").where(held)

    return fold


# ---------------------------------------------------------------- inactivity alerts

def inactivity_alerts_stream(events: DataFrame, out_path: str, checkpoint: str, timeout_s: int = 1800,
                             snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Alert once whenever a user has been silent for more than ``timeout_s`` seconds
    of arrival time. Rows arrive in arrival order; their clock is that of the last
    one. State holds the users whose deadline has not passed."""
    timeout = timeout_s * 1_000_000
    log = ChangeLog(f"{out_path}_waiting", "guid bigint, last_us bigint, alerted boolean, batch_id bigint",
                    _latest("guid", "not alerted"), every=snapshot_every)
    width = scan_width(events.sparkSession, "userArrivalSeconds") * 1_000_000

    def step(batch: DataFrame, waiting: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = batch.select("guid", F.unix_micros("arrival_ts").alias("last_us"), "event_seq", F.lit(True).alias("new"))
        rows = rows.unionByName(waiting.select("guid", "last_us", F.lit(-1).alias("event_seq"), F.lit(False).alias("new")))
        scanned = ordered_scan(rows, ["guid"], [F.col("last_us"), F.col("event_seq")], bucket_of("last_us", width),
                               {"next": ("min", F.col("last_us"))}, frame=FOLLOWING_EXCLUSIVE)
        silent = cut_lineage(scanned.where(F.col("next").isNull() | (F.col("next") - F.col("last_us") > timeout)))
        clock = silent.agg(F.max("last_us")).first()[0]
        passed = F.coalesce(F.col("last_us") + timeout < F.lit(clock).cast("bigint"), F.lit(False))
        alerts = silent.where(F.col("next").isNotNull() | passed).select(
            "guid", F.timestamp_micros("last_us").alias("last_seen"), F.timestamp_micros(F.col("last_us") + timeout).alias("alert_at"))
        changes = silent.where(F.col("next").isNull()).withColumn("alerted", passed).where("new or alerted")
        return alerts, changes.select("guid", "last_us", "alerted")

    run_with_state(events, log, out_path, checkpoint, step)


# ---------------------------------------------------------------- count changelog

def _added_up(log: DataFrame) -> DataFrame:
    return log.groupBy("gender").agg(F.sum("cnt").alias("cnt"), F.max(BATCH_COL).alias(BATCH_COL))


def count_changelog_stream(people: DataFrame, out_path: str, checkpoint: str,
                           snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Per-gender counts of an append-only stream of people as a changelog:
    ``+I`` for a group's first row, then a ``-U``/``+U`` pair per row. State holds
    each group's count; rows arrive in id order."""
    log = ChangeLog(f"{out_path}_counts", "gender string, cnt bigint, batch_id bigint", _added_up, every=snapshot_every)
    width = scan_width(people.sparkSession, "sequenceRows")

    def step(batch: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
        changes = count_changelog(batch.select("id", "gender"), ["gender"], [F.col("id")], bucket_of("id", width), "id",
                                  counts.select("gender", "cnt"))
        return (changes.select("id", "ord", "op", "gender", "cnt"),
                batch.groupBy("gender").agg(F.count("*").alias("cnt")))

    run_with_state(people, log, out_path, checkpoint, step)


# ---------------------------------------------------------------- top lists

def top_scores_stream(people: DataFrame, out_path: str, checkpoint: str, n: int = 3,
                      snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Who enters each gender's list of the ``n`` best scores, and who drops out.

    Higher scores come first, of equal ones the smaller id. State holds the
    listed people only. Rows arrive in id order; those without a score don't count."""
    log = ChangeLog(f"{out_path}_lists", "gender string, listed array<struct<id: bigint, name: string, score: double>>, batch_id bigint",
                    _latest("gender", "true"), every=snapshot_every)
    width = scan_width(people.sparkSession, "sequenceRows")

    def step(batch: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = batch.where(F.col("score").isNotNull()).select("gender", "id", "name", "score", F.lit(True).alias("new"))
        known = lists.select("gender", F.inline("listed")).withColumn("new", F.lit(False))
        rows = cut_lineage(rows.unionByName(known))
        person = F.struct("score", (-F.col("id")).alias("before"), "id", "name")
        changes = top_list_changes(rows, ["gender"], [F.col("id")], bucket_of("id", width), person, n)
        best = top_n(rows, ["gender"], [F.desc("score"), F.col("id")], n).groupBy("gender").agg(
            F.collect_list(F.struct("id", "name", "score")).alias("listed"))
        return changes.where("new").select(
            "id", "ord", "op", "gender", F.col("entry.id").alias("person_id"), "entry.name", "entry.score"), best

    run_with_state(people, log, out_path, checkpoint, step)


# ---------------------------------------------------------------- repeated payloads

PAYLOAD = ["guid", "event_id", "event_time", "page_id"]
PAYLOAD_STATE = ("guid bigint, event_id string, event_time bigint, page_id string, "
                 "seen bigint, first_seq bigint, event_day bigint, batch_id bigint")


def _known_payloads(log: DataFrame) -> DataFrame:
    """Per payload all copies seen, and the first row of the earliest batch that held it."""
    return log.groupBy(*PAYLOAD, "event_day").agg(
        F.sum("seen").alias("seen"), F.min(F.struct(BATCH_COL, "first_seq")).alias("_first")).select(
        *PAYLOAD, "seen", "_first.first_seq", "event_day", f"_first.{BATCH_COL}")


def payload_log(path: str, every: int = SNAPSHOT_EVERY) -> ChangeLog:
    """Copies seen of each payload. Equal payloads have equal event times, so the log
    is parted by their day (-1 without a time) and a batch reads only the days it holds."""
    return ChangeLog(path, PAYLOAD_STATE, _known_payloads, ("event_day",), every)


def duplicates_stream(events: DataFrame, out_path: str, checkpoint: str,
                      snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Emit only repeats of an event payload: ``payload_log`` keeps, per payload,
    the copies seen and the first one's event_seq.

    Nearly every payload is new, so state is a table joined once a batch rather
    than a call per payload, and only rows of repeated payloads are numbered.
    A payload's copies in one batch are numbered in buckets of arrival time.
    """
    spark, log = events.sparkSession, payload_log(f"{out_path}_payloads", snapshot_every)
    bucket = time_bucket("arrival_ts", scan_width(spark, "userArrivalSeconds"))

    def same(left: DataFrame, right: DataFrame) -> Column:
        return functools.reduce(operator.and_, [left[c].eqNullSafe(right[c]) for c in PAYLOAD])

    def number(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_seq", "arrival_ts", *PAYLOAD)
        own = cut_lineage(rows.groupBy(*PAYLOAD).agg(
            F.count("*").alias("seen"), F.min(F.struct("arrival_ts", "event_seq")).alias("_first")).select(
            *PAYLOAD, "seen", F.col("_first.event_seq").alias("first_seq"),
            F.coalesce(F.floor(F.col("event_time") / DAY_MS), F.lit(-1)).alias("event_day")))
        days = [r[0] for r in own.select("event_day").distinct().collect()]
        known = log.table(spark, batch_id, F.col("event_day").isin(days))
        before = [F.lit(0).cast("bigint").alias("before"), F.lit(None).cast("bigint").alias("earliest")]
        if known is None:
            met = own.select("*", *before)
        else:
            known = known.select(*PAYLOAD, F.col("seen").alias("before"), F.col("first_seq").alias("earliest"))
            met = own.join(known, same(own, known), "left").select(own["*"], F.coalesce("before", F.lit(0)).alias("before"), "earliest")
        met = cut_lineage(met.where("seen + before > 1").select(*PAYLOAD, "before", "earliest"))
        copies = cut_lineage(rows.join(met, same(rows, met), "left_semi"))
        numbered = repeats(copies, PAYLOAD, [F.col("arrival_ts"), F.col("event_seq")], bucket, "event_seq")
        found = numbered.join(met, same(numbered, met)).select(
            "event_seq", F.coalesce("earliest", "first_event_seq").alias("first_seq"),
            (F.col("copy_no") + F.col("before")).alias("copy_no"))
        write_batch(found.where("copy_no > 1"), out_path, batch_id)
        log.append(own, batch_id)

    run_until_caught_up(events.writeStream.foreachBatch(number).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- histories with TTL

def ttl_history_stream(events: DataFrame, out_path: str, checkpoint: str, ttl_s: int = 600,
                       snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Per-user page history that every row reads and extends, reported for each.
    It is forgotten once ``ttl_s`` seconds of arrival time pass without a row of the
    user. Rows arrive in arrival order. State holds a line for each live history:
    its length, its first entry and its last."""
    ttl = ttl_s * 1_000_000
    log = ChangeLog(f"{out_path}_histories",
                    "guid bigint, last_seq bigint, last_us bigint, history_len bigint, oldest_seq bigint, batch_id bigint",
                    _latest("guid", "history_len > 0"), every=snapshot_every)
    bucket = time_bucket("arrival_ts", scan_width(events.sparkSession, "userArrivalSeconds"))

    def step(batch: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = batch.select("event_seq", "guid", "arrival_ts", F.lit(True).alias("new")).unionByName(live.select(
            F.col("last_seq").alias("event_seq"), "guid", F.timestamp_micros("last_us").alias("arrival_ts"), F.lit(False).alias("new")))
        scanned = history_refresh_on_access(rows, "guid", F.unix_micros("arrival_ts"),
                                            [F.col("arrival_ts"), F.col("event_seq")], bucket, ttl, "event_seq")
        # a history that begins with the last row of a live one goes on with it
        earlier = live.select("last_seq", (F.col("history_len") - 1).alias("more"), F.col("oldest_seq").alias("first"))
        found = cut_lineage(scanned.join(earlier, F.col("oldest_event_seq") == F.col("last_seq"), "left").select(
            "event_seq", "guid", "new", F.unix_micros("arrival_ts").alias("us"),
            (F.col("history_len") + F.coalesce("more", F.lit(0))).alias("history_len"),
            F.coalesce("first", "oldest_event_seq").alias("oldest_seq")))
        clock = found.agg(F.max("us")).first()[0]
        last = found.groupBy("guid").agg(F.max_by(F.struct(
            F.col("event_seq").alias("last_seq"), F.col("us").alias("last_us"), "history_len", "oldest_seq"),
            F.struct("us", "event_seq")).alias("_last"), F.bool_or("new").alias("new")).select("guid", "new", "_last.*")
        over = F.col("last_us") + ttl <= F.lit(clock).cast("bigint")
        changes = last.where(F.col("new") | over).withColumn("history_len", F.when(over, 0).otherwise(F.col("history_len")))
        return found.where("new").select("event_seq", "guid", "history_len", "oldest_seq"), changes.drop("new")

    run_with_state(events, log, out_path, checkpoint, step)


def written_history_stream(events: DataFrame, out_path: str, checkpoint: str, ttl_s: int = 600) -> None:
    """Per-user page history whose entries expire ``ttl_s`` seconds after they were
    written, reported for each row. Rows arrive in arrival order. A batch reads
    only the days of earlier entries that can still be live."""
    spark, ttl, entries = events.sparkSession, ttl_s * 1_000_000, f"{out_path}_entries"
    clock = F.unix_micros("arrival_ts")

    def advance(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("event_seq", "guid", "arrival_ts", F.floor(clock / (DAY_MS * 1000)).alias("day"))
        low = rows.agg(F.min(clock)).first()[0]
        known = read_batches(spark, entries, "event_seq bigint, guid bigint, arrival_ts timestamp, day bigint, batch_id bigint", batch_id)
        every = rows.withColumn("new", F.lit(True))
        if known is not None and low is not None:
            live = known.where((F.col("day") >= (low - ttl) // (DAY_MS * 1000)) & (clock > low - ttl))
            every = every.unionByName(live.drop(BATCH_COL).withColumn("new", F.lit(False)))
        found = history_expire_after_write(every, "guid", clock, "event_seq", ttl)
        write_batch(found.where("new").select("event_seq", "guid", "history_len", F.col("oldest_event_seq").alias("oldest_seq")),
                    out_path, batch_id)
        write_batch(rows, entries, batch_id, ("day",))

    run_until_caught_up(events.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- running aggregates

RUNNING_STATE = "total bigint, n bigint, top bigint"


def _running(key_col: str, order: str, value: str):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, n, top = state.get if state.exists else (0, 0, None)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        values = pdf[value]
        present = values.notna()
        filled = values.fillna(0).astype("int64")
        sums = total + filled.cumsum()
        counts = n + present.astype("int64").cumsum()
        # cummax leaves NaN on NULL rows; carry the maximum so far over them
        tops = values.astype("float64").cummax().ffill()
        if top is not None:
            tops = tops.fillna(float("-inf")).clip(lower=top)
        out = pd.DataFrame({
            key_col: key[0], order: pdf[order],
            "running_sum": sums.where(counts > 0).astype("Int64"),
            "running_count": counts.astype("int64"),
            "running_max": tops.where(counts > 0).astype("Int64")})
        last = out.iloc[-1]
        state.update((int(sums.iloc[-1]), int(counts.iloc[-1]),
                      None if pd.isna(last["running_max"]) else int(last["running_max"])))
        yield out

    return step


def running_aggregates_stream(stream: DataFrame, key: str, order: str, value: str,
                              out_path: str, checkpoint: str):
    """Per row of an append-only stream, the key's running sum, count and
    maximum of the non-NULL ``value`` so far, in ``order`` (which arrives
    increasing per key). The three accumulators live in the state store;
    a running mean is ``running_sum div running_count``."""
    schema = (f"{key} {stream.schema[key].dataType.simpleString()}, "
              f"{order} {stream.schema[order].dataType.simpleString()}, "
              "running_sum bigint, running_count bigint, running_max bigint")
    running = stream.select(key, order, value).groupBy(key).applyInPandasWithState(
        _running(key, order, value), schema, RUNNING_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = running.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer, path=out_path)
