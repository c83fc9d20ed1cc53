"""Keyed-state patterns as batch operators over an ordered log.

Each function computes, for every input row, what a keyed stateful
operator would emit when that row arrives: duplicate detection, histories
with time-to-live, and inactivity timers. All of them are ordered scans
or bounded windows, so no key's rows have to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.operators.scan import FOLLOWING_EXCLUSIVE, cut_lineage, ordered_scan
from tideway.operators.sessions import mark_session_starts


def repeats(df: DataFrame, payload: Sequence[str], order: Sequence[Column], bucket: Column,
            seq: str) -> DataFrame:
    """Number each row among the rows of equal ``payload`` (NULLs equal) in
    ``order``: adds ``copy_no`` and ``first_<seq>`` (``seq`` of the first copy)."""
    scanned = ordered_scan(df, payload, order, bucket, {
        "copy_no": ("count", F.lit(1)),
        "_first": ("min", F.struct(*order, F.col(seq).alias("_seq")))})
    return scanned.withColumn(f"first_{seq}", F.col("_first._seq")) \
        .withColumn("copy_no", F.col("copy_no").cast("bigint")).drop("_first")


def repeated_rows(df: DataFrame, payload: Sequence[str]) -> DataFrame:
    """Rows whose ``payload`` may occur more than once: all that do, and by chance
    a few others whose payload has the same hash. Only hashes are shuffled."""
    code = F.xxhash64(*payload)
    several = df.groupBy(code.alias("_code")).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return df.join(several, code == F.col("_code"), "left_semi")


def history_refresh_on_access(df: DataFrame, key: str, clock_us: Column, order: Sequence[Column],
                              bucket: Column, ttl_us: int, seq: str) -> DataFrame:
    """A per-key history whose entries expire ``ttl`` after the key was last
    read or written; every row reads and writes it, so the history empties
    only after a silence of at least ``ttl``.

    Adds ``history_len`` (entries after adding this row) and ``oldest_<seq>``.
    """
    # one scan gives the gap to the previous row and the row's rank, a
    # second carries (rank, seq) of the latest session start to every row
    starts = cut_lineage(mark_session_starts(
        df, [key], clock_us, order, bucket, ttl_us, split_on_equal=True, start="_is_start",
        earlier={"_before": ("count", F.lit(1))}))
    rank = F.col("_before") + 1
    sess = ordered_scan(starts, [key], order, bucket, {"_start": (
        "max", F.when(F.col("_is_start"), F.struct(rank.alias("_r"), F.col(seq).alias("_seq"))))},
        contributing=F.col("_is_start"))
    return sess.withColumn("history_len", (rank - F.col("_start._r") + 1).cast("bigint")) \
        .withColumn(f"oldest_{seq}", F.col("_start._seq")).drop("_before", "_is_start", "_start")


def history_expire_after_write(df: DataFrame, key: str, clock_us: Column, seq: str,
                               ttl_us: int) -> DataFrame:
    """A per-key history whose entries expire ``ttl`` after their own write.

    At a row with clock ``t`` the history holds the key's rows with clock
    in ``(t - ttl, t]``. Rows are bucketed by ``ttl``-wide clock ranges; each row
    also enters the next bucket, as an entry and again when it expires there.
    Running counts then give how many entries came and how many expired, and
    the oldest entry left is the one ranked after the expired ones. The work is
    in proportion to the rows, however many of them a history holds.
    """
    base = df.withColumn("_clock", clock_us) \
        .withColumn("_b", F.floor(F.col("_clock") / F.lit(ttl_us)).cast("bigint"))
    moment = lambda later, at, kind: F.struct((F.col("_b") + later).alias("_b"), at.alias("_at"), F.lit(kind).alias("_kind"))
    moments = base.select("*", F.explode(F.array(
        moment(0, F.col("_clock"), "row"), moment(1, F.col("_clock"), "entry"),
        moment(1, F.col("_clock") + F.lit(ttl_us), "expiry"))).alias("_m")).drop("_b").select("*", "_m.*").drop("_m")
    entry = F.col("_kind") != "expiry"
    part = Window.partitionBy(key, "_b")
    upto = part.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = moments.select(
        "*", F.count_if(entry).over(upto).alias("_came"), F.count_if(~entry).over(upto).alias("_expired"),
        F.count_if(entry).over(part.orderBy("_at", seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_rank"))
    oldest = ranked.where(entry).select(F.col(key).alias("_key"), F.col("_b").alias("_bucket"),
                                        F.col("_rank").alias("_place"), F.col(seq).alias(f"oldest_{seq}"))
    held = ranked.where(F.col("_kind") == "row").join(
        oldest, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_b") == F.col("_bucket"))
        & (F.col("_expired") + 1 == F.col("_place")))
    return held.select(*df.columns, (F.col("_came") - F.col("_expired")).alias("history_len"), f"oldest_{seq}")


def inactivity_timeouts(df: DataFrame, key: str, clock_us: Column, order: Sequence[Column],
                        bucket: Column, timeout_us: int) -> DataFrame:
    """Rows after which the key stays silent for more than ``timeout``: the
    deadline timer each row sets is not cancelled by a later row (a row
    arriving exactly at the deadline cancels it). A key's last row always
    qualifies."""
    nxt = ordered_scan(df, [key], order, bucket, {"_next": ("min", clock_us)},
                       frame=FOLLOWING_EXCLUSIVE)
    return nxt.where(F.col("_next").isNull() | (F.col("_next") - clock_us > F.lit(timeout_us))) \
        .drop("_next")
