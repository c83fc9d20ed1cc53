"""Gap-based sessions, computed without sending a key's rows to one task.

A new session starts when the gap to the previous row of the key exceeds
``gap``. Keys are cut into buckets, ranges of the ordering column, so a
bucket's width bounds the rows one task sorts. ``session_totals`` gives a row
per session and reads its input once; ``mark_session_starts`` flags the rows
that open a session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.operators.scan import PRECEDING_EXCLUSIVE, cut_lineage, ordered_scan


def mark_session_starts(df: DataFrame, keys: Sequence[str], clock: Column, order: Sequence[Column],
                        bucket: Column, gap: int, split_on_equal: bool = False,
                        prev: str = "_prev_clock", start: str = "is_start",
                        earlier: Mapping[str, tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``start`` (boolean) marking the first row of each session.

    ``clock`` is numeric and non-decreasing along ``order``; the previous
    row's clock is then the largest clock of the earlier rows. ``earlier``
    adds more aggregates over the earlier rows of the key in the same scan.
    """
    with_prev = ordered_scan(df, keys, order, bucket, {prev: ("max", clock), **(earlier or {})},
                             frame=PRECEDING_EXCLUSIVE)
    gap_col = clock - F.col(prev)
    opens = (gap_col >= F.lit(gap)) if split_on_equal else (gap_col > F.lit(gap))
    return with_prev.withColumn(start, F.col(prev).isNull() | opens).drop(prev)


def session_totals(df: DataFrame, keys: Sequence[str], clock: Column, bucket: Column, gap: int,
                   totals: Mapping[str, tuple[str, Column]],
                   different: tuple[str, Column] | None = None) -> DataFrame:
    """One row per session: ``keys``, ``session_start`` and ``session_last`` (its
    first and last ``clock``), the ``totals`` and a count of different values.

    ``totals`` maps a name to ``(kind, column)``, kind one of sum, count, max, min;
    ``different`` is a name and the column whose different non-NULL values are
    counted. NULL keys form their own group; ``clock`` must not be NULL.

    Rows in one slot of ``gap`` width are never further apart than that, so they
    share a session: they are first added up to a row per slot and different value,
    before any of them are sorted. Only the first session of a bucket can continue
    an earlier one, and one row per bucket is enough to find which.
    """
    keys, (label, value) = list(keys), different or ("_different", F.lit(None))
    slot = clock - F.pmod(clock, F.lit(gap)) if gap > 0 else clock
    rows = df.select(*keys, bucket.alias("_bucket"), slot.alias("_slot"), clock.alias("_clock"), value.alias("_value"),
                     *[column.alias(f"_in_{name}") for name, (_, column) in totals.items()])
    slots = rows.groupBy(*keys, "_bucket", "_slot", "_value").agg(
        F.min("_clock").alias("_from"), F.max("_clock").alias("_last"),
        *[getattr(F, kind)(f"_in_{name}").alias(name) for name, (kind, _) in totals.items()])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_from")
    before = F.max("_last").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("_from") - before > gap), F.col("_from"))
    pieces = cut_lineage(slots.withColumn("_opens", opens).withColumn("_start", F.max("_opens").over(in_bucket))
                         .drop("_slot", "_from", "_opens"))

    in_key = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_bucket")
    edges = pieces.groupBy(*keys, "_bucket").agg(
        F.min("_start").alias("_first"), F.max("_start").alias("_latest"), F.max("_last").alias("_until"))
    joined = edges.withColumn("_continues", F.coalesce(
        F.col("_first") - F.lag("_until").over(in_key) <= gap, F.lit(False)))
    opened = F.when(~F.col("_continues") | (F.col("_latest") > F.col("_first")), F.col("_latest"))
    continued = joined.withColumn("_opened", opened).withColumn(
        "_session", F.max("_opened").over(in_key.rowsBetween(Window.unboundedPreceding, -1))).where("_continues").select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], "_first", "_session")

    same = F.col("_start") == F.col("_first")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    whole = pieces.join(continued, same, "left").withColumn("session_start", F.coalesce("_session", "_start"))
    merged = {name: "sum" if kind == "count" else kind for name, (kind, _) in totals.items()}
    return whole.groupBy(*keys, "session_start").agg(
        F.max("_last").alias("session_last"),
        *[getattr(F, kind)(name).alias(name) for name, kind in merged.items()],
        *([F.count_distinct("_value").alias(label)] if different else []))
