"""Watermarks and late data, judged per row.

The watermark a row meets is the largest event time among all rows that
arrived before it, minus a fixed delay (NULL for the first row). It is an
exclusive running maximum over the arrival order, computed as a bucketed
ordered scan, so a global watermark never funnels the log through one
task. For a row whose window ends at ``e``:

* ``on_time``       -- the watermark is NULL or below ``e``;
* ``late_accepted`` -- ``e <= wm < e + grace``: the window fires again;
* ``too_late``      -- ``wm >= e + grace``: the row goes to a side output.

Lateness is judged against the window end, not the row's own time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import FOLLOWING_EXCLUSIVE, PRECEDING_EXCLUSIVE, cut_lineage, ordered_scan

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"
_NOTHING = -(1 << 63)


def with_watermark(df: DataFrame, event_time: str, order: Sequence[Column], bucket: Column,
                   delay_ms: int, out: str = "wm", keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the watermark in force when each row arrived (per ``keys``,
    over all rows when empty)."""
    scanned = ordered_scan(df, keys, order, bucket, {"_maxseen": ("max", F.col(event_time))},
                           frame=PRECEDING_EXCLUSIVE)
    return scanned.withColumn(out, F.col("_maxseen") - F.lit(delay_ms)).drop("_maxseen")


def with_slowest_watermark(df: DataFrame, event_time: str, source: str, order: Sequence[Column],
                           bucket: Column, time_bucket: Column, delay_ms: int, out: str = "wm") -> DataFrame:
    """Add ``out``: the combined watermark over parallel sources, that of the
    slowest one; NULL until every source present in the input has had an
    earlier row (sources without any event time don't count). ``time_bucket``
    coarsens the event time as ``bucket`` does the order.

    The slowest source stays at or below a time until the last source passes it.
    A source passes a time with the next row that sets a new maximum in it, so the
    moment when all have is a running maximum over such rows in order of their
    time. Each row then takes the least time not yet passed by all. The plan is
    the same for any number of sources.
    """
    at = F.struct(F.lit(False).alias("never"), *[o.alias(f"o{i}") for i, o in enumerate(order)], bucket.alias("bucket"))
    rows = df.withColumn("_at", at)
    seen = ordered_scan(rows.where(F.col(event_time).isNotNull()), [source], order, bucket,
                        {"_seen": ("max", F.col(event_time))}, frame=PRECEDING_EXCLUSIVE)
    raising = cut_lineage(seen.where(F.col("_seen").isNull() | (F.col(event_time) > F.col("_seen"))).select(
        F.col(source).alias("source"), F.col(event_time).alias("time"), "_at", F.col("_seen").isNull().alias("first"),
        time_bucket.alias("time_bucket")))
    passed = ordered_scan(raising, ["source"], [F.col("_at")], F.col("_at.bucket"), {"next": ("min", F.col("_at"))},
                          frame=FOLLOWING_EXCLUSIVE)
    never = F.struct(F.lit(True).alias("never"), *[F.col(f"_at.o{i}") for i in range(len(order))],
                     F.lit((1 << 63) - 1).alias("bucket"))
    by_all = ordered_scan(cut_lineage(passed.withColumn("next", F.coalesce("next", never))), [],
                          [F.col("time"), F.col("_at")], F.col("time_bucket"), {"by_all": ("max", F.col("next"))})
    # no time has been passed by all before every source has had a row
    started = raising.where("first").agg(F.max("_at").alias("_at")).where(F.col("_at").isNotNull())
    marks = by_all.select(F.col("by_all").alias("_at"), F.col("time").alias("_time")).unionByName(
        started.withColumn("_time", F.lit(_NOTHING)))
    merged = rows.withColumn("_mark", F.lit(0)).unionByName(marks.withColumn("_mark", F.lit(1)), allowMissingColumns=True)
    met = ordered_scan(merged, [], [F.col("_at"), F.col("_mark")], F.col("_at.bucket"), {"_slowest": ("min", F.col("_time"))},
                       frame=FOLLOWING_EXCLUSIVE, contributing=F.col("_mark") == 1)
    return met.where("_mark = 0").select(
        *df.columns, F.when(F.col("_slowest") != _NOTHING, F.col("_slowest") - delay_ms).alias(out))


def lateness_status(wm: Column, window_end: Column, grace_ms: int) -> Column:
    """on_time / late_accepted / too_late of a row against its window end."""
    return (F.when(wm.isNull() | (wm < window_end), F.lit(ON_TIME))
            .when(wm < window_end + F.lit(grace_ms), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def window_firings(classified: DataFrame, keys: Sequence[str], status: str = "status") -> DataFrame:
    """Counts a window emits at its first firing and at each re-firing.

    Once the watermark passes a window's end no later row can be on time,
    so the first firing counts all on-time rows; each accepted late row
    then fires the window again with the full count so far. Too-late rows
    never count. Returns keys, ``firing`` (1-based) and ``cnt``.

    Both counts of a window thus tell all its firings. With a NULL among the
    keys, late rows belong to no window that fired before.
    """
    keys = list(keys)
    no_window = F.concat(*keys).isNull() & (F.col(status) == LATE_ACCEPTED)
    counts = classified.where(F.col(status) != TOO_LATE).groupBy(*keys, no_window.alias("_apart")).agg(
        F.count_if(F.col(status) == ON_TIME).alias("_on"), F.count_if(F.col(status) == LATE_ACCEPTED).alias("_late"))
    fired = F.when(F.col("_on") > 0, 1).otherwise(0)
    late = F.explode(F.sequence((1 - fired).cast("bigint"), F.col("_late")))
    return counts.select(*keys, fired.alias("_fired"), "_on", late.alias("_k")).select(
        *keys, (F.col("_k") + F.col("_fired")).cast("int").alias("firing"), (F.col("_on") + F.col("_k")).alias("cnt"))
