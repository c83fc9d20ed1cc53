"""Time windows over epoch-millisecond columns: tumbling, hopping and
cumulating windows, all half-open and aligned to the epoch.

Window bounds are computed with integer arithmetic on the millisecond
value, so they stay exact ``bigint`` values and need no time zone.
Aggregating windows pre-aggregate per *slide step* before a row is
replicated into the windows that overlap it: the replication then touches
the small per-step table instead of every input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def window_start(ms: Column | str, size: int, offset: int = 0) -> Column:
    """Start of the tumbling window of width ``size`` ms holding ``ms``."""
    c = _c(ms)
    return c - F.pmod(c - F.lit(offset), F.lit(size))


def assign_tumbling(df: DataFrame, ms: str, size: int,
                    start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Tag each row with its tumbling window, without aggregating."""
    return df.withColumn(start, window_start(ms, size)).withColumn(end, F.col(start) + F.lit(size))


def hop_starts(ms: Column | str, size: int, slide: int) -> Column:
    """Array of the starts of every hopping window ``[s, s + size)`` holding ``ms``."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(ms, slide)
    return F.sequence(last - F.lit(size - slide), last, F.lit(slide).cast("bigint"))


def hop_counts(df: DataFrame, keys: Sequence[str], ms: str, size: int, slide: int,
               out: str = "events") -> DataFrame:
    """Row count per key and hopping window; empty windows emit nothing.

    Counts per slide step first (a map-side combined aggregate), then
    spreads each step's count over the ``size / slide`` windows it belongs
    to and sums.
    """
    steps = (df.where(F.col(ms).isNotNull())
             .groupBy(*keys, window_start(ms, slide).alias("_step"))
             .agg(F.count(F.lit(1)).alias("_n")))
    spread = steps.select(*keys, F.explode(hop_starts("_step", size, slide)).alias("window_start"),
                          "_n")
    return (spread.groupBy(*keys, "window_start").agg(F.sum("_n").cast("bigint").alias(out))
            .withColumn("window_end", F.col("window_start") + F.lit(size)))


def cumulate_counts(df: DataFrame, keys: Sequence[str], ms: str, size: int, step: int,
                    out: str = "events") -> DataFrame:
    """Period-to-date counts: windows ``[p, p + k * step)`` for k = 1 .. size/step.

    A row at ``t`` with period start ``p`` counts in every window of its
    period whose end is above ``t``. Only windows holding at least one row
    are emitted. Counts per step first; each step count then feeds the
    windows from its own step to the end of the period.
    """
    if size % step:
        raise ValueError("period size must be a multiple of the step")
    n_steps = size // step
    period = window_start(ms, size)
    steps = (df.where(F.col(ms).isNotNull())
             .groupBy(*keys, period.alias("window_start"),
                      (F.floor((F.col(ms) - period) / F.lit(step)) + 1).cast("int").alias("_k"))
             .agg(F.count(F.lit(1)).alias("_n")))
    spread = steps.select(*keys, "window_start", "_n",
                          F.explode(F.sequence(F.col("_k"), F.lit(n_steps))).alias("_end_k"))
    return (spread.groupBy(*keys, "window_start", "_end_k")
            .agg(F.sum("_n").cast("bigint").alias(out))
            .select(*keys, "window_start",
                    (F.col("window_start") + F.col("_end_k").cast("bigint") * F.lit(step))
                    .alias("window_end"), out))
