"""Count windows: groups of consecutive rows in a given order.

Row ranks come from an ordered count scan (``tideway.operators.scan``),
which never puts a whole key -- or, for a global window, the whole table --
into one task. With ranks in hand, tumbling windows are a plain group-by
on ``(rank - 1) div n``, and each sliding window is a group-by on the rank
of the row that fires it: every row is copied to the few firings that
cover it (``size / slide`` of them), never to all pairs of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import ordered_scan


def keyed_ranks(df: DataFrame, keys: Sequence[str], order: Column | Sequence[Column],
                bucket: Column, out: str = "_r") -> DataFrame:
    """Add ``out``: the 1-based rank of each row within its key in ``order``."""
    order = [order] if isinstance(order, Column) else list(order)
    return ordered_scan(df, keys, order, bucket, {out: ("count", F.lit(1))}) \
        .withColumn(out, F.col(out).cast("bigint"))


def global_ranks(df: DataFrame, order: Column | Sequence[Column], bucket: Column,
                 out: str = "_r") -> DataFrame:
    """Add ``out``: the 1-based rank of each row over the whole table."""
    return keyed_ranks(df, [], order, bucket, out)


def tumbling_count_windows(ranked: DataFrame, keys: Sequence[str], rank: str, size: int,
                           aggs: Mapping[str, Column], window_no: str = "window_no") -> DataFrame:
    """Aggregate each full group of ``size`` consecutive rows; the
    incomplete last group of a key is not emitted."""
    grouped = ranked.groupBy(*keys, ((F.col(rank) - 1) / size).cast("bigint").alias("_w")).agg(
        F.count(F.lit(1)).alias("_rows"), *[agg.alias(name) for name, agg in aggs.items()])
    return grouped.where(F.col("_rows") == size) \
        .withColumn(window_no, F.col("_w") + 1).drop("_w", "_rows")


def sliding_count_windows(ranked: DataFrame, keys: Sequence[str], rank: str, size: int,
                          slide: int, aggs: Mapping[str, Column],
                          fired_at: str = "_fired") -> DataFrame:
    """A window fires at every rank divisible by ``slide`` and covers the
    last ``size`` rows up to it (fewer at the start)."""
    if slide > size:
        raise ValueError("slide must not exceed the window size")
    r = F.col(rank)
    first = ((r + (slide - 1)) / slide).cast("bigint") * slide
    spread = ranked.withColumn(fired_at, F.explode(
        F.sequence(first, r + (size - 1), F.lit(slide).cast("bigint"))))
    grouped = spread.groupBy(*keys, fired_at).agg(
        F.max(rank).alias("_last"), *[agg.alias(name) for name, agg in aggs.items()])
    return grouped.where(F.col("_last") == F.col(fired_at)).drop("_last")
