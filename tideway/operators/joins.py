"""Joins Spark has no single operator for: window joins with NOT IN rules
and as-of (point-in-time) joins.

Window joins are equi-joins on ``(key, window)``; adaptive execution
splits skewed join partitions. The as-of join unions both sides and runs
one ordered scan per key (see ``tideway.operators.scan``): for each left
row it carries the latest right row at or before it. Both sides are
shuffled once on ``(key, time bucket)``, the bucket summaries read only
the right (version) side, and nothing is broadcast unless adaptive
execution measures a side as small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import ordered_scan


def not_in_window_anti(left: DataFrame, right: DataFrame, key: str, window: str) -> DataFrame:
    """Left rows whose ``key`` is NOT IN the right keys of the same window.

    Under NOT IN a NULL right key makes the predicate unknown for every
    left row of that window, and a NULL left key survives only when the
    right window is empty.
    """
    summary = right.groupBy(window).agg(
        F.count(F.lit(1)).alias("_right_rows"),
        F.max(F.col(key).isNull().cast("int")).alias("_right_null"))
    non_null = left.where(F.col(key).isNotNull()) \
        .join(right.where(F.col(key).isNotNull()).select(key, window), [key, window], "left_anti") \
        .join(summary, [window], "left") \
        .where(F.coalesce(F.col("_right_null"), F.lit(0)) == 0)
    null_left = left.where(F.col(key).isNull()).join(summary, [window], "left") \
        .where(F.col("_right_rows").isNull())
    return non_null.drop("_right_rows", "_right_null") \
        .unionByName(null_left.drop("_right_rows", "_right_null"))


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: Column,
              right_time: Column, right_seq: Column, right_cols: Sequence[str],
              left_seq: Column, bucket_width: int, how: str = "inner",
              found: str | None = None) -> DataFrame:
    """Attach to each left row the right row of the same ``keys`` with the
    greatest ``(right_time, right_seq)`` among those with
    ``right_time <= left_time``.

    Times are integers on one clock (a right row at the same time as a
    left row counts as earlier). ``how`` is ``inner`` (left rows without a
    match are dropped) or ``left`` (they get NULLs; NULL keys never
    match). ``found`` names an optional boolean column telling whether a
    right row was attached. ``bucket_width`` is in units of the time
    columns and bounds the rows one window partition holds.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = list(keys)
    left_fields = left.columns
    payload = F.struct(*[F.col(c) for c in right_cols])
    l_side = left.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
                         left_time.cast("bigint").alias("_t"), F.lit(1).alias("_tag"),
                         left_seq.cast("bigint").alias("_seq"),
                         F.struct(*[F.col(c) for c in left_fields]).alias("_left"),
                         F.lit(None).cast(payload_type(right, right_cols)).alias("_right"))
    r_side = right.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
                          right_time.cast("bigint").alias("_t"), F.lit(0).alias("_tag"),
                          right_seq.cast("bigint").alias("_seq"),
                          F.lit(None).cast(l_side.schema["_left"].dataType).alias("_left"),
                          payload.alias("_right"))
    key_cols = [f"_k_{i}" for i in range(len(keys))]
    not_null = F.lit(True)
    for k in key_cols:
        not_null = not_null & F.col(k).isNotNull()
    both = l_side.unionByName(r_side.where(not_null & F.col("_t").isNotNull()))
    matchable = both.where(not_null & F.col("_t").isNotNull())
    scanned = ordered_scan(
        matchable, key_cols, [F.col("_t"), F.col("_tag"), F.col("_seq")],
        F.floor(F.col("_t") / F.lit(bucket_width)).cast("bigint"),
        {"_match": ("max", F.when(F.col("_tag") == 0,
                                  F.struct(F.col("_t"), F.col("_seq"), F.col("_right"))))},
        contributing=F.col("_tag") == 0)
    matched = scanned.where(F.col("_tag") == 1)
    if how == "inner":
        matched = matched.where(F.col("_match").isNotNull())
    else:
        unmatchable = both.where(~(not_null & F.col("_t").isNotNull()) & (F.col("_tag") == 1)) \
            .withColumn("_match", F.lit(None).cast(matched.schema["_match"].dataType))
        matched = matched.unionByName(unmatchable)
    out = matched.select(*[F.col(f"_left.{c}").alias(c) for c in left_fields],
                         *[F.col(f"_match._right.{c}").alias(c) for c in right_cols],
                         F.col("_match").isNotNull().alias("_found"))
    if found:
        return out.withColumnRenamed("_found", found)
    return out.drop("_found")


def payload_type(df: DataFrame, cols: Sequence[str]) -> str:
    return "struct<" + ",".join(f"`{c}`:{df.schema[c].dataType.simpleString()}"
                                for c in cols) + ">"
