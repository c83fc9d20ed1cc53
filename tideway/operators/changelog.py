"""Changelogs: rows tagged ``+I``, ``-U``, ``+U`` and ``-D``.

An updating result is expressed as ordinary rows with an ``op`` column
and an ``ord`` column ordering the rows one input change produces; folding
the changelog in order gives the batch result.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import ordered_scan


def count_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                    cause: str, known: DataFrame | None = None) -> DataFrame:
    """Group counts as changes: ``+I`` for a group's first row, then a
    ``-U``/``+U`` pair for each later row. ``cause`` names the column that
    identifies the row causing the change. ``known`` holds the keys and count
    ``cnt`` of rows that came earlier."""
    counted = ordered_scan(df, keys, order, bucket, {"_k": ("count", F.lit(1))})
    if known is not None:
        before = known.select(*[F.col(k).alias(f"_known_{k}") for k in keys], F.col("cnt").alias("_before"))
        same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in keys])
        counted = counted.join(before, same, "left").withColumn("_k", F.col("_k") + F.coalesce("_before", F.lit(0)))
    k = F.col("_k").cast("bigint")
    first = F.array(F.struct(F.lit(1).alias("ord"), F.lit("+I").alias("op"), k.alias("cnt")))
    later = F.array(F.struct(F.lit(1).alias("ord"), F.lit("-U").alias("op"), (k - 1).alias("cnt")),
                    F.struct(F.lit(2).alias("ord"), F.lit("+U").alias("op"), k.alias("cnt")))
    changes = F.explode(F.when(k == 1, first).otherwise(later)).alias("_c")
    return counted.select(cause, *keys, changes).select(
        cause, *keys, F.col("_c.ord").alias("ord"), F.col("_c.op").alias("op"),
        F.col("_c.cnt").alias("cnt"))


def fold_changelog(changes: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   value_cols: Sequence[str], op: str = "op") -> DataFrame:
    """Apply a changelog: the last row per key in ``order`` wins; keys whose
    last change is a retraction (``-D``/``-U``) are absent."""
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(op).alias("_op"), *[F.col(v) for v in value_cols]),
                 F.struct(*order)).alias("_last"))
    return last.where(F.col("_last._op").isin("+I", "+U")).select(
        *keys, *[F.col(f"_last.{v}").alias(v) for v in value_cols])
