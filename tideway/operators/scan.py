"""Skew-proof ordered scans: running aggregates, lag and lead over a key.

A running aggregate written as ``agg.over(Window.partitionBy(key)
.orderBy(seq))`` sends every row of a key to one task. When one key holds
a large share of the data (a hot user, a dominant supplier, a global
scan with no key at all) that single task holds the whole group.

``ordered_scan`` splits each key into *buckets* -- ranges of an ordering
column chosen by the caller, such as ``seq div 65536`` or one minute of
event time -- and computes the scan in two levels:

1. inside each ``(key, bucket)`` the running aggregate over the rows;
2. per ``(key, bucket)`` one summary row (partial aggregate, combined
   map-side before the shuffle), scanned across the buckets of a key to
   give what all *earlier* buckets contribute;

then joins the two on ``(key, bucket)`` and combines them. The big side
is shuffled once on ``(key, bucket)``; the summary table holds one row per
non-empty bucket, so it is small, and adaptive execution broadcasts it
when its measured size allows. A bucket's width bounds the rows one window
partition holds, whatever the key's share of the data.

Aggregates must be associative: ``sum``, ``count``, ``max`` and ``min``
(``max``/``min`` over a struct give ``max_by``/``min_by`` with a
tie-breaker, ``lag`` and ``lead``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_scan_bucket"

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# how the per-bucket summaries of earlier buckets are folded
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}

PRECEDING_INCLUSIVE = "inclusive"
PRECEDING_EXCLUSIVE = "exclusive"
FOLLOWING_EXCLUSIVE = "following"


def _combine(kind: str, local: Column, carried: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local + carried, local, carried)
    if kind == "count":
        return local + F.coalesce(carried, F.lit(0))
    if kind == "max":
        return F.greatest(local, carried)
    return F.least(local, carried)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 bucket: Column, aggs: Mapping[str, tuple[str, Column]],
                 frame: str = PRECEDING_INCLUSIVE,
                 contributing: Column | None = None) -> DataFrame:
    """Add one column per entry of ``aggs`` holding a scan over ``keys``.

    ``order`` must be a total, ascending order within a key and ``bucket`` must
    be non-decreasing along it (a coarsening of the order). ``aggs`` maps an
    output name to ``(kind, column)``, kind one of sum, count, max, min.
    ``frame`` is ``inclusive`` (rows up to and including this one),
    ``exclusive`` (strictly earlier rows) or ``following`` (strictly later
    rows). NULL keys form their own group.

    ``contributing`` optionally marks the only rows whose values can change
    the aggregates (the others give NULL); bucket summaries then read just
    those rows -- for an as-of join, the version side and not the events.
    """
    if frame not in (PRECEDING_INCLUSIVE, PRECEDING_EXCLUSIVE, FOLLOWING_EXCLUSIVE):
        raise ValueError(f"unknown frame {frame!r}")
    keys = list(keys)
    values = {name: f"_scan_v_{i}" for i, name in enumerate(aggs)}
    base = df.withColumn(_BUCKET, F.coalesce(bucket, F.lit(0).cast("bigint")))
    # grouping columns that are never NULL: each key's value with NULL
    # replaced, plus a NULL flag for nullable keys, so NULL keys form their
    # own group, sorts keep a primitive prefix and the join back is a plain
    # equi-join on the columns the rows are already partitioned by
    group_cols = {}
    for i, k in enumerate(keys):
        field = df.schema[k]
        group_cols[f"_scan_k{i}"] = F.coalesce(F.col(k), _filler(field.dataType))
        if field.nullable:
            group_cols[f"_scan_n{i}"] = F.col(k).isNull()
    if not group_cols:
        group_cols["_scan_k"] = F.lit(0)
    base = base.withColumns(group_cols)
    base = base.withColumns({values[name]: col for name, (_, col) in aggs.items()})
    gcols = list(group_cols)

    # later rows are the earlier ones of the reverse order: a frame that ends with
    # the partition is added up anew for every row, one that starts with it is not
    along = [o.desc() for o in order] if frame == FOLLOWING_EXCLUSIVE else order
    buckets_along = F.desc(_BUCKET) if frame == FOLLOWING_EXCLUSIVE else F.asc(_BUCKET)
    local_w = Window.partitionBy(*gcols, _BUCKET).orderBy(*along).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if frame == PRECEDING_INCLUSIVE else -1)
    bucket_w = Window.partitionBy(*gcols).orderBy(buckets_along).rowsBetween(Window.unboundedPreceding, -1)

    local = base.select(
        "*", *[_AGG[kind](F.col(values[name])).over(local_w).alias(f"_scan_l_{values[name]}")
               for name, (kind, _) in aggs.items()])

    partial = [_AGG[kind](F.col(values[name])).alias(f"_scan_t_{values[name]}")
               for name, (kind, _) in aggs.items()]
    if contributing is None:
        summary = base.groupBy(*gcols, _BUCKET).agg(*partial)
    else:
        # every non-empty bucket needs a summary row, but only contributing
        # rows are aggregated; the bucket list itself is a cheap distinct
        buckets = base.select(*gcols, _BUCKET).distinct()
        sparse = base.where(contributing).groupBy(*gcols, _BUCKET).agg(*partial)
        summary = buckets.join(sparse, [*gcols, _BUCKET], "left")
    carried = summary.select(
        *[F.col(c).alias(f"_scan_j{c}") for c in gcols], F.col(_BUCKET).alias("_scan_kb"),
        *[_CARRY[kind](F.col(f"_scan_t_{values[name]}")).over(bucket_w)
          .alias(f"_scan_c_{values[name]}") for name, (kind, _) in aggs.items()])

    cond = F.col(_BUCKET) == F.col("_scan_kb")
    for c in gcols:
        cond = cond & (F.col(c) == F.col(f"_scan_j{c}"))
    joined = local.join(carried, on=cond, how="inner")
    out = joined.withColumns({
        name: _combine(kind, F.col(f"_scan_l_{values[name]}"), F.col(f"_scan_c_{values[name]}"))
        for name, (kind, _) in aggs.items()})
    helper = [c for c in out.columns if c.startswith("_scan_")]
    return out.drop(*helper)


def _filler(dtype: T.DataType) -> Column:
    """A stand-in value of ``dtype`` for NULL keys (told apart by a flag)."""
    if isinstance(dtype, (T.NumericType, T.StringType, T.BooleanType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast(dtype)
    if isinstance(dtype, T.BinaryType):
        return F.lit(b"")
    raise TypeError(f"unsupported key type {dtype.simpleString()}; group by a struct of it")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and return a
    DataFrame that reads it back.

    Operators that chain ordered scans use it between scans, so a scan's
    two reads of its input do not recompute the scans before it. The
    checkpoint lives in ``spark.checkpoint.dir`` (a shared folder on a
    cluster), so it survives the loss of executors.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        from tideway.session import shared_dir

        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def bucket_of(col: Column | str, width: int) -> Column:
    """Bucket number of an integer ordering column: ``floor(col / width)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("bigint")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-wide intervals since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("bigint")
