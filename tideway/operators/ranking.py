"""Top-N per group.

``row_number`` with an ``rn <= n`` filter lets Spark plan a partial
per-group limit before the shuffle (``WindowGroupLimit``), so each task
sends at most ``n`` rows per group however large the group is. Callers
always give a unique tie-breaker so ties resolve the same way every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.operators.scan import PRECEDING_EXCLUSIVE, cut_lineage, ordered_scan


def top_n(df: DataFrame, partition: Sequence[str | Column], order: Sequence[Column], n: int,
          rank_col: str = "rn") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered 1..n."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_list_changes(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, entry: Column,
                     n: int) -> DataFrame:
    """What each row changes in its group's running list of the ``n`` greatest entries.

    ``entry`` is a struct, unique within a group and compared field by field. A row that
    enters the list gives ``+I`` with ``ord`` 2; the one it drives out, if the list
    was full, ``-D`` with ``ord`` 1. Adds ``ord``, ``op`` and ``entry``.

    A row first meets the greatest entry so far; the lesser of the two goes on to
    the second place, and so on. What is left after the last place has dropped
    out, or never came in. Each place is a running maximum, so no task holds a group.
    """
    own, left = F.col("_own"), F.col("_left")
    rows = df.withColumn("_own", entry).withColumn("_left", own)
    for place in range(n):
        met = ordered_scan(rows if place == 0 else cut_lineage(rows), keys, order, bucket, {"_held": ("max", left)},
                           frame=PRECEDING_EXCLUSIVE, contributing=left.isNotNull())
        rows = met.withColumn("_left", F.when(left.isNotNull() & F.col("_held").isNotNull(), F.least(left, "_held"))).drop("_held")
    change = lambda place, op, what: F.struct(F.lit(place).alias("ord"), F.lit(op).alias("op"), what.alias("entry"))
    enters = rows.where(left.isNull() | (left != own))
    changes = F.filter(F.array(change(1, "-D", left), change(2, "+I", own)), lambda c: c["entry"].isNotNull())
    return enters.select(*df.columns, F.inline(changes))
