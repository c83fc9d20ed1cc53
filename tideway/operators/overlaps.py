"""Overlaps between sets: how many members each two of many sets have in common.

Joining the sets on their members would emit all pairs of sets for every member,
and one member of most sets would outweigh all others. Here sets are dealt into
groups and members into blocks, both by hash. A task takes one block and two
groups as a matrix of noughts and ones; its product with itself holds the block's
common members of all pairs at once. Only these counts are shuffled and added up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import cut_lineage

#: Sets in a group, memberships in a block, and members a matrix holds at once.
GROUP_SETS, BLOCK_ROWS, MATRIX_MEMBERS = 1024, 1 << 19, 4096


def member_overlaps(df: DataFrame, set_col: str, member_col: str, min_shared: int = 1, group_sets: int = GROUP_SETS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of sets with at least ``min_shared`` (1 or more) common members.

    A row of ``df`` says that a member belongs to a set; repeats don't matter and
    rows with a NULL on either side are left out. Each pair comes once, as ``a`` and
    ``b`` in no particular order, with ``shared`` and ``similarity``, the share of
    common members among all members of the two.
    """
    belongs = cut_lineage(df.select(F.col(set_col).alias("set"), F.col(member_col).alias("member")).dropna().distinct())
    # a set smaller than the least overlap is in no pair; tasks get the others by number
    sizes = cut_lineage(belongs.groupBy("set").agg(F.count("*").alias("size")).where(F.col("size") >= min_shared)
                        .withColumn("number", F.monotonically_increasing_id()))
    sets, rows = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups, blocks = -(-sets // group_sets) or 1, -(-rows // block_rows) or 1

    # two seeds, so that groups and blocks don't follow the shuffle's own hash
    dealt = belongs.join(sizes.select("set", "number"), "set").select(
        "number", "member", F.pmod(F.xxhash64(F.lit(1), "set"), F.lit(groups)).alias("group"),
        F.pmod(F.xxhash64(F.lit(2), "member"), F.lit(blocks)).alias("block"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(
        "number", "member", "group", "block", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"))
    counts = tiles.groupBy("low", "high", "block").applyInPandas(_common_members, "a bigint, b bigint, shared bigint")
    pairs = counts.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    named = lambda side: sizes.select(F.col("number").alias(side), F.col("set").alias(f"set_{side}"), F.col("size").alias(f"size_{side}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("similarity"))


def _common_members(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Common members, within one block, of each set of group ``low`` and each of group ``high``."""
    low, high, _ = key
    # in order of number, so that a pair comes the same way round from every block
    column, sets = pd.factorize(rows["number"], sort=True)
    member, members = pd.factorize(rows["member"])
    group = np.empty(len(sets), np.int64)
    group[column] = rows["group"].to_numpy()
    # the sets of group low stand first, so that either side is a slice of the matrix and not a copy
    places = np.argsort(group != low, kind="stable")
    sets, column = np.asarray(sets)[places], np.argsort(places)[column]
    order = np.argsort(member, kind="stable")
    column, member = column[order], member[order]
    first = int((group == low).sum())
    left, right = slice(0, first), slice(0 if low == high else first, len(sets))
    shared = np.zeros((first, right.stop - right.start), np.int32)
    belongs = np.empty((min(MATRIX_MEMBERS, len(members)), len(sets)), np.float32)
    for start in range(0, len(members), MATRIX_MEMBERS):
        part = slice(*np.searchsorted(member, [start, start + MATRIX_MEMBERS]))
        belongs[:] = 0
        belongs[member[part] - start, column[part]] = 1
        shared += (belongs[:, left].T @ belongs[:, right]).astype(np.int32)
    if low == high:
        shared = np.triu(shared, 1)
    a, b = np.nonzero(shared)
    return pd.DataFrame({"a": sets[left][a], "b": sets[right][b], "shared": shared[a, b].astype(np.int64)})
