"""Data-driven segments (a delta trigger).

A key's first row is the anchor. A row whose value minus the anchor's is
strictly above ``threshold`` closes the current segment, belongs to it and
becomes the next anchor; the unfinished tail is not emitted.

Each anchor depends on the one before it, yet no task folds a whole key:

* An anchor is higher than every earlier row of its key, so only rows that set
  a new maximum (records) can be one. Over records, values rise, and the anchor
  after ``a`` is the first record above ``a + threshold``: an ordered search.
* Records are cut into blocks by value. Inside a block every record points to
  the next anchor it would lead to, and doubling these pointers finds the last
  anchor before the block ends for all of them at once. A block passes on only
  the few records at its start where a chain from below can enter, so blocks of
  blocks are solved the same way, in as many passes as the logarithm of the
  longest chain to the base ``FAN_OUT``.
* On the way back each block learns where the real chain enters it, and the same
  pointers mark the anchors inside.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import PRECEDING_EXCLUSIVE, cut_lineage, ordered_scan

#: Anchors that a block of records can hold, and blocks in a block of the next pass.
FAN_OUT = 256

_KEY, _ORDER, _VALUE, _LAST, _BLOCK = "key", "order", "value", "last", "block"


def _pointers(value: np.ndarray, last: np.ndarray, threshold: float) -> np.ndarray:
    """Where the chain of each record goes on after ``last``; beyond the end if it leaves the block."""
    return np.searchsorted(value, last + threshold, side="right")


def last_anchors(value: np.ndarray, last: np.ndarray, threshold: float) -> np.ndarray:
    """The last anchor in the block on the chain of each record. ``last`` holds it for
    the smaller block that the record lies in."""
    here, then = np.arange(len(value)), _pointers(value, last, threshold)
    step = np.where(then < len(value), then, here)
    while (further := step[step]).tolist() != step.tolist():
        step = further
    return last[step]


def chain_from(entry: int, value: np.ndarray, last: np.ndarray, threshold: float) -> np.ndarray:
    """Marks the records at which the chain from ``entry`` enters smaller blocks."""
    step = np.append(_pointers(value, last, threshold), len(value))
    marked = np.zeros(len(value) + 1, bool)
    marked[entry] = True
    while not marked[step[marked]].all():
        marked[step[marked]] = True
        step = step[step]
    return marked[:-1]


def _anchors(records: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``records(key, order, value)`` that close a segment."""
    low, high = records.agg(F.min(_VALUE), F.max(_VALUE)).first()
    if low is None:
        return records
    width = float(threshold) or 1.0
    cells = int((high - low) // width) + 1
    levels = 1
    while FAN_OUT ** levels < cells:
        levels += 1

    def blocks(rows: DataFrame, level: int) -> DataFrame:
        return rows.withColumn(_BLOCK, F.floor((F.col(_VALUE) - low) / width / FAN_OUT ** level).cast("bigint"))

    def leading(level: int):
        def run(block: pa.Table) -> pa.Table:
            block = block.sort_by(_VALUE)
            value, last = (block[c].to_numpy() for c in (_VALUE, _LAST))
            # a chain from below enters at the first record more than the threshold above the block's start, or before it
            start = low + block[_BLOCK][0].as_py() * width * FAN_OUT ** level
            entries = np.searchsorted(value, start + threshold, side="right") + 1
            found = last_anchors(value, last, threshold)
            return block.set_column(block.schema.get_field_index(_LAST), _LAST, pa.array(found)).slice(0, entries)

        return run

    def entered(block: pa.Table, entries: pa.Table) -> pa.Table:
        if not (block.num_rows and entries.num_rows):
            return block.slice(0, 0)
        block = block.sort_by(_VALUE)
        value, last = (block[c].to_numpy() for c in (_VALUE, _LAST))
        entry = int(np.searchsorted(value, entries[_VALUE][0].as_py()))
        return block.filter(pa.array(chain_from(entry, value, last, threshold)))

    nodes = [records.withColumn(_LAST, F.col(_VALUE))]
    for level in range(1, levels):
        below = blocks(nodes[-1], level)
        nodes.append(cut_lineage(below.groupBy(_KEY, _BLOCK).applyInArrow(leading(level), below.schema)))
    first = records.groupBy(_KEY).agg(F.min(_VALUE).alias(_VALUE))
    chain = first
    for level in range(levels, 0, -1):
        below = blocks(nodes[level - 1].select(_KEY, _ORDER, _VALUE, _LAST), level)
        chain = below.groupBy(_KEY, _BLOCK).cogroup(blocks(chain.select(_KEY, _VALUE), level).groupBy(_KEY, _BLOCK)) \
            .applyInArrow(entered, below.schema)
    started = first.select(F.col(_KEY).alias("started"), F.col(_VALUE).alias("from"))
    return chain.join(started, F.col(_KEY).eqNullSafe(F.col("started")) & (F.col(_VALUE) == F.col("from")), "left_anti")


def delta_segments(df: DataFrame, key: str, order: str, value: str, measure: str, threshold: float,
                   bucket: Column) -> DataFrame:
    """Closed segments per key: key, segment_no, first/last order value and
    the segment's maximum ``measure`` (NULL when all are NULL).

    ``order`` is unique within a key, ``bucket`` a coarsening of it that bounds
    the rows scanned in one task. Rows without a value belong to segments but
    neither open nor close one. NULL keys form one group. ``threshold`` is 0 or more.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    rows = df.select(key, order, value, measure)
    seen = ordered_scan(rows.where(F.col(value).isNotNull()), [key], [F.col(order)], bucket,
                        {"_seen": ("max", F.col(value))}, frame=PRECEDING_EXCLUSIVE)
    records = cut_lineage(seen.where(F.col("_seen").isNull() | (F.col(value) > F.col("_seen"))).select(
        F.col(key).alias(_KEY), F.col(order).alias(_ORDER), F.col(value).cast("double").alias(_VALUE)))
    closing = cut_lineage(_anchors(records, threshold).select(F.col(_KEY).alias(key), F.col(_ORDER).alias(order)))

    # a closing mark follows its row, so the row still counts to the segment it closes
    marked = rows.drop(value).withColumn("_closes", F.lit(0)).unionByName(
        closing.withColumn("_closes", F.lit(1)), allowMissingColumns=True)
    counted = ordered_scan(marked, [key], [F.col(order), F.col("_closes")], bucket,
                           {"_before": ("sum", F.col("_closes").cast("bigint"))}, frame=PRECEDING_EXCLUSIVE)
    segments = counted.groupBy(key, (F.coalesce("_before", F.lit(0)) + 1).cast("bigint").alias("segment_no")).agg(
        F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
        F.max(measure).alias(f"top_{measure}"), F.max("_closes").alias("_closed"))
    return segments.where("_closed = 1").drop("_closed")
