"""Hard negatives: rows of another label that score close to an anchor's positives.

Every positive of an anchor admits the negatives in a window below its own
score. The windows overlap, but their upper limits cut the scores into slots
that don't: each block of rows keeps its highest negatives in every slot, and
these are merged slot by slot. Joined from a positive's own slot downwards they
answer its window, so no row is ranked once for every positive.

Anchors meet all rows in a grid of blocks of bounded size. The rows moved grow
more slowly than the products by the number of rows in a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideway.llm.vectors import as_matrix, finite_vector
from tideway.operators.scan import cut_lineage

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these shares of the positive's, in percent.
LOWEST, HIGHEST = 30, 90
#: Vector components are multiplied by this and rounded down to whole numbers.
SCALE = 256
#: Most vector components in a block of anchors or of other rows.
BLOCK_CELLS = 1 << 20
#: Most products held at once.
PRODUCT_CELLS = 1 << 22

_EVERY_SCORE = (1 << 63) - 1


def highest_per_slot(anchors: np.ndarray, limits: np.ndarray, rows: np.ndarray, allowed, k: int
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, slot, row, score)`` of the ``k`` highest inner products in each slot, ties to earlier rows.

    Slot ``i`` of an anchor holds the scores up to its ``i``-th limit and above
    the next. ``allowed(first, last)`` tells which rows each of these anchors may
    meet. Products are exact: whole numbers beyond what doubles hold are
    multiplied as Python integers.
    """
    size = len(rows)
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if (most + 1) * size >= 2 ** 53:
        whole = np.frompyfunc(int, 1, 1)
        anchors, rows, limits = whole(anchors), whole(rows), limits.astype(object)
    turned, order = rows.T, np.arange(size)[::-1]
    limits = np.concatenate([limits, np.full((len(limits), 1), -np.inf)], axis=1)
    step, parts = max(1, PRODUCT_CELLS // size), []
    for first in range(0, len(anchors), step):
        last = min(first + step, len(anchors))
        scores, met = anchors[first:last] @ turned, allowed(first, last)
        # earlier rows win ties, so no two places of an anchor are equal
        ranked = scores * size + order
        for slot in range(limits.shape[1] - 1):
            upper, lower = limits[first:last, slot, None], limits[first:last, slot + 1, None]
            inside = np.where(met & (scores <= upper) & (scores > lower), ranked, -np.inf)
            best = np.argpartition(-inside, k - 1, axis=1)[:, :k] if k < size else np.broadcast_to(
                np.arange(size), inside.shape)
            anchor, place = np.nonzero(np.take_along_axis(inside, best, 1) > -np.inf)
            row = best[anchor, place]
            parts.append((anchor + first, np.full(len(row), slot), row, scores[anchor, row]))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _search(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """``(anchor_id, slot, vec_id, score)``: each block's ``k`` highest scores in every slot of ``anchors.limits``."""
    schema = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            return schema.empty_table()
        held = held.sort_by("vec_id")
        whole = lambda table: np.floor(as_matrix(table["embedding"]).astype(np.float64) * scale)
        sizes = np.diff(asked["limits"].combine_chunks().offsets.to_numpy())
        limits = np.full((len(sizes), sizes.max()), -np.inf, object)
        limits[np.arange(sizes.max()) < sizes[:, None]] = asked["limits"].combine_chunks().flatten().to_pylist()
        ids, own = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        label, wanted = held["label"].to_numpy(), asked["label"].to_numpy()

        def allowed(first: int, last: int) -> np.ndarray:
            return ((wanted[first:last, None] == label) == same_label) & (own[first:last, None] != ids)

        anchor, slot, row, score = highest_per_slot(
            whole(asked), limits.astype(np.float64) if same_label else limits, whole(held), allowed, k)
        score = np.clip(score, -_EVERY_SCORE, _EVERY_SCORE) if score.dtype == object else score
        return pa.table([own[anchor], slot.astype(np.int32), ids[row], score.astype(np.int64)], schema=schema)

    block = ["length", "anchor_block", "vector_block"]
    held = vectors.toDF(*vectors.columns)  # both sides come from one table, so their columns need names of their own
    return anchors.groupBy(*block).cogroup(held.groupBy(*block)).applyInArrow(
        run, "anchor_id bigint, slot int, vec_id bigint, score bigint")


def _highest(scores: DataFrame, by: list[str], k: int) -> DataFrame:
    ranked = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` picks the
    rows to mine for. An anchor's positives are its ``positives`` highest-scoring
    other rows of the same label. For each, the ``negatives`` highest-scoring rows
    of other labels follow whose score is ``lowest`` to ``highest`` percent of the
    positive's. The score is the inner product of components times ``scale``,
    rounded down; ties go to smaller ids.

    Rows without an id or label, or whose vector is NULL, empty or not finite
    throughout, take no part. Of rows with one id the smallest stays. Vectors
    meet only those of their own length.
    """
    kept = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector("embedding"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.*", F.size("row.embedding").alias("length")))
    kept = cut_lineage(kept.withColumn("asks", F.coalesce(anchors, F.lit(False))))
    rows, asked, length = kept.agg(F.count("*"), F.count_if("asks"), F.max("length")).first()
    block_rows = max(1, BLOCK_CELLS // (length or 1))
    across, down = -(-rows // block_rows) or 1, -(-asked // block_rows) or 1

    def dealt(column: str, blocks: int, other: str, others: int) -> list[Column]:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return [F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(column), every.alias(other)]

    held = kept.select("vec_id", "label", "embedding", "length", *dealt("vector_block", across, "anchor_block", down))
    asks = kept.where("asks").select("vec_id", "label", "embedding", "length")

    def search(limits: DataFrame, k: int, same_label: bool) -> DataFrame:
        return _search(limits.select("*", *dealt("anchor_block", down, "vector_block", across)), held, k, same_label, scale)

    found = search(asks.withColumn("limits", F.array(F.lit(_EVERY_SCORE))), positives, True)
    part = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent
    near = cut_lineage(_highest(found, ["anchor_id"], positives).select(
        "anchor_id", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
        .withColumn("upper", F.floor(part(highest) / 100).cast("bigint")))
    limits = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list("upper")).alias("limits")).select(
        F.col("anchor_id").alias("vec_id"), F.reverse("limits").alias("limits"))
    slots = (_highest(search(asks.join(limits, "vec_id"), negatives, False), ["anchor_id", "slot"], negatives)
             .groupBy("anchor_id", "slot").agg(F.array_sort(F.collect_list(
                 F.struct("place", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("held")))

    # every slot scores below the one before it, so merging is putting one after the other
    downwards = Window.partitionBy("anchor_id").orderBy("slot").rowsBetween(0, Window.unboundedFollowing)
    window = near.join(slots, ["anchor_id", "slot"], "left").withColumn(
        "held", F.slice(F.flatten(F.collect_list("held").over(downwards)), 1, negatives))
    return (window.select("anchor_id", "positive_id", "positive_score", F.posexplode("held").alias("before", "negative"))
            .where(part(lowest) <= F.col("negative.negative_score").cast("decimal(20,0)") * 100)
            .where(F.col("negative.negative_score").cast("decimal(20,0)") * 100 <= part(highest))
            .select("anchor_id", "positive_id", (F.col("before") + 1).alias("rank"), "negative.negative_id",
                    "positive_score", "negative.negative_score"))
