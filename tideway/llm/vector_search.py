"""Exact nearest vectors by inner product, with KD-trees over shards.

Each shard's vectors are halved at the median of their widest component until
leaves are small, and every leaf keeps its tight bounding box. A query visits
leaves from the highest bound on its product with the box down, and stops when
no bound reaches its kth best score. That score is first found in the query's
own shard and sent along to all others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.texts import corpus_table
from tideway.operators.scan import cut_lineage

NEAREST = 5
LEAF_ROWS = 128
SHARD_ROWS = 8192
#: Most queries that visit a shard in one task.
QUERY_ROWS = 4096
#: Vector components are multiplied by this and rounded down to whole numbers.
SCALE = 256


@dataclass
class Leaves:
    """Leaves of a KD-tree: bounding boxes and the rows inside."""

    low: np.ndarray
    high: np.ndarray
    rows: list[np.ndarray]


def build_leaves(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Leaves:
    pending, done = [np.arange(len(vectors))], []
    while pending:
        rows = pending.pop()
        if len(rows) <= leaf_rows:
            done.append(np.sort(rows))
            continue
        widest = np.ptp(vectors[rows], axis=0).argmax()
        halves = np.argpartition(vectors[rows, widest], len(rows) // 2)
        pending += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
    return Leaves(np.stack([vectors[r].min(0) for r in done]), np.stack([vectors[r].max(0) for r in done]), done)


def nearest(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
    """``(scores, ids)`` of each query's k highest products, ties to smaller ids; -1 fills short rows.

    ``own`` is the id each query must not meet, ``floor`` a score its kth best
    is known to reach. Products are exact: whole numbers beyond what doubles
    hold are multiplied as Python integers.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if most < 2 ** 53 else object
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    leaves = build_leaves(vectors)
    bounds = np.maximum(queries, 0) @ leaves.high.T + np.minimum(queries, 0) @ leaves.low.T
    path = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf, kind)
    found = np.full((len(queries), k), -1, np.int64)
    active = np.arange(len(queries))
    for step in range(len(leaves.rows)):
        leaf = path[active, step]
        open_ = bounds[active, leaf] >= np.maximum(scores[active, -1], floor[active])
        active, leaf = active[open_], leaf[open_]
        if not len(active):
            break
        for number in np.unique(leaf):
            visiting, rows = active[leaf == number], leaves.rows[number]
            product = queries[visiting] @ vectors[rows].T
            product[own[visiting, None] == ids[rows]] = -np.inf
            every = np.concatenate([scores[visiting], product], axis=1)
            named = np.concatenate([found[visiting], np.broadcast_to(ids[rows], product.shape)], axis=1)
            best = np.lexsort((named, -every))[:, :k]
            scores[visiting] = np.take_along_axis(every, best, 1)
            found[visiting] = np.take_along_axis(named, best, 1)
    found[scores == -np.inf] = -1
    return scores, found


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with components in whole numbers.

    Rows without an id or vector, empty vectors, and those with a NULL or
    non-finite component are left out. Of rows with one id, the smallest vector stays.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
            .select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best matches of ``queries(vec_id, vector, floor, shard, block)`` among ``vectors(vec_id, vector, shard, block)``."""
    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for size in set(asked["vector"].map(len)):
            q, v = (t[t["vector"].map(len) == size] for t in (asked, held))
            if len(v):
                scores, ids = nearest(np.stack(q["vector"]), q["vec_id"].to_numpy(), q["floor"].to_numpy(float),
                                      np.stack(v["vector"]), v["vec_id"].to_numpy(), k)
                some = scores > -np.inf
                parts.append(pd.DataFrame({"query_id": np.repeat(q["vec_id"].to_numpy(), some.sum(1)),
                                           "vec_id": ids[some], "score": scores[some].astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    held = vectors.toDF(*vectors.columns)  # both sides come from one table, so their columns need names of their own
    return (queries.groupBy("shard", "block").cogroup(held.groupBy("shard", "block"))
            .applyInPandas(run, "query_id bigint, vec_id bigint, score bigint"))


def _best(matches: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, asks: Column, k: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each vector that ``asks`` picks, its
    ``k`` highest inner products with other vectors of its length.

    Queries meet shards in blocks of bounded size. ``vectors`` is as
    ``whole_vectors`` gives it.
    """
    held = cut_lineage(vectors.withColumn("asks", asks))
    rows, queries = held.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    held = held.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = held.where("asks").drop("asks").withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)).cast("bigint"))
    every_block = held.drop("asks").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    home = cut_lineage(_search(asked.withColumn("floor", F.lit(float("-inf"))).withColumn("block", F.lit(0).cast("bigint")),
                               held.drop("asks").withColumn("block", F.lit(0).cast("bigint")), k))
    floors = (home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(F.col("n") >= k)
              .select("query_id", F.col("kth").cast("double").alias("kth")))
    onward = (asked.join(floors, F.col("vec_id") == F.col("query_id"), "left")
              .select("vec_id", "vector", "block", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"),
                      F.explode(F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"),
                                               F.array("shard"))).alias("shard")))
    return _best(home.unionByName(_search(onward, every_block, k)), k).select("query_id", "rank", "vec_id", "score")


def corpus_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest vectors over the whole ``embeddings`` table for every fiftieth id."""
    return top_products(whole_vectors(corpus_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0)
