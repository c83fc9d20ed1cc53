"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component
    is its smallest node. Nodes without links are not listed.

    Alternates two rewrites until nothing changes: every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. Both
    keep components whole, and the links turn into stars around the smallest
    nodes in a number of passes that grows with the logarithm of a chain's
    length. Smallest neighbours are partial aggregates, so a hub's links
    never meet in one task; each pass is written to the checkpoint folder.
    """
    stars = cut_lineage(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both, F.col("b") > F.col("a"), F.lit(False))
        stars = cut_lineage(_to_smallest(stars, F.lit(True), F.lit(True)))
    nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.unionByName(roots)


def _to_smallest(links: DataFrame, moved, with_self) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that ``moved`` picks to the
    smallest of ``a`` and its neighbours, and ``a`` itself if ``with_self``."""
    least = (links.groupBy("a").agg(F.min("b").alias("m"))
             .select(F.col("a").alias("hub"), F.least("a", "m").alias("m")))
    handed = (links.where(moved).join(least, F.col("a") == F.col("hub"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    own = least.where(with_self).select(F.col("hub").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
