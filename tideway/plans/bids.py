"""Jobs over auction ``bids``: running supplier totals and minima, top bids
and top suppliers per time window, and count windows over the whole
stream in arrival (``bid_id``) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.count_windows import global_ranks, sliding_count_windows
from tideway.operators.ranking import top_n
from tideway.operators.scan import bucket_of, ordered_scan
from tideway.operators.windows import window_start
from tideway.session import scan_width
from tideway.sources.tables import read_table


def _bids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bids")


def _bid_bucket(spark: SparkSession):
    """Buckets of the arrival order (bid_id ranges) for running scans."""
    return bucket_of("bid_id", scan_width(spark, "sequenceRows"))


def running_price_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Per bid, the supplier's running total of prices; other fields keep the
    supplier's first bid, as a keyed running sum does."""
    bids = _bids(spark, root).where(F.col("supplier_id").isNotNull())
    scanned = ordered_scan(
        bids, ["supplier_id"], [F.col("bid_id")], _bid_bucket(spark),
        {"_total": ("sum", F.col("price")),
         "_first": ("min", F.struct(F.col("bid_id"), F.col("item")))})
    return scanned.select("bid_id", "supplier_id",
                          F.coalesce(F.col("_total"), F.lit(0.0)).alias("running_total"),
                          F.col("_first.item").alias("item"))


RUNNING_PRICE_PER_SUPPLIER_SQL = """
SELECT bid_id, supplier_id,
  coalesce(sum(price) OVER w, 0.0) AS running_total,
  first_value(item) OVER w AS item
FROM bids WHERE supplier_id IS NOT NULL
WINDOW w AS (PARTITION BY supplier_id ORDER BY bid_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_cheapest_bid(spark: SparkSession, root: str) -> DataFrame:
    """Per bid, the whole row of the supplier's cheapest bid so far (earliest on ties)."""
    bids = _bids(spark, root).where(F.col("supplier_id").isNotNull() & F.col("price").isNotNull())
    scanned = ordered_scan(
        bids, ["supplier_id"], [F.col("bid_id")], _bid_bucket(spark),
        {"_min": ("min", F.struct(F.col("price"), F.col("bid_id"), F.col("item")))})
    return scanned.select("bid_id", "supplier_id", F.col("_min.bid_id").alias("min_bid_id"),
                          F.col("_min.price").alias("min_price"),
                          F.col("_min.item").alias("min_item"))


RUNNING_CHEAPEST_BID_SQL = """
SELECT bid_id, supplier_id, m.bid_id AS min_bid_id, m.price AS min_price, m.item AS min_item FROM (
  SELECT bid_id, supplier_id,
    min({'price': price, 'bid_id': bid_id, 'item': item}) OVER (PARTITION BY supplier_id ORDER BY bid_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM bids WHERE supplier_id IS NOT NULL AND price IS NOT NULL)
"""


def top2_bids_per_window(spark: SparkSession, root: str, size_ms: int = 600_000) -> DataFrame:
    """The two highest-priced bids of every tumbling window (ties by bid_id)."""
    bids = _bids(spark, root).where(F.col("price").isNotNull()) \
        .withColumn("window_start", window_start("bidtime", size_ms))
    ranked = top_n(bids, ["window_start"], [F.col("price").desc(), F.col("bid_id").asc()], 2)
    return ranked.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                         F.col("rn").cast("int"), "bid_id", "price", "item", "supplier_id")


TOP2_BIDS_PER_WINDOW_SQL = """
SELECT window_start, window_start + 600000 AS window_end, CAST(rn AS INTEGER) AS rn,
       bid_id, price, item, supplier_id FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY price DESC, bid_id) AS rn FROM (
    SELECT *, bidtime - (bidtime % 600000) AS window_start FROM bids WHERE price IS NOT NULL))
WHERE rn <= 2
"""


def supplier_window_totals(bids: DataFrame, size_ms: int) -> DataFrame:
    """Per (tumbling window, supplier): total of non-NULL prices and bid count."""
    return (bids.where(F.col("supplier_id").isNotNull())
            .groupBy(window_start("bidtime", size_ms).alias("window_start"), "supplier_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"),
                 F.count(F.lit(1)).alias("bids")))


def rank_suppliers(totals: DataFrame, size_ms: int, n: int = 2) -> DataFrame:
    ranked = top_n(totals, ["window_start"],
                   [F.col("total_price").desc(), F.col("bids").desc(), F.col("supplier_id").asc()], n)
    return ranked.select("window_start", (F.col("window_start") + size_ms).alias("window_end"),
                         F.col("rn").cast("int"), "supplier_id", "total_price", "bids")


def top2_suppliers_per_window(spark: SparkSession, root: str,
                              size_ms: int = 3_600_000) -> DataFrame:
    """Per tumbling window, the two suppliers with the highest total price."""
    return rank_suppliers(supplier_window_totals(_bids(spark, root), size_ms), size_ms)


TOP2_SUPPLIERS_PER_WINDOW_SQL = """
SELECT window_start, window_start + 3600000 AS window_end, CAST(rn AS INTEGER) AS rn,
       supplier_id, total_price, bids FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY total_price DESC, bids DESC, supplier_id) AS rn FROM (
    SELECT bidtime - (bidtime % 3600000) AS window_start, supplier_id,
           coalesce(sum(price), 0.0) AS total_price, count(*) AS bids
    FROM bids WHERE supplier_id IS NOT NULL GROUP BY 1, 2))
WHERE rn <= 2
"""


def count_windows_global(spark: SparkSession, root: str, size: int = 1000) -> DataFrame:
    """Sums over every ``size`` consecutive bids in bid_id order; the
    incomplete tail is not emitted."""
    ranked = global_ranks(_bids(spark, root).select("bid_id", "price"), F.col("bid_id"),
                          _bid_bucket(spark))
    groups = ranked.groupBy(((F.col("_r") - 1) / size).cast("bigint").alias("_w")).agg(
        F.min("bid_id").alias("first_bid_id"), F.max("bid_id").alias("last_bid_id"),
        F.count(F.lit(1)).alias("bids"), F.sum("price").alias("total_price"),
        F.count("price").alias("priced"))
    return groups.where(F.col("bids") == size).select(
        (F.col("_w") + 1).alias("window_no"), "first_bid_id", "last_bid_id", "bids",
        "total_price", "priced")


COUNT_WINDOWS_GLOBAL_SQL = """
SELECT w + 1 AS window_no, min(bid_id) AS first_bid_id, max(bid_id) AS last_bid_id,
       count(*) AS bids, sum(price) AS total_price, count(price) AS priced
FROM (SELECT bid_id, price, (row_number() OVER (ORDER BY bid_id) - 1) // 1000 AS w FROM bids)
GROUP BY w HAVING count(*) = 1000
"""


def count_slide_global(spark: SparkSession, root: str, size: int = 1000,
                       slide: int = 500) -> DataFrame:
    """Every ``slide`` bids, the maximum price over the last ``size`` bids."""
    ranked = global_ranks(_bids(spark, root).select("bid_id", "price"), F.col("bid_id"),
                          _bid_bucket(spark))
    fired = sliding_count_windows(ranked, [], "_r", size, slide, {
        "last_bid_id": F.max("bid_id"), "bids": F.count(F.lit(1)),
        "max_price": F.max("price")})
    return fired.select("last_bid_id", "bids", "max_price")


COUNT_SLIDE_GLOBAL_SQL = """
WITH r AS (SELECT bid_id, price, row_number() OVER (ORDER BY bid_id) AS r FROM bids),
f AS (SELECT r AS fr, bid_id AS last_bid_id FROM r WHERE r % 500 = 0)
SELECT f.last_bid_id, count(*) AS bids, max(r.price) AS max_price
FROM f JOIN r ON r.r BETWEEN greatest(1, f.fr - 999) AND f.fr
GROUP BY f.last_bid_id
"""
