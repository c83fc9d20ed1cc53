"""Jobs over the event log that describe its audience: which users come back,
and which pages share visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.operators.overlaps import member_overlaps
from tideway.operators.ranking import top_n
from tideway.sources.tables import read_table

DAY_MS = 86_400_000


def user_retention_daily(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who first came on a day were active so many days later.

    A user's rows shrink to the set of their days before the shuffle, so the
    busiest user costs no more than the calendar is long. Days are UTC dates.
    """
    day = F.floor(F.col("event_time") / DAY_MS).cast("int")
    users = (read_table(spark, root, "page_events").where(F.col("event_time").isNotNull())
             .groupBy("guid").agg(F.collect_set(day).alias("days")))
    active = (users.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
              .groupBy("first", (F.col("day") - F.col("first")).alias("days_after"))
              .agg(F.count("*").alias("active")))
    cohorts = active.where("days_after = 0").select("first", F.col("active").alias("cohort"))
    return active.join(cohorts, "first").select(
        F.date_from_unix_date("first").alias("first_day"), "days_after", "cohort", "active")


USER_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT guid, CAST(epoch_ms(event_time) AS DATE) AS day FROM page_events WHERE event_time IS NOT NULL),
f AS (SELECT guid, day, min(day) OVER (PARTITION BY guid) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after,
       first(c.cohort) AS cohort, count(*) AS active
FROM f JOIN (SELECT first_day, count(DISTINCT guid) AS cohort FROM f GROUP BY ALL) c USING (first_day)
GROUP BY first_day, days_after
"""


def related_pages(spark: SparkSession, root: str, n: int = 5, min_shared: int = 2) -> DataFrame:
    """For each page the ``n`` pages whose visitors overlap most with its own, by the
    share of common visitors among all visitors of the two. Pages with fewer than
    ``min_shared`` common visitors are not related."""
    visits = read_table(spark, root, "page_events").where(F.col("page_id").isNotNull())
    pairs = member_overlaps(visits, "page_id", "guid", min_shared)
    both = [pairs.select(F.col(a).alias("page_id"), F.col(b).alias("related_page"), "shared", "similarity")
            for a, b in (("a", "b"), ("b", "a"))]
    best = top_n(both[0].unionByName(both[1]), ["page_id"],
                 [F.col("similarity").desc(), F.col("shared").desc(), F.col("related_page")], n)
    return best.select("page_id", F.col("rn").cast("int").alias("rn"), "related_page", "shared", "similarity")


RELATED_PAGES_SQL = """
WITH v AS (SELECT DISTINCT page_id, guid FROM page_events WHERE page_id IS NOT NULL),
n AS (SELECT page_id, count(*) AS n FROM v GROUP BY page_id),
p AS (SELECT a.page_id, b.page_id AS related_page, count(*) AS shared
      FROM v a JOIN v b ON a.guid = b.guid AND a.page_id <> b.page_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity
      FROM p JOIN n x ON x.page_id = p.page_id JOIN n y ON y.page_id = p.related_page)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, shared DESC, related_page) AS INTEGER) AS rn,
       related_page, shared, similarity FROM s QUALIFY rn <= 5
"""
