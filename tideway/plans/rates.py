"""Jobs over currency rate versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.functions.udfs import register_weighted_mean
from tideway.operators.scan import FOLLOWING_EXCLUSIVE, bucket_of, ordered_scan
from tideway.session import scan_width
from tideway.sources.tables import read_table

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def fx_daily_weighted_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean rate of each currency, every rate weighted by how long it held.

    A rate holds until the next version of its currency, the last one until the
    end of its day; one that holds past midnight counts on every day it touches.
    Rates are first averaged by the hour they begin to hold in, so the registered
    aggregate meets at most 24 rows for a day, however many versions there are.
    """
    versions = read_table(spark, root, "fx_rates").where(F.col("version_time").isNotNull())
    held = ordered_scan(versions, ["currency"], [F.col("version_time"), F.col("version_id")],
                        bucket_of("version_time", scan_width(spark, "versionMillis")),
                        {"next": ("min", F.col("version_time"))}, frame=FOLLOWING_EXCLUSIVE)
    day_of = lambda t: F.floor(t / DAY_MS).cast("bigint")
    until = F.coalesce("next", (day_of(F.col("version_time")) + 1) * DAY_MS)
    spans = held.withColumn("until", until).where((F.col("until") > F.col("version_time")) & F.col("rate").isNotNull())
    days = spans.select("currency", "rate", "version_time", "until", F.explode(
        F.sequence(day_of(F.col("version_time")), day_of(F.col("until") - 1))).alias("d"))
    begin = F.greatest("version_time", F.col("d") * DAY_MS)
    ms = F.least("until", (F.col("d") + 1) * DAY_MS) - begin
    hours = (days.select("currency", "d", "rate", ms.alias("ms"), F.floor(begin / HOUR_MS).alias("hour"))
             .groupBy("d", "currency", "hour")
             .agg((F.sum(F.col("rate") * F.col("ms")) / F.sum("ms")).alias("rate"), F.sum("ms").alias("ms")))
    whole = hours.select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "currency", "rate", "ms",
                         F.sum("ms").over(Window.partitionBy("d", "currency")).alias("weighted_ms"))
    register_weighted_mean(spark)
    return spark.sql("""SELECT day, currency, weighted_mean(rate, ms) AS avg_rate, weighted_ms
                        FROM {hours} GROUP BY day, currency, weighted_ms""", hours=whole).select(
        "day", "currency", "avg_rate", "weighted_ms")


FX_DAILY_WEIGHTED_RATE_SQL = """
WITH v AS (SELECT currency, rate, version_time AS s,
                  coalesce(lead(version_time) OVER (PARTITION BY currency ORDER BY version_time, version_id),
                           (version_time // 86400000 + 1) * 86400000) AS e FROM fx_rates),
d AS (SELECT *, unnest(range(s // 86400000, (e - 1) // 86400000 + 1)) AS d FROM v WHERE e > s AND rate IS NOT NULL),
m AS (SELECT *, least(e, (d + 1) * 86400000) - greatest(s, d * 86400000) AS ms FROM d)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, currency,
       sum(rate * ms) / sum(ms) AS avg_rate, sum(ms)::BIGINT AS weighted_ms
FROM m GROUP BY ALL
"""
