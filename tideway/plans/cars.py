"""Jobs over ``car_positions`` (one reading per car and minute): running
speed aggregates, count windows, data-driven segments and blocks.

A car's readings are ordered by ``minute``, which is unique per car.
Running scans bucket a car's minutes by day, so one window partition
holds at most a day of one car's readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.operators.count_windows import keyed_ranks, sliding_count_windows, tumbling_count_windows
from tideway.operators.delta import delta_segments
from tideway.operators.scan import bucket_of, ordered_scan
from tideway.session import scan_width
from tideway.sources.tables import read_table


def _cars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_positions")


def _minute_bucket(spark: SparkSession):
    return bucket_of("minute", scan_width(spark, "carMinutes"))


def running_max_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the car's highest speed so far (NULL until one is seen)."""
    cars = _cars(spark, root).select("car", "minute", "speed")
    return ordered_scan(cars, ["car"], [F.col("minute")], _minute_bucket(spark),
                        {"max_speed": ("max", F.col("speed"))}).select("car", "minute", "max_speed")


RUNNING_MAX_SPEED_SQL = """
SELECT car, minute, max(speed) OVER (PARTITION BY car ORDER BY minute
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_speed FROM car_positions
"""


def running_speed_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per reading with a speed, the car's fold of speeds by addition so far."""
    cars = _cars(spark, root).where(F.col("speed").isNotNull()).select("car", "minute", "speed")
    return ordered_scan(cars, ["car"], [F.col("minute")], _minute_bucket(spark),
                        {"speed_sum": ("sum", F.col("speed").cast("bigint"))}) \
        .select("car", "minute", F.col("speed_sum").cast("bigint"))


RUNNING_SPEED_SUM_SQL = """
SELECT car, minute, CAST(sum(speed) OVER (PARTITION BY car ORDER BY minute
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS speed_sum
FROM car_positions WHERE speed IS NOT NULL
"""


def running_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """Per reading with a speed, the running integer mean from a (sum, count)
    accumulator, truncated toward zero."""
    cars = _cars(spark, root).where(F.col("speed").isNotNull()).select("car", "minute", "speed")
    scanned = ordered_scan(cars, ["car"], [F.col("minute")], _minute_bucket(spark),
                           {"_sum": ("sum", F.col("speed").cast("bigint")),
                            "_n": ("count", F.lit(1))})
    return scanned.select("car", "minute",
                          F.expr("_sum div _n").cast("bigint").alias("avg_speed"))


RUNNING_AVG_SPEED_SQL = """
SELECT car, minute, CAST(trunc(s / n) AS BIGINT) AS avg_speed FROM (
  SELECT car, minute,
    sum(speed) OVER w AS s, count(*) OVER w AS n
  FROM car_positions WHERE speed IS NOT NULL
  WINDOW w AS (PARTITION BY car ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def count_windows_per_car(spark: SparkSession, root: str, size: int = 5) -> DataFrame:
    """Every ``size`` readings of a car: top speed and distance covered."""
    ranked = keyed_ranks(_cars(spark, root).select("car", "minute", "position", "speed"),
                         ["car"], F.col("minute"), _minute_bucket(spark))
    groups = tumbling_count_windows(ranked, ["car"], "_r", size, {
        "first_minute": F.min("minute"), "last_minute": F.max("minute"),
        "max_speed": F.max("speed"),
        "distance": (F.max_by("position", "minute") - F.min_by("position", "minute"))
        .cast("bigint")})
    return groups.select("car", "window_no", "first_minute", "last_minute", "max_speed",
                         "distance")


COUNT_WINDOWS_PER_CAR_SQL = """
SELECT car, w + 1 AS window_no, min(minute) AS first_minute, max(minute) AS last_minute,
       max(speed) AS max_speed,
       CAST(arg_max(position, minute) - arg_min(position, minute) AS BIGINT) AS distance
FROM (SELECT *, (row_number() OVER (PARTITION BY car ORDER BY minute) - 1) // 5 AS w
      FROM car_positions)
GROUP BY car, w HAVING count(*) = 5
"""


def count_slide_per_car(spark: SparkSession, root: str, size: int = 5,
                        slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading of a car, the mean speed over its last ``size``."""
    ranked = keyed_ranks(_cars(spark, root).select("car", "minute", "speed"),
                         ["car"], F.col("minute"), _minute_bucket(spark))
    fired = sliding_count_windows(ranked, ["car"], "_r", size, slide, {
        "minute": F.max("minute"), "readings": F.count(F.lit(1)),
        "avg_speed": F.avg("speed")})
    return fired.select("car", "minute", "readings", "avg_speed")


COUNT_SLIDE_PER_CAR_SQL = """
WITH r AS (SELECT car, minute, speed, row_number() OVER (PARTITION BY car ORDER BY minute) AS r
           FROM car_positions)
SELECT f.car, f.minute, count(*) AS readings, avg(x.speed) AS avg_speed
FROM r f JOIN r x ON x.car = f.car AND x.r BETWEEN f.r - 4 AND f.r
WHERE f.r % 2 = 0
GROUP BY f.car, f.minute
"""


def delta_segments_top_speed(spark: SparkSession, root: str,
                             threshold: int = 10_000) -> DataFrame:
    """Cut each car's trip where it has moved more than ``threshold`` past the
    segment's anchor; report each closed segment's top speed."""
    cars = _cars(spark, root).select("car", "minute", "position", "speed")
    return delta_segments(cars, "car", "minute", "position", "speed", threshold, _minute_bucket(spark))


def max_speed_per_segment(spark: SparkSession, root: str, block: int = 10) -> DataFrame:
    """Built-in maximum of speed per car and block of ``block`` minutes."""
    cars = _cars(spark, root)
    return cars.groupBy("car", F.floor((F.col("minute") - 1) / block).cast("int").alias("block")) \
        .agg(F.max("speed").alias("max_speed"), F.count(F.lit(1)).alias("readings"))


MAX_SPEED_PER_SEGMENT_SQL = """
SELECT car, CAST(floor((minute - 1) / 10) AS INTEGER) AS block, max(speed) AS max_speed,
       count(*) AS readings
FROM car_positions GROUP BY 1, 2
"""


def speed_list_per_shard(spark: SparkSession, root: str, shard_minutes: int = 60) -> DataFrame:
    """Per reading with a speed, all speeds its shard has seen so far, joined by commas.

    The shard key is (car, hour of minutes), so the list a row carries is
    bounded by the shard's ``shard_minutes`` readings.
    """
    cars = _cars(spark, root).where(F.col("speed").isNotNull()) \
        .withColumn("_shard", F.floor((F.col("minute") - 1) / shard_minutes))
    w = Window.partitionBy("car", "_shard").orderBy("minute") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cars.select("car", "minute", F.array_join(
        F.collect_list(F.col("speed").cast("string")).over(w), ",").alias("speeds"))


SPEED_LIST_PER_SHARD_SQL = """
SELECT car, minute, string_agg(CAST(speed AS VARCHAR), ',') OVER (
  PARTITION BY car, floor((minute - 1) / 60) ORDER BY minute
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS speeds
FROM car_positions WHERE speed IS NOT NULL
"""
