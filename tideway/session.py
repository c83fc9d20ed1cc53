"""Session settings the library relies on.

Every job works in UTC and expects adaptive query execution, which
re-plans shuffles at run time: it coalesces small partitions, splits
skewed join partitions and turns a shuffle join into a broadcast join
only after measuring that one side is small.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job assumes (UTC, AQE)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tideway", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-written tables.

    Read from ``spark.checkpoint.dir``; jobs that cut lineage or keep
    streaming state write below it, so it must be a shared file system
    on a cluster.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


# Default widths of the buckets ordered scans cut each key into. A bucket
# holds the rows of one key in one width of its ordering column, so the
# width bounds the rows one window partition sorts: set
# ``tideway.scan.<name>`` so that the hottest key's rows per bucket fit a
# task comfortably (for time buckets: target rows / peak rows per second).
SCAN_WIDTHS = {
    "arrivalSeconds": 60,          # global scans in arrival order
    "userArrivalSeconds": 3600,    # per-user scans in arrival order
    "eventMillis": 60_000,         # global scans in event-time order
    "userEventMillis": 3_600_000,  # per-user scans in event-time order
    "sequenceRows": 1 << 16,       # scans ordered by a dense sequence number
    "carMinutes": 1440,            # per-vehicle scans in minute order
    "versionMillis": 86_400_000,   # as-of joins to slowly changing versions
}


def scan_width(spark: SparkSession, name: str) -> int:
    """Bucket width ``name`` for ordered scans, from ``tideway.scan.<name>``."""
    value = spark.conf.get(f"tideway.scan.{name}", None)
    return int(value) if value else SCAN_WIDTHS[name]
