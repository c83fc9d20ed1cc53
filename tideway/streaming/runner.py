"""Running Structured Streaming queries to completion over file sources.

Streaming jobs read a folder of Parquet files as it grows; each run
processes whatever is new (``availableNow``) and stops, and the query's
checkpoint records the files already consumed, so a rerun on the same
checkpoint continues where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tideway.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: one file named
    ``<name>.parquet``, the part files of a folder of that name, or else the
    files of ``folder`` itself (commits appended over time)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = f"{folder.rstrip('/')}/{name}.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and not files.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.option("pathGlobFilter", "*.parquet").parquet(table if files.exists(path) else folder)


def run_until_caught_up(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an ``availableNow`` trigger, wait until it has
    processed all available input and stopped, and surface any failure."""
    query = writer.trigger(availableNow=True).start(path) if path else \
        writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query
