"""Declared schemas of the event platform's tables and their readers.

Schemas are fixed before a job starts and never inferred from data, so a
scan reads exactly the declared columns and Catalyst can prune and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "page_events": "event_seq BIGINT, guid BIGINT, event_id STRING, event_time BIGINT, "
                   "page_id STRING, arrival_ts TIMESTAMP, src_partition INT, src_offset BIGINT",
    "event_messages": "msg_partition INT, msg_offset BIGINT, msg_timestamp TIMESTAMP, "
                      "msg_key STRING, msg_value STRING",
    "person_topics": "topic STRING, msg_partition INT, msg_offset BIGINT, msg_timestamp TIMESTAMP, "
                     "msg_key STRING, msg_value STRING",
    "profile_updates": "update_seq BIGINT, guid BIGINT, age INT, city STRING, updated_at TIMESTAMP",
    "cdc_envelopes": "change_seq BIGINT, captured_at TIMESTAMP, envelope STRING",
    "bids": "bid_id BIGINT, bidtime BIGINT, price DOUBLE, item STRING, supplier_id STRING",
    "car_positions": "reading_id BIGINT, car STRING, minute INT, position INT, speed INT",
    "fx_rates": "version_id BIGINT, currency STRING, rate DOUBLE, version_time BIGINT",
    "fx_orders": "order_id BIGINT, currency STRING, price DOUBLE, order_time BIGINT",
    "people": "id BIGINT, name STRING, gender STRING, age INT, score DOUBLE, "
              "phone_numbers STRING, tags STRING",
    "people_lines": "line_no BIGINT, line STRING",
    "person_docs": "line_no BIGINT, doc STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table of the folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def declare_table(df: DataFrame, computed: dict[str, str] | None = None,
                  event_time: str | None = None, watermark_delay: str | None = None,
                  view: str | None = None) -> DataFrame:
    """Declare a table over a scan or a stream: computed columns given as SQL
    expressions, an event-time column with a watermark delay (streams
    only), and optionally a temporary view name for SQL queries.

    Queries over the view see the computed columns, and on a stream the
    watermark travels with the view into windowed aggregations.
    """
    from pyspark.sql import functions as F

    out = df
    for name, sql in (computed or {}).items():
        out = out.withColumn(name, F.expr(sql))
    if event_time and watermark_delay and out.isStreaming:
        out = out.withWatermark(event_time, watermark_delay)
    if view:
        out.createOrReplaceTempView(view)
    return out


def describe_columns(df: DataFrame, computed: set[str] | frozenset = frozenset()) -> list[tuple]:
    """(position, name, type, is_computed) of a declared table's columns."""
    return [(i + 1, f.name, f.dataType.simpleString(), f.name in computed)
            for i, f in enumerate(df.schema.fields)]
