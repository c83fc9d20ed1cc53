"""Batch sinks: text folders, keyed tables, partitioned lake tables and
message-topic folders.

Jobs that write take their target from the session's shared folder
(``spark.checkpoint.dir``): every run writes into a fresh sub-folder, so a
rerun never overwrites or deletes another run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tideway.session import shared_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row."""
    lines.select(column).write.mode("errorifexists").text(path)


def write_keyed_table(table: DataFrame, path: str) -> DataFrame:
    """Write a keyed result as a Parquet table and return it read back, which
    also cuts the lineage of what follows."""
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_topic(messages: DataFrame, topic: str, path: str | None = None,
                bootstrap_servers: str | None = None) -> None:
    """Publish ``key``/``value`` string messages to ``topic``.

    With ``bootstrap_servers`` the rows go to a Kafka topic through Spark's
    Kafka sink (which needs the Kafka connector on the class path);
    otherwise they are appended to a topic folder with the columns a topic
    dump has (topic, key, value).
    """
    if not topic:
        raise ValueError("a topic name is required")
    out = messages.selectExpr(f"'{topic}' AS topic", "CAST(key AS STRING) AS key",
                              "CAST(value AS STRING) AS value")
    if bootstrap_servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        if not path:
            raise ValueError("either bootstrap_servers or a topic folder path is required")
        out.write.mode("append").parquet(path)


def insert_select(query: DataFrame, table: str, overwrite: bool = False) -> None:
    """Feed a query's rows into an existing catalog table, matching columns by
    position (``INSERT INTO table SELECT ...``)."""
    query.write.insertInto(table, overwrite=overwrite)
