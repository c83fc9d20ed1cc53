"""Catalog job: persistent event tables in a named database plus a
temporary view, and the listing a user would read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideway.sinks import run_folder
from tideway.sources.tables import read_table

EVENT_TABLES = ("page_events", "profile_updates")
RECENT_VIEW = "recent_events"


def register_event_tables(spark: SparkSession, root: str, database: str = "events_db") -> None:
    """Create ``database`` if missing (its files below the shared folder),
    save the event tables in it under their own names and register the
    temporary view ``recent_events`` over page_events."""
    location = run_folder(spark, f"catalog/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in EVENT_TABLES:
        read_table(spark, root, name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    spark.table(f"{database}.page_events").createOrReplaceTempView(RECENT_VIEW)


def catalog_event_tables(spark: SparkSession, root: str, database: str = "events_db") -> DataFrame:
    """Register the event tables and list the database's tables and the
    job's temporary view: namespace, table_name, is_temporary."""
    register_event_tables(spark, root, database)
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary and table.name == RECENT_VIEW:
            rows.append(("", table.name, True))
        elif not table.isTemporary:
            rows.append((database, table.name, False))
    return spark.createDataFrame(rows, "namespace string, table_name string, is_temporary boolean")
