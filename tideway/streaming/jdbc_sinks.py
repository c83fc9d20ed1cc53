"""Database sinks for streams.

``append_batches`` inserts each micro-batch with batched JDBC inserts; a
replayed batch inserts its rows again (at least once).

``exactly_once_batches`` inserts every row once despite task retries and
restarts: executors append the batch, tagged with its id, to a staging
table; then one database transaction on the driver copies the batch's
distinct rows that are not yet in the target (by a unique row id), records
``(query, batch_id)`` as published and clears the staging rows. A replayed
batch finds its id already published and only clears its staging rows.

Both need the database's JDBC driver on the class path and a database every
executor can reach.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_batches(stream: DataFrame, url: str, table: str, checkpoint: str,
                   batch_size: int = 1000, properties: dict | None = None):
    props = {**(properties or {}), "batchsize": str(batch_size)}

    def insert(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=props)

    return stream.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)


def exactly_once_batches(stream: DataFrame, url: str, table: str, row_id: str,
                         columns: Sequence[str], checkpoint: str, query_name: str,
                         properties: dict | None = None):
    staging = f"{table}_staging"
    published = f"{table}_published"
    props = properties or {}
    cols = ", ".join(columns)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.jdbc(url, staging, mode="append", properties=props)
        _run_transaction(batch.sparkSession, url, props, [
            (f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {staging} s "
             f"WHERE s.batch_id = {batch_id} AND NOT EXISTS (SELECT 1 FROM {published} p "
             f"WHERE p.query_name = '{query_name}' AND p.batch_id = {batch_id}) "
             f"AND NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{row_id} = s.{row_id})"),
            (f"INSERT INTO {published} (query_name, batch_id) SELECT '{query_name}', {batch_id} "
             f"FROM (SELECT 1 AS one) x WHERE NOT EXISTS (SELECT 1 FROM {published} p "
             f"WHERE p.query_name = '{query_name}' AND p.batch_id = {batch_id})"),
            f"DELETE FROM {staging} WHERE batch_id = {batch_id}",
        ])

    return stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)


def _run_transaction(spark, url: str, properties: dict, statements: list) -> None:
    """Run SQL statements in one JDBC transaction on the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
