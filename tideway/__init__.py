"""tideway: event analytics on Spark.

Composable ``DataFrame -> DataFrame`` building blocks for event data --
time, session and count windows; window, lookup and as-of joins; top-N;
running aggregates; changelogs, upserts and change capture; late-data
handling; keyed state with expiry and timers; nested JSON ingestion and
idempotent sinks -- plus ready-made jobs (``tideway.plans``) that compose
them over a folder of Parquet tables.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
