"""Ready-made jobs over a folder of the event platform's tables.

Every job is a function ``(spark, data_folder) -> DataFrame``. Modules
group them by table: ``people``, ``bids``, ``cars``, ``events``,
``lateness``, ``joins``, ``messages``, ``files``, ``cdc``, ``catalog``;
``streams`` holds the jobs that run as Structured Streaming queries.
"""
