"""Cleans and packs a document corpus in stages.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` table of a
folder: toxic documents go, repeated passages are cut, one document of each
near-duplicate group stays, live credentials are redacted, and what is left is
packed into sequences. Each stage's result is written as Parquet in the
session's shared folder and read again by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tideway.llm import near_duplicates, packing, repeated_lines, secrets, toxicity
from tideway.llm.texts import corpus_table
from tideway.session import shared_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, corpus_table(spark, folder, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_lines.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def without_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.redact_live_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("secrets", without_live_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the cleaned corpus."""
    docs, out = corpus_table(spark, folder, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
