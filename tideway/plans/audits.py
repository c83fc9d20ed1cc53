"""Checks of sources that describe the same things against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.plans.files import people_csv
from tideway.plans.messages import GENDER_TOPIC, current_person_tables
from tideway.sources.tables import read_table

TABLE, CSV, TOPIC = 1, 2, 4


def person_sources_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which of the people table, the CSV lines and the person topics know each
    person, and how many names and genders they give them between them.

    More than one name or gender is a contradiction; texts are compared as stored,
    and missing or empty ones say nothing. Equal statements are merged before the
    shuffle, so repeated records of one person don't gather in a task.
    """
    people = read_table(spark, root, "people").select("id", "name", "gender", F.lit(TABLE).alias("source"))
    lines = people_csv(read_table(spark, root, "people_lines"))[0].select("id", "name", "gender", F.lit(CSV).alias("source"))
    is_gender = F.col("topic") == GENDER_TOPIC
    topics = current_person_tables(spark, root).select(
        "id", F.when(~is_gender, F.col("attr")).alias("name"), F.when(is_gender, F.col("attr")).alias("gender"),
        F.lit(TOPIC).alias("source"))
    records = people.unionByName(lines).unionByName(topics).where(F.col("id").isNotNull())
    said = records.select("id", "source", F.explode(F.array(
        F.struct(F.lit("name").alias("field"), F.nullif("name", F.lit("")).alias("value")),
        F.struct(F.lit("gender").alias("field"), F.nullif("gender", F.lit("")).alias("value")))).alias("said"))
    statements = said.groupBy("id", "said").agg(F.bit_or("source").alias("sources"))
    distinct = lambda field: F.count_if((F.col("said.field") == field) & F.col("said.value").isNotNull())
    known = statements.groupBy("id").agg(F.bit_or("sources").alias("sources"), distinct("name").alias("names"),
                                         distinct("gender").alias("genders"))
    has = lambda source: F.col("sources").bitwiseAND(source) != 0
    return known.select("id", has(TABLE).alias("in_table"), has(CSV).alias("in_csv"), has(TOPIC).alias("in_topic"),
                        "names", "genders")
