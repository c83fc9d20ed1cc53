"""Jobs over the ``people`` person records: group counts and maxima, tag
word counts, top scores, user-defined functions and a count changelog.

Gender groups use the exact stored text ("Male", "female " and NULL are
groups of their own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.accumulators import MEAN, partial_states, register_accumulator
from tideway.functions.strings import non_empty_split, split_keep_inner
from tideway.functions.udfs import call, register_first_char
from tideway.operators.changelog import count_changelog
from tideway.operators.ranking import top_n
from tideway.operators.scan import bucket_of, ordered_scan
from tideway.session import scan_width
from tideway.sources.tables import read_table


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people")


def count_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Number of people per gender."""
    return _people(spark, root).groupBy("gender").agg(F.count(F.lit(1)).alias("cnt"))


COUNT_BY_GENDER_SQL = "SELECT gender, count(*) AS cnt FROM people GROUP BY gender"


def max_score_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Highest non-NULL score per gender."""
    return _people(spark, root).groupBy("gender").agg(F.max("score").alias("max_score"))


MAX_SCORE_BY_GENDER_SQL = "SELECT gender, max(score) AS max_score FROM people GROUP BY gender"


def tag_words(people: DataFrame) -> DataFrame:
    """One row per non-empty comma-separated tag word: id, pos (1-based), word."""
    return people.select("id", F.posexplode(non_empty_split("tags", ",")).alias("pos", "word")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def tag_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each tag word over all people (exact text)."""
    return (tag_words(_people(spark, root)).groupBy("word")
            .agg(F.count(F.lit(1)).alias("cnt")))


TAG_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(tags, ',')) AS word FROM people WHERE tags IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""


def tag_word_running_count(spark: SparkSession, root: str) -> DataFrame:
    """For each tag word occurrence in (id, pos) order, the word's count so far."""
    words = tag_words(_people(spark, root))
    return ordered_scan(words, ["word"], [F.col("id"), F.col("pos")], bucket_of("id", scan_width(spark, "sequenceRows")),
                        {"cnt": ("count", F.lit(1))}) \
        .select("id", "pos", "word", F.col("cnt").cast("bigint").alias("cnt"))


TAG_WORD_RUNNING_COUNT_SQL = """
WITH pieces AS (
  SELECT id, unnest(string_split(tags, ',')) AS word,
         unnest(range(1, len(string_split(tags, ',')) + 1)) AS raw_pos
  FROM people WHERE tags IS NOT NULL),
words AS (
  SELECT id, word, row_number() OVER (PARTITION BY id ORDER BY raw_pos) AS pos
  FROM pieces WHERE word <> '')
SELECT id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM words
"""


def top_scores_per_gender(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` best-scoring people of each gender; ties by id."""
    scored = _people(spark, root).where(F.col("score").isNotNull())
    return top_n(scored, ["gender"], [F.col("score").desc(), F.col("id").asc()], n) \
        .select("gender", F.col("rn").cast("int"), "id", "name", "score")


TOP_SCORES_PER_GENDER_SQL = """
SELECT gender, CAST(rn AS INTEGER) AS rn, id, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY score DESC, id) AS rn
  FROM people WHERE score IS NOT NULL) WHERE rn <= 3
"""


def top2_scores_table_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Per gender, the largest and second-largest score values with rank 1 and 2.

    A table aggregate that emits several rows per group; every non-NULL
    score counts, including zero and negative ones, and a tie at the top
    gives the same score for both ranks.
    """
    scored = _people(spark, root).where(F.col("score").isNotNull())
    return top_n(scored, ["gender"], [F.col("score").desc(), F.col("id").asc()], 2,
                 rank_col="rank").select("gender", "score", F.col("rank").cast("int"))


TOP2_SCORES_TABLE_AGGREGATE_SQL = """
SELECT gender, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT gender, score, row_number() OVER (PARTITION BY gender ORDER BY score DESC, id) AS rk
  FROM people WHERE score IS NOT NULL) WHERE rk <= 2
"""


def first_letter_of_name(spark: SparkSession, root: str) -> DataFrame:
    """First Unicode character of each name through the registered scalar
    function ``first_char`` (empty stays empty, NULL stays NULL)."""
    fn = register_first_char(spark)
    return _people(spark, root).select("id", "name", call(fn, "name").alias("first_char"))


FIRST_LETTER_OF_NAME_SQL = "SELECT id, name, substring(name, 1, 1) AS first_char FROM people"


def mean_score_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the non-NULL scores per gender through a registered accumulator.
    Scores are added up where they are read, so only one state per gender and task is shuffled."""
    register_accumulator(spark, MEAN)
    states = partial_states(_people(spark, root), ["gender"], ["score"], MEAN)
    return spark.sql("""SELECT gender, mean_of(state) AS avg_score, known_of(state) AS scored
                        FROM {states} GROUP BY gender""", states=states)


MEAN_SCORE_BY_GENDER_SQL = """
SELECT gender, avg(score) AS avg_score, count(score) AS scored FROM people GROUP BY gender
"""


def _phone_pieces(people: DataFrame) -> DataFrame:
    return people.select("id", split_keep_inner(F.col("phone_numbers"), ",").alias("_pieces"))


def split_phone_numbers(spark: SparkSession, root: str) -> DataFrame:
    """One row per phone number piece with its length; people with none disappear."""
    pieces = _phone_pieces(_people(spark, root))
    return pieces.select("id", F.posexplode("_pieces").alias("pos", "phone")).select(
        "id", (F.col("pos") + 1).cast("int").alias("pos"), "phone",
        F.char_length("phone").cast("int").alias("len"))


def split_phone_numbers_left(spark: SparkSession, root: str) -> DataFrame:
    """The same split, keeping people with no pieces as one row of NULLs."""
    pieces = _phone_pieces(_people(spark, root))
    return pieces.select("id", F.posexplode_outer("_pieces").alias("pos", "phone")).select(
        "id", (F.col("pos") + 1).cast("int").alias("pos"), "phone",
        F.char_length("phone").cast("int").alias("len"))


def people_computed_columns(spark: SparkSession, root: str) -> DataFrame:
    """People's columns in a new order with the computed column age_exp = age + 10."""
    return _people(spark, root).select("id", "name", "age",
                                       (F.col("age") + F.lit(10)).cast("int").alias("age_exp"),
                                       "gender")


PEOPLE_COMPUTED_COLUMNS_SQL = """
SELECT id, name, age, CAST(age + 10 AS INTEGER) AS age_exp, gender FROM people
"""


def gender_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Per-gender counts as a changelog, reading people in id order."""
    people = _people(spark, root).select("id", "gender")
    return count_changelog(people, ["gender"], [F.col("id")], bucket_of("id", scan_width(spark, "sequenceRows")), "id") \
        .select("id", "ord", "op", "gender", "cnt")


GENDER_COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT id, gender,
  count(*) OVER (PARTITION BY gender ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM people)
SELECT id, 1 AS ord, '+I' AS op, gender, k AS cnt FROM c WHERE k = 1
UNION ALL SELECT id, 1, '-U', gender, k - 1 FROM c WHERE k > 1
UNION ALL SELECT id, 2, '+U', gender, k FROM c WHERE k > 1
"""
