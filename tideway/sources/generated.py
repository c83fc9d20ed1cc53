"""Generated tables: rows of fixed-length strings and ranged integers,
derived deterministically from the row number and a seed.

Values are hashes of (seed, row id), so a rerun or a retried task yields
the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def _chars(seed: int, rid: Column, length: int) -> Column:
    letters = [F.substring(F.lit(ALPHABET), (F.pmod(F.xxhash64(F.lit(seed), rid, F.lit(i)),
                                                    F.lit(len(ALPHABET))) + 1).cast("int"), 1)
               for i in range(length)]
    return F.concat(*letters)


def _ranged(seed: int, rid: Column, low: int, high: int) -> Column:
    return (F.lit(low) + F.pmod(F.xxhash64(F.lit(seed), rid, F.lit(-1)),
                                F.lit(high - low + 1))).cast("int")


def generated_rows(spark: SparkSession, rows: int, seed: int = 0, string_length: int = 5,
                   int_range: tuple[int, int] = (0, 100)) -> DataFrame:
    """``rows`` rows (id, word, value): a ``string_length``-letter word and an
    integer in ``int_range``, both fixed by ``seed`` and the row id."""
    rid = F.col("id")
    return spark.range(rows).select(rid, _chars(seed, rid, string_length).alias("word"),
                                    _ranged(seed, rid, *int_range).alias("value"))
