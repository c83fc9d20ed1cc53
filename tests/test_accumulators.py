"""User-defined accumulators against plain Python over whole groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tideway.functions import accumulators
from tideway.functions.accumulators import MEAN, Accumulator, partial_states, register_accumulator

SPREAD = Accumulator(
    "low double, high double", lambda x, w: ((x * w).min(), (x * w).max()),
    lambda a, b: (min(a[0], b[0]), max(a[1], b[1])), {"spread_of": ("double", lambda s: s[1] - s[0])})


def table(spark, rows):
    return spark.createDataFrame(rows, "k string, day date, x double, w int, state string").repartition(7)


@pytest.fixture(scope="module")
def rows():
    import datetime

    rng = random.Random(1)
    days = [datetime.date(2026, 3, 1), datetime.date(1969, 12, 31), None]
    # a third of the rows are of one group
    return [(rng.choice(["hot", "hot", *"abcd", "", None]), rng.choice(days), rng.choice([None, rng.randrange(99) / 2]), 1, "x")
            for _ in range(3000)]


@pytest.mark.parametrize("most", [3, 1 << 17])
def test_mean_equals_whole_groups(spark, rows, monkeypatch, most):
    monkeypatch.setattr(accumulators, "MOST_GROUPS", most)
    register_accumulator(spark, MEAN)
    states = partial_states(table(spark, rows), ["k", "day"], ["x"], MEAN)
    found = {(r.k, r.day): (r.m, r.n) for r in spark.sql(
        "SELECT k, day, mean_of(state) AS m, known_of(state) AS n FROM {s} GROUP BY k, day", s=states).collect()}
    expected = {}
    for k, day, x, *_ in rows:
        expected.setdefault((k, day), []).extend([x] if x is not None else [])
    assert found == {key: (sum(v) / len(v) if v else None, len(v)) for key, v in expected.items()}


def test_a_group_leaves_each_task_as_one_state(spark, rows):
    states = partial_states(table(spark, rows), ["k"], ["x"], MEAN)
    per_task = states.groupBy("k", F.spark_partition_id()).count().collect()
    assert len(per_task) == 7 * 7 and {r["count"] for r in per_task} == {1}


def test_accumulators_take_several_columns(spark):
    register_accumulator(spark, SPREAD)
    rows = [("a", None, float(x), w, "") for x, w in [(1, 2), (5, 1), (-3, 3)]] + [("b", None, 4.0, 1, "")]
    states = partial_states(table(spark, rows), ["k"], ["x", "w"], SPREAD)
    assert dict(map(tuple, spark.sql("SELECT k, spread_of(state) FROM {s} GROUP BY k", s=states).collect())) == {"a": 14.0, "b": 0.0}


def test_no_rows_give_no_groups(spark):
    register_accumulator(spark, MEAN)
    states = partial_states(table(spark, []), ["k"], ["x"], MEAN)
    assert spark.sql("SELECT k, mean_of(state) FROM {s} GROUP BY k", s=states).count() == 0
