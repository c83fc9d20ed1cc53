"""Data-driven segments against a plain fold over each key's rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideway.operators import delta
from tideway.operators.scan import bucket_of


def folded(rows, threshold):
    """Segments from one walk over the rows of each key."""
    out = []
    for key in {k for k, *_ in rows}:
        anchor, begun, number, top = None, None, 0, []
        for _, at, value, measure in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            begun = at if begun is None else begun
            top += [measure] if measure is not None else []
            if value is None:
                continue
            if anchor is None:
                anchor = value
            elif value - anchor > threshold:
                number += 1
                out.append((key, number, begun, at, max(top, default=None)))
                anchor, begun, top = value, None, []
    return set(out)


def walk(rng, key, size, step):
    at = rng.randrange(-50, 50)
    for i in range(size):
        at += rng.randrange(-step // 2, step)
        yield key, i + 1, None if rng.random() < 0.05 else at, rng.choice([None, rng.randrange(200)])


@pytest.mark.parametrize("fan_out", [2, 5, 256])
@pytest.mark.parametrize("threshold", [0, 7, 300])
def test_segments_equal_a_fold(spark, monkeypatch, fan_out, threshold):
    monkeypatch.setattr(delta, "FAN_OUT", fan_out)
    rng = random.Random(threshold + fan_out)
    rows = [*walk(rng, "hot", 900, 40), *walk(rng, "a", 60, 9), *walk(rng, None, 80, 400), ("one", 1, 5, 5), ("none", 1, None, 5),
            *(("down", i, -i, i) for i in range(1, 30))]
    table = spark.createDataFrame(rows, "car string, minute int, position int, speed int")
    found = delta.delta_segments(table, "car", "minute", "position", "speed", threshold, bucket_of("minute", 64))
    assert found.columns == ["car", "segment_no", "first_minute", "last_minute", "top_speed"]
    assert {tuple(r) for r in found.collect()} == folded(rows, threshold)
    assert len(folded(rows, threshold)) > 20


def test_pointers_reach_the_end_of_long_chains():
    value = np.arange(10_000.0)
    assert (delta.last_anchors(value, value, 0) == 9999).all()
    assert (np.flatnonzero(delta.chain_from(3, value, value, 6)) == np.arange(3, 10_000, 7)).all()


def test_no_rows_give_no_segments(spark):
    table = spark.createDataFrame([], "car string, minute int, position int, speed int")
    assert delta.delta_segments(table, "car", "minute", "position", "speed", 5, F.col("minute")).count() == 0
    with pytest.raises(ValueError):
        delta.delta_segments(table, "car", "minute", "position", "speed", -1, F.col("minute"))
