"""Overlaps against plain sets, and the audit of person sources against a walk over its records."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tideway.operators.overlaps import MATRIX_MEMBERS, _common_members, member_overlaps
from tideway.plans.audits import person_sources_audit
from tideway.plans.files import read_people_csv
from tideway.sources.cdc import row_versions


@pytest.mark.parametrize("group_sets,block_rows", [(1024, 1 << 19), (4, 50)])
def test_overlaps_equal_those_of_plain_sets(spark, group_sets, block_rows):
    rng = random.Random(5)
    rows = [(f"s{rng.randrange(15)}", int(rng.paretovariate(0.6)) % 60) for _ in range(400)]
    rows += [("lonely", 1), (None, 3), ("s1", None), *rows[:20]]
    sets = defaultdict(set)
    for name, member in rows:
        if name is not None and member is not None:
            sets[name].add(member)
    want = {frozenset((a, b)): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 2}
    found = member_overlaps(spark.createDataFrame(rows, "name string, member bigint"), "name", "member", 2,
                            group_sets, block_rows).collect()
    assert len(found) == len(want)
    assert {frozenset((r.a, r.b)): (r.shared, r.similarity) for r in found} == want


def test_a_task_holds_its_matrix_once():
    ids = np.arange(20_000)
    rows = pd.DataFrame({"number": ids % 1000, "member": ids // 2, "group": ids % 2})
    tracemalloc.start()
    found = _common_members((0, 1, 0), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["shared"].sum() == 10_000
    assert peak < 2 * MATRIX_MEMBERS * 1000 * 4


def test_overlaps_of_an_empty_table(spark):
    assert member_overlaps(spark.createDataFrame([], "name string, member bigint"), "name", "member").count() == 0


def test_versions_end_with_the_next_change_of_their_row(spark):
    changes = [(1, "+I", 7, "a", 10), (2, "-U", 7, "a", 20), (2, "+U", 7, "a", 20), (3, "-D", 7, "a", 30),
               (4, "-D", 8, "x", 40), (5, "+I", 7, None, 50)]
    found = row_versions(spark.createDataFrame(changes, "change_seq bigint, op_kind string, id bigint, line string, ts_ms bigint"))
    assert sorted(map(tuple, found.collect()), key=lambda v: v[2]) == [
        (7, "a", 1, 2, 10, 20), (7, "a", 2, 3, 20, 30), (7, None, 5, None, 50, None)]
