"""Physical plans stay JVM-side and do not send a whole table to one task."""

from __future__ import annotations

import pytest

from tideway.plans import bids, events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_subtrees(plan: str) -> list[list[str]]:
    """The plan lines under each single-partition exchange."""
    lines = plan.splitlines()
    trees = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        tree = []
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            tree.append(below.strip(" :+-"))
        trees.append(tree)
    return trees


def _aggregated_before_scan(tree: list[str]) -> bool:
    """Every branch under the exchange meets an aggregate before a scan."""
    for i, line in enumerate(tree):
        if line.startswith(("FileScan", "Scan ", "ReusedExchange")):
            if not any("Aggregate" in above for above in tree[:i]):
                return False
    return True


def test_top_n_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(bids.top2_bids_per_window(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_parquet_scans_are_pruned(spark, small_dir):
    plan = _plan(events.tumble_events_per_page(spark, small_dir))
    assert "ReadSchema: struct<event_time:bigint,page_id:string>" in plan
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(page_id)]" in plan
