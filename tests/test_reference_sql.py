"""Every job that has reference SQL beside it returns what that SQL returns
over the same tables (DuckDB, tables registered as views).

Runs on the small copy of the tables that holds NULLs, repeated rows and
repeated keys, and on sf0.001.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_matches
from tideway.plans import (bids, cars, events, joins, lateness
                           )


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


NARROW_WIDTHS = {"arrivalSeconds": "7", "userArrivalSeconds": "60", "eventMillis": "5000",
                 "userEventMillis": "60000", "sequenceRows": "97", "carMinutes": "7",
                 "versionMillis": "3600000"}


@pytest.mark.parametrize("job,sql", [
    (events.sessions_per_user, events.SESSIONS_PER_USER_SQL),
    (events.sessions_global, events.SESSIONS_GLOBAL_SQL),
    (joins.daily_city_activity, joins.DAILY_CITY_ACTIVITY_SQL),
    (events.ttl_history_refresh, events.TTL_HISTORY_REFRESH_SQL),
    (lateness.late_window_firings, lateness.LATE_WINDOW_FIRINGS_SQL),
    (joins.temporal_join_fx, joins.TEMPORAL_JOIN_FX_SQL),
    (bids.count_slide_global, bids.COUNT_SLIDE_GLOBAL_SQL),
    (cars.count_windows_per_car, cars.COUNT_WINDOWS_PER_CAR_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_results_do_not_depend_on_bucket_widths(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.001")
    for key, value in NARROW_WIDTHS.items():
        spark.conf.set(f"tideway.scan.{key}", value)
    try:
        assert_matches(job(spark, root), root, sql)
    finally:
        for key in NARROW_WIDTHS:
            spark.conf.unset(f"tideway.scan.{key}")
