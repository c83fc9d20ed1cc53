"""Operators on small tables built here, checked against brute-force
Python or hand-worked expectations."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideway.operators.count_windows import keyed_ranks, sliding_count_windows, tumbling_count_windows
from tideway.operators.delta import delta_segments
from tideway.operators.joins import asof_join, not_in_window_anti
from tideway.operators.keyed_state import (history_expire_after_write, history_refresh_on_access,
                                           inactivity_timeouts, repeats)
from tideway.operators.lateness import lateness_status, window_firings, with_slowest_watermark, with_watermark
from tideway.operators.scan import (FOLLOWING_EXCLUSIVE, PRECEDING_EXCLUSIVE, bucket_of,
                                    ordered_scan)
from tideway.operators.sessions import session_totals
from tideway.operators.windows import cumulate_counts, hop_counts, window_start

# made-up event log of a single user for the tests: (guid, eventId, timeStamp ms, pageId)
F1_ROWS = [(1, "e01", 10000, "p01"), (1, "e02", 11000, "p02"), (1, "e02", 12000, "p03"),
           (1, "e03", 20000, "p02"), (1, "e01", 21000, "p03"), (1, "e04", 22000, "p04"),
           (1, "e06", 28000, "p05"), (1, "e07", 30000, "p02")]


def _f1(spark):
    return spark.createDataFrame(F1_ROWS, "guid bigint, event_id string, ts bigint, page_id string")


def test_hop_counts_per_user(spark):
    got = {(r.window_start, r.events) for r in
           hop_counts(_f1(spark), ["guid"], "ts", 30000, 10000).collect()}
    assert got == {(-10000, 3), (0, 7), (10000, 8), (20000, 5), (30000, 1)}


def test_tumbling_sum_per_event(spark):
    df = _f1(spark).groupBy("event_id", window_start("ts", 10000).alias("ws")).agg(
        F.sum("guid").alias("s"))
    got = {(r.event_id, r.ws, r.s) for r in df.collect()}
    assert got == {("e01", 10000, 1), ("e02", 10000, 2), ("e01", 20000, 1), ("e03", 20000, 1),
                   ("e04", 20000, 1), ("e06", 20000, 1), ("e07", 30000, 1)}


def test_cumulate_counts(spark):
    # step 2 s, period 4 s: a window per step end that has rows
    got = {(r.window_start, r.window_end, r.events) for r in
           cumulate_counts(_f1(spark), [], "ts", 4000, 2000).collect()}
    assert got == {(8000, 12000, 2), (12000, 14000, 1), (12000, 16000, 1), (20000, 22000, 2),
                   (20000, 24000, 3), (28000, 30000, 1), (28000, 32000, 2)}


def test_window_start_negative_and_boundaries(spark):
    df = spark.createDataFrame([(-1,), (0,), (59999,), (60000,)], "t bigint")
    got = [r.s for r in df.select(window_start("t", 60000).alias("s")).orderBy("t").collect()]
    assert got == [-60000, 0, 0, 60000]


def frames_open_to_the_end(df) -> bool:
    """Whether a window of ``df`` is added up anew for every row, in time that grows with its square."""
    return "unboundedfollowing" in df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_later_rows_are_added_up_once(spark):
    rows = spark.range(10).select(F.col("id").alias("seq"), (F.col("id") % 2).alias("source"), (F.col("id") * 10).alias("t"))
    later = ordered_scan(rows, ["source"], [F.col("seq")], bucket_of("seq", 4), {"next": ("min", F.col("seq"))},
                         frame=FOLLOWING_EXCLUSIVE)
    assert not frames_open_to_the_end(later)
    assert {(r.seq, r.next) for r in later.collect()} == {(i, i + 2 if i < 8 else None) for i in range(10)}
    assert not frames_open_to_the_end(with_slowest_watermark(
        rows, "t", "source", [F.col("seq")], bucket_of("seq", 4), bucket_of("t", 40), 0))


def test_silences_of_a_busy_user_are_found_in_one_pass(spark):
    rows = spark.range(6).select(F.lit(7).alias("guid"), (F.col("id") * F.col("id") * 10).alias("t"))
    quiet = inactivity_timeouts(rows, "guid", F.col("t"), [F.col("t")], bucket_of("t", 1000), 50)
    assert not frames_open_to_the_end(quiet)
    assert {r.t for r in quiet.collect()} == {90, 160, 250}


def test_silences_in_a_stream_are_found_in_one_pass(spark, scratch_dir, monkeypatch):
    from tideway.sources.tables import SCHEMAS
    from tideway.streaming import stateful
    from tideway.streaming.runner import table_stream

    # made-up events: minutes of arrival of one user
    events = spark.createDataFrame([(i, 7, m * 60) for i, m in enumerate((0, 10, 50, 60))], "event_seq bigint, guid bigint, s bigint")
    events = events.withColumn("arrival_ts", F.timestamp_seconds("s"))
    nothing = spark.createDataFrame([], SCHEMAS["page_events"])
    nothing.unionByName(events.drop("s"), allowMissingColumns=True).write.parquet(f"{scratch_dir}/in")
    repeated = []

    def scan(*args, **more):
        found = ordered_scan(*args, **more)
        repeated.append(frames_open_to_the_end(found))
        return found

    monkeypatch.setattr(stateful, "ordered_scan", scan)
    stateful.inactivity_alerts_stream(table_stream(spark, f"{scratch_dir}/in", "page_events"), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert repeated and not any(repeated)
    assert [r.last_seen.minute for r in stateful.read_output(spark, f"{scratch_dir}/out", stateful.ALERT_SCHEMA).collect()] == [10]


def test_next_pages_are_found_in_one_pass(spark, scratch_dir):
    from tideway.plans.traffic import session_page_transitions
    from tideway.sources.tables import SCHEMAS

    # made-up events of one user, a second apart
    events = spark.createDataFrame([(i, 7, i * 1000, page, i) for i, page in enumerate("abab")],
                                   "event_seq bigint, guid bigint, event_time bigint, page_id string, src_offset bigint")
    events = events.withColumns({"arrival_ts": F.timestamp_millis("event_time"), "src_partition": F.lit(0)})
    spark.createDataFrame([], SCHEMAS["page_events"]).unionByName(events, allowMissingColumns=True).write.parquet(
        f"{scratch_dir}/page_events.parquet")
    moves = session_page_transitions(spark, scratch_dir)
    assert not frames_open_to_the_end(moves)
    assert {tuple(r) for r in moves.collect()} == {("a", "b", 2, 1), ("b", "a", 1, 1)}


def test_window_firings_follow_from_two_counts(spark):
    rows = [(1, "on_time")] * 3 + [(1, "late_accepted")] * 2 + [(2, "late_accepted")] * 2 + [(3, "too_late"), (4, "on_time")]
    fired = window_firings(spark.createDataFrame(rows, "w int, status string"), ["w"])
    plan = fired._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    assert sorted(map(tuple, fired.collect())) == [(1, 1, 3), (1, 2, 4), (1, 3, 5), (2, 1, 1), (2, 2, 2), (4, 1, 1)]


def _brute_scan(rows, kind, frame):
    """rows: (key, seq, value); returns {(key, seq): aggregate}."""
    out = {}
    by_key = {}
    for key, seq, value in rows:
        by_key.setdefault(key, []).append((seq, value))
    for key, items in by_key.items():
        items.sort()
        for i, (seq, _) in enumerate(items):
            if frame == "inclusive":
                window = items[:i + 1]
            elif frame == "exclusive":
                window = items[:i]
            else:
                window = items[i + 1:]
            vals = [v for _, v in window if v is not None]
            if kind == "count":
                out[(key, seq)] = len(vals)
            elif not vals:
                out[(key, seq)] = None
            else:
                out[(key, seq)] = {"sum": sum, "max": max, "min": min}[kind](vals)
    return out


@pytest.mark.parametrize("kind", ["sum", "count", "max", "min"])
@pytest.mark.parametrize("frame", ["inclusive", "exclusive", "following"])
def test_ordered_scan_matches_brute_force(spark, kind, frame):
    rnd = random.Random(7)
    # a hot key spanning many buckets, a NULL key, NULL values and small keys
    rows = [("hot", s, rnd.choice([None, rnd.randint(-5, 9)])) for s in range(0, 400, 2)]
    rows += [(None, s, rnd.randint(0, 9)) for s in range(5, 60, 7)]
    rows += [(f"k{i}", s, rnd.randint(0, 9)) for i in range(5) for s in range(i, 30, 5)]
    df = spark.createDataFrame(rows, "key string, seq bigint, v int")
    got = ordered_scan(df, ["key"], [F.col("seq")], bucket_of("seq", 16),
                       {"out": (kind, F.col("v"))}, frame=frame)
    result = {(r.key, r.seq): r.out for r in got.collect()}
    assert result == _brute_scan(rows, kind, frame)


def test_ordered_scan_without_key_is_global(spark):
    rows = [(i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, v int")
    got = ordered_scan(df, [], [F.col("seq")], bucket_of("seq", 32), {"m": ("max", F.col("v"))},
                       frame=PRECEDING_EXCLUSIVE)
    result = {r.seq: r.m for r in got.collect()}
    expect = {}
    best = None
    for seq, v in rows:
        expect[seq] = best
        best = v if best is None else max(best, v)
    assert result == expect


def test_count_windows(spark):
    rows = [("a", m, m * 10) for m in range(1, 13)] + [("b", m, m) for m in range(1, 4)]
    ranked = keyed_ranks(spark.createDataFrame(rows, "car string, minute int, v int"), ["car"],
                         F.col("minute"), bucket_of("minute", 4))
    tumbling = tumbling_count_windows(ranked, ["car"], "_r", 5, {"s": F.sum("v")})
    assert {(r.car, r.window_no, r.s) for r in tumbling.collect()} == {
        ("a", 1, 150), ("a", 2, 400)}
    sliding = sliding_count_windows(ranked, ["car"], "_r", 5, 2, {"n": F.count(F.lit(1)),
                                                                "last": F.max("minute")})
    got = {(r.car, r.last, r.n) for r in sliding.collect()}
    assert got == {("a", 2, 2), ("a", 4, 4), ("a", 6, 5), ("a", 8, 5), ("a", 10, 5),
                   ("a", 12, 5), ("b", 2, 2)}


def test_delta_segments(spark):
    # one car: (minute, position, speed)
    rows = [(1, 999, 111), (2, 3000, 191), (3, 8000, 131), (4, 11000, 144), (5, 13000, 105),
            (6, 16000, 95), (7, 21001, 124), (8, 23000, 134), (9, 33000, 111)]
    df = spark.createDataFrame([("car1", *r) for r in rows],
                               "car string, minute int, position int, speed int")
    got = [(r.segment_no, r.first_minute, r.last_minute, r.top_speed) for r in
           delta_segments(df, "car", "minute", "position", "speed", 10000, F.col("minute")).orderBy("segment_no")
           .collect()]
    assert got == [(1, 1, 4, 191), (2, 5, 7, 124), (3, 8, 9, 134)]


@pytest.mark.parametrize("width", [1, 8, 1000])
def test_sessions_split_only_when_gap_exceeded(spark, width):
    rows = [("u", 0, "a"), ("u", 10, "a"), ("u", 25, "b"), ("u", 25, None), ("u", 36, "c"), ("v", 5, None),
            ("u", 46, "d"), ("u", 56, "c"), (None, 7, "a"), (None, 17, "b")]
    df = spark.createDataFrame(rows, "k string, t bigint, p string")
    got = session_totals(df, ["k"], F.col("t"), bucket_of("t", width), 10,
                         {"n": ("count", F.lit(1)), "top": ("max", F.col("p"))}, ("pages", F.col("p")))
    assert {tuple(r) for r in got.collect()} == {
        ("u", 0, 10, 2, "a", 1), ("u", 25, 25, 2, "b", 1), ("u", 36, 56, 3, "d", 2), ("v", 5, 5, 1, None, 0),
        (None, 7, 17, 2, "b", 2)}
    assert session_totals(df.limit(0), [], F.col("t"), bucket_of("t", width), 10,
                          {"n": ("count", F.lit(1))}).count() == 0


def test_session_rows_are_added_up_before_they_are_sorted(spark, monkeypatch):
    from tideway.operators import sessions

    plans = []
    monkeypatch.setattr(sessions, "cut_lineage", lambda df: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or df)
    df = spark.range(1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("t"), F.col("id").cast("string").alias("p"))
    got = session_totals(df, ["k"], F.col("t"), bucket_of("t", 100), 10,
                         {"n": ("count", F.lit(1)), "first": ("min", F.struct("t", "p"))})
    assert {(r.k, r.session_start, r.session_last, r.n, r.first.p) for r in got.collect()} == {
        (0, 0, 998, 500, "0"), (1, 1, 999, 500, "1")}
    assert plans[0].index("Window") < plans[0].index("Aggregate")


def test_window_anti_follows_not_in(spark):
    left = spark.createDataFrame([(1, 0, "a"), (3, 0, "c"), (None, 0, "n"), (1, 5, "x"),
                                  (None, 9, "m")], "k int, w int, p string")
    right = spark.createDataFrame([(1, 0), (2, 0), (None, 5), (7, 3)], "k int, w int")
    got = {r.p for r in not_in_window_anti(left, right, "k", "w").collect()}
    # window 0: 3 survives; NULL left key is dropped since the window has right rows
    # window 5: a NULL right key makes NOT IN unknown; window 9: right is empty
    assert got == {"c", "m"}


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    left = [(i, rnd.choice(["a", "b", None]), rnd.randint(0, 100)) for i in range(60)]
    right = [(100 + i, rnd.choice(["a", "b"]), rnd.randint(0, 100), rnd.random()) for i in range(40)]
    ldf = spark.createDataFrame(left, "id int, k string, t bigint")
    rdf = spark.createDataFrame(right, "vid int, k string, vt bigint, rate double")
    got = asof_join(ldf, rdf, ["k"], F.col("t"), F.col("vt"), F.col("vid"), ["vid", "rate"],
                    F.col("id"), 16, how="left", found="hit")
    result = {r.id: (r.vid, r.hit) for r in got.collect()}
    for i, k, t in left:
        cands = [(vt, vid) for vid, rk, vt, _ in right if rk == k and k is not None and vt <= t]
        best = max(cands)[1] if cands else None
        assert result[i] == (best, best is not None)
    inner = asof_join(ldf, rdf, ["k"], F.col("t"), F.col("vt"), F.col("vid"), ["vid"],
                      F.col("id"), 16, how="inner")
    assert inner.count() == sum(1 for v in result.values() if v[1])


def test_watermark_and_lateness_classes(spark):
    # (seq, event_time) in arrival order
    rows = [(1, 1000), (2, 75000), (3, 30000), (4, 200000), (5, 60000), (6, 190000)]
    df = spark.createDataFrame(rows, "seq bigint, et bigint")
    marked = with_watermark(df, "et", [F.col("seq")], bucket_of("seq", 2), 10000)
    wm = {r.seq: r.wm for r in marked.collect()}
    assert wm == {1: None, 2: -9000, 3: 65000, 4: 65000, 5: 190000, 6: 190000}
    status = marked.withColumn("s", lateness_status(
        F.col("wm"), window_start("et", 60000) + F.lit(60000), 60000))
    got = {r.seq: r.s for r in status.collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "late_accepted", 4: "on_time",
                   5: "too_late", 6: "on_time"}


def test_slowest_partition_watermark(spark):
    rows = [(1, 0, 100), (2, 0, 500), (3, 1, 50), (4, 0, 900), (5, 1, 400), (6, 1, 60)]
    df = spark.createDataFrame(rows, "seq bigint, p int, et bigint")
    got = with_slowest_watermark(df, "et", "p", [F.col("seq")], bucket_of("seq", 2), bucket_of("et", 100), 10)
    assert {r.seq: r.wm for r in got.collect()} == {1: None, 2: None, 3: None, 4: 40, 5: 40,
                                                   6: 390}


@pytest.mark.parametrize("sources", [1, 7, 60])
def test_slowest_watermark_of_many_sources(spark, sources):
    import random

    rng, latest, expected = random.Random(sources), {}, {}
    rows = [(i, rng.randrange(sources), rng.choice([None, i * 3 + rng.randrange(200)])) for i in range(700)]
    present = {p for _, p, t in rows if t is not None}
    for i, p, t in rows:
        expected[i] = min(latest.values()) - 10 if set(latest) == present else None
        if t is not None:
            latest[p] = max(latest.get(p, t), t)
    df = spark.createDataFrame(rows, "seq bigint, p int, et bigint")
    got = with_slowest_watermark(df, "et", "p", [F.col("seq")], bucket_of("seq", 50), bucket_of("et", 90), 10)
    assert got.columns == ["seq", "p", "et", "wm"]
    assert {r.seq: r.wm for r in got.collect()} == expected


def test_repeats_and_state_helpers(spark):
    rows = [(1, "a", 0), (2, "b", 100), (3, "a", 200), (4, None, 300), (5, None, 400),
            (6, "a", 1_000_000)]
    df = spark.createDataFrame(rows, "seq bigint, payload string, t bigint")
    rep = repeats(df, ["payload"], [F.col("t"), F.col("seq")], bucket_of("t", 250), "seq")
    got = {r.seq: (r.copy_no, r.first_seq) for r in rep.collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (2, 1), 4: (1, 4), 5: (2, 4), 6: (3, 1)}

    users = spark.createDataFrame([("u", 1, 0), ("u", 2, 500), ("u", 3, 1100), ("u", 4, 1150),
                                   ("w", 5, 10)], "k string, seq bigint, t bigint")
    refresh = history_refresh_on_access(users, "k", F.col("t"), [F.col("t"), F.col("seq")],
                                        bucket_of("t", 300), 600, "seq")
    assert {r.seq: (r.history_len, r.oldest_seq) for r in refresh.collect()} == {
        1: (1, 1), 2: (2, 1), 3: (1, 3), 4: (2, 3), 5: (1, 5)}
    write = history_expire_after_write(users, "k", F.col("t"), "seq", 600)
    assert {r.seq: (r.history_len, r.oldest_seq) for r in write.collect()} == {
        1: (1, 1), 2: (2, 1), 3: (1, 3), 4: (2, 3), 5: (1, 5)}
    alerts = inactivity_timeouts(users, "k", F.col("t"), [F.col("t"), F.col("seq")],
                                 bucket_of("t", 300), 600)
    assert {r.seq for r in alerts.collect()} == {4, 5}


def test_following_frame_gives_next_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("a", 9), ("b", 2)], "k string, t bigint")
    got = ordered_scan(df, ["k"], [F.col("t")], bucket_of("t", 4), {"nxt": ("min", F.col("t"))},
                       frame=FOLLOWING_EXCLUSIVE)
    assert {(r.k, r.t): r.nxt for r in got.collect()} == {("a", 1): 5, ("a", 5): 9,
                                                          ("a", 9): None, ("b", 2): None}



@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3)),
                     min_size=1, max_size=40),
       width=st.integers(1, 12))
def test_running_sum_ignores_bucket_width(spark, rows, width):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, seq bigint, v int")
    got = ordered_scan(df, ["key"], [F.col("seq")], bucket_of("seq", width),
                       {"s": ("sum", F.col("v")), "n": ("count", F.lit(1))})
    result = {r.seq: (r.s, r.n) for r in got.collect()}
    sums = _brute_scan(data, "sum", "inclusive")
    counts = _brute_scan([(k, s, 1) for k, s, _ in data], "count", "inclusive")
    assert result == {s: (sums[(k, s)], counts[(k, s)]) for k, s, _ in data}


@pytest.mark.parametrize("n", [1, 3])
def test_top_list_changes_equal_a_running_list(spark, n):
    import random

    from tideway.operators.ranking import top_list_changes

    rng, lists, expected = random.Random(n), {}, set()
    rows = [(i, rng.choice(["a", "a", "a", None, "b"]), rng.randrange(30)) for i in range(400)]
    for i, k, x in rows:
        held = lists.setdefault(k, [])
        lists[k] = sorted([*held, (-x, i)])[:n]
        if (-x, i) in lists[k]:
            expected |= {(i, 2, "+I", x, i)} | {(i, 1, "-D", -y, j) for y, j in set(held) - set(lists[k])}
    table = spark.createDataFrame(rows, "id int, k string, x int")
    found = top_list_changes(table, ["k"], [F.col("id")], bucket_of("id", 32), F.struct("x", (-F.col("id")).alias("i")), n)
    assert {(r.id, r.ord, r.op, r.entry.x, -r.entry.i) for r in found.collect()} == expected
