"""Jobs without reference SQL, checked against straightforward Python over
the same tables (small copies), or against a law they must satisfy."""

from __future__ import annotations

import csv
import datetime
import io
import json
import os

import pandas as pd
import pytest

from tideway.plans import cars, catalog, events, files, lateness, people


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _table(root, name) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def test_split_phone_numbers(spark, tables_dir):
    expect, expect_left = set(), set()
    for pid, text in _table(tables_dir, "people")[["id", "phone_numbers"]].itertuples(index=False):
        text = _none(text)
        pieces = [] if text is None else ([""] if text == "" else text.split(","))
        while text not in (None, "") and pieces and pieces[-1] == "":
            pieces.pop()
        for i, p in enumerate(pieces):
            expect.add((pid, i + 1, p, len(p)))
        if not pieces:
            expect_left.add((pid, None, None, None))
    got = {tuple(r) for r in people.split_phone_numbers(spark, tables_dir).collect()}
    got_left = {tuple(r) for r in people.split_phone_numbers_left(spark, tables_dir).collect()}
    assert got == expect
    assert got_left == expect | expect_left


def test_delta_segments(spark, tables_dir):
    readings = _table(tables_dir, "car_positions").sort_values(["car", "minute"])
    expect = set()
    for car, grp in readings.groupby("car"):
        rows = list(grp[["minute", "position", "speed"]].itertuples(index=False))
        anchor, start, n = rows[0][1], 0, 0
        for i in range(1, len(rows)):
            if rows[i][1] - anchor > 10000:
                speeds = [_none(r[2]) for r in rows[start:i + 1]]
                speeds = [int(s) for s in speeds if s is not None]
                n += 1
                expect.add((car, n, int(rows[start][0]), int(rows[i][0]),
                            max(speeds) if speeds else None))
                anchor, start = rows[i][1], i + 1
    got = {tuple(r) for r in cars.delta_segments_top_speed(spark, tables_dir).collect()}
    assert got == expect


def test_slowest_partition_watermark(spark, tables_dir):
    ev = _table(tables_dir, "page_events")
    ev = ev[ev["event_time"].notna()].sort_values(["arrival_ts", "event_seq"])
    parts = set(ev["src_partition"])
    seen: dict = {}
    expect = {}
    for seq, part, t in ev[["event_seq", "src_partition", "event_time"]].itertuples(index=False):
        expect[seq] = (part, min(seen.values()) - 10000 if set(seen) == parts else None)
        seen[part] = max(seen.get(part, t), t)
    got = {r.event_seq: (r.src_partition, r.wm) for r in
           lateness.watermark_slowest_partition(spark, tables_dir).collect()}
    assert got == expect


def test_read_people_csv(spark, tables_dir):
    expect = set()
    for line_no, line in _table(tables_dir, "people_lines").itertuples(index=False):
        fields = next(csv.reader(io.StringIO(line), skipinitialspace=True), [])
        fields = [f.strip() for f in fields]
        if len(fields) != 4:
            continue
        try:
            pid = int(fields[0])
            age = int(fields[2]) if fields[2] != "" else None
        except ValueError:
            continue
        expect.add((line_no, pid, fields[1], age, fields[3]))
    got = {tuple(r) for r in files.read_people_csv(spark, tables_dir).collect()}
    assert got == expect


def _objects(root):
    for line_no, doc in _table(root, "person_docs").itertuples(index=False):
        try:
            obj = json.loads(doc)
        except (ValueError, TypeError):
            continue
        if isinstance(obj, dict):
            yield line_no, obj


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _int_id(obj):
    v = obj.get("id")
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def test_person_docs(spark, tables_dir):
    expect_map, expect_struct, expect_friends = set(), set(), set()
    for line_no, obj in _objects(tables_dir):
        name = obj.get("name")
        name = name if isinstance(name, dict) else None
        nick = _text(name.get("nick")) if name else None
        height = _text(name.get("height")) if name else None
        expect_map.add((line_no, _int_id(obj), nick, height, len(name) if name else None))
        h = name.get("height") if name else None
        h = int(h) if isinstance(h, int) or (isinstance(h, str) and h.strip().lstrip("+-").isdigit()) \
            else None
        expect_struct.add((line_no, _int_id(obj), nick, name.get("formal") if name else None, h))
        friends = obj.get("friends")
        first = friends[0] if isinstance(friends, list) and friends else None
        info = first.get("info") if isinstance(first, dict) else None
        expect_friends.add((line_no, _int_id(obj), len(friends) if isinstance(friends, list) else None,
                            first.get("name") if isinstance(first, dict) else None,
                            _text(info.get("addr")) if isinstance(info, dict) else None))
    assert {tuple(r) for r in files.read_person_docs_map(spark, tables_dir).collect()} == expect_map
    assert {tuple(r) for r in files.read_person_docs_struct(spark, tables_dir).collect()} == \
        expect_struct
    assert {tuple(r) for r in files.read_person_docs_friends(spark, tables_dir).collect()} == \
        expect_friends


def test_people_table_schema(spark, tables_dir):
    got = [tuple(r) for r in files.people_table_schema(spark, tables_dir).orderBy("pos").collect()]
    assert got == [(1, "id", "bigint", False), (2, "name", "string", False), (3, "age", "int", False),
                   (4, "gender", "string", False), (5, "age_exp", "int", True)]


def test_processing_time_is_one_value_within_the_run(spark, tables_dir):
    start = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    rows = events.processing_time_stamp(spark, tables_dir).select("proc_ts").distinct().collect()
    end = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    assert len(rows) == 1
    stamp = rows[0][0]
    assert start - datetime.timedelta(seconds=1) <= stamp <= end + datetime.timedelta(seconds=1)


def test_catalog_listing_is_stable(spark, tables_dir):
    first = {tuple(r) for r in catalog.catalog_event_tables(spark, tables_dir).collect()}
    again = {tuple(r) for r in catalog.catalog_event_tables(spark, tables_dir).collect()}
    assert first == again == {("events_db", "page_events", False),
                              ("events_db", "profile_updates", False), ("", "recent_events", True)}
