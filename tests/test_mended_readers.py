"""Readers keep rows with mistyped fields, long quoted lines and tables of several files.
All texts are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tideway.functions.strings import split_keep_inner
from tideway.operators.keyed_state import history_expire_after_write
from tideway.plans import files
from tideway.streaming.runner import run_until_caught_up, table_stream

DOCS = ['{"id": 1, "name": {"nick": "a", "height": 170}, "friends": [{"name": "f", "info": {"addr": 5}}]}',
        '{"id": "1", "name": 7, "friends": 3}', '{"id": 4} trailing', '{"id": 4},{"id": 5}', "[1]", "{", None,
        '{"name": {"nick": 5, "height": "171"}, "friends": []}']


@pytest.fixture()
def docs_dir(spark, scratch_dir):
    spark.createDataFrame(list(enumerate(DOCS)), "line_no bigint, doc string").write.parquet(f"{scratch_dir}/person_docs.parquet")
    return scratch_dir


def test_person_docs_keep_rows_with_mistyped_fields(spark, docs_dir):
    rows = lambda job: {r.line_no: tuple(r)[1:] for r in job(spark, docs_dir).collect()}
    assert rows(files.read_person_docs_map) == {0: (1, "a", "170", 2), 1: (None,) * 4, 7: (None, "5", "171", 2)}
    assert rows(files.read_person_docs_struct) == {0: (1, "a", None, 170), 1: (None,) * 4, 7: (None, None, None, 171)}
    assert rows(files.read_person_docs_friends) == {0: (1, 1, "f", "5"), 1: (None,) * 4, 7: (None, 0, None, None)}


def messages(spark, values):
    return spark.createDataFrame([(0, i, None, None, v) for i, v in enumerate(values)],
                                 "msg_partition int, msg_offset bigint, msg_timestamp timestamp, msg_key string, msg_value string")


def test_csv_line_with_many_quotes(spark):
    lines = spark.createDataFrame([(1, '1,"' + '""' * 100_000 + '",5,m'), (2, "2,a,b"), (3, ' 3 ,"x, y",,')], "line_no bigint, line string")
    rows, quarantine = files.people_csv(lines)
    assert {r.line_no: (r.id, len(r.name), r.age) for r in rows.collect()} == {1: (1, 100_000, 5), 3: (3, 4, None)}
    assert [r.line_no for r in quarantine.collect()] == [2]


def test_newline_after_a_comma_is_a_piece(spark):
    assert spark.range(1).select(split_keep_inner(F.lit("a,\n"), ",")).first()[0] == ["a", "\n"]


def test_history_after_write_by_brute_force(spark):
    clocks = [0, 0, 3, 9, 10, 10, 13, 30, 39, 40]
    table = spark.createDataFrame([(k, i, c) for k in (1, None) for i, c in enumerate(clocks)], "k int, seq bigint, clock bigint")
    for r in history_expire_after_write(table, "k", F.col("clock"), "seq", 10).collect():
        held = [i for i, c in enumerate(clocks) if r.clock - 10 < c <= r.clock]
        assert (r.history_len, r.oldest_seq) == (len(held), held[0])


def test_stream_reads_a_table_of_several_files(spark, scratch_dir):
    rows = spark.range(20).selectExpr("id AS line_no", "cast(id AS string) AS line").repartition(3)
    rows.write.parquet(f"{scratch_dir}/in/people_lines.parquet")
    stream = table_stream(spark, f"{scratch_dir}/in", "people_lines")
    run_until_caught_up(stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/c"), f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 20


def test_delimited_lines_keep_any_text(spark):
    from tideway.sources.files import typed_delimited_lines

    # made-up lines: commas, quotes, spaces and line ends inside text, and four that are malformed
    good = {'> 1,"a,b"': (1, "a,b"), '> 2,"say ""hi"""': (2, 'say "hi"'), '> 3," x "': (3, " x "), "> ,": (None, None),
            '> 4,""': (4, ""), "> 5,plain": (5, "plain"), '> 6,"two\nlines"': (6, "two\nlines"), '> 7,"é,🙂"': (7, "é,🙂")}
    bad = ["> x,a", "> 1", "> 1,a,b", "1,a", None]
    lines = spark.createDataFrame([*enumerate([*good, *bad])], "n int, line string")
    rows, malformed = typed_delimited_lines(lines, "line", [("id", "int"), ("word", "string")], "> ", ["n"])
    assert {r.n: (r.id, r.word) for r in rows.collect()} == dict(enumerate(good.values()))
    assert sorted(r.n for r in malformed.collect()) == list(range(len(good), len(good) + len(bad)))
