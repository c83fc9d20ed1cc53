"""Column functions, registered functions and text-record parsing on small
rows built here, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tideway.functions.strings import non_empty_split, split_keep_inner
from tideway.functions.udfs import call, register_first_char, register_split_pieces
from tideway.sources.cdc import current_rows, envelope_changes, first_captures
from tideway.sources.files import typed_csv

SPLIT_CASES = ["a,b", "a,,b,,", "", ",,,", "x, ,", None, "  ,7"]


def _java_split(text):
    """String.split(",") semantics: trailing empty pieces removed."""
    if text is None:
        return None
    pieces = text.split(",")
    if text == "":
        return [""]
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_split_keep_inner_matches_java_rules(spark):
    df = spark.createDataFrame([(t,) for t in SPLIT_CASES], "t string")
    got = [r.p for r in df.select(split_keep_inner("t", ",").alias("p")).collect()]
    assert got == [_java_split(t) for t in SPLIT_CASES]


def test_non_empty_split(spark):
    df = spark.createDataFrame([("a,,B,",), (None,), (",",)], "t string")
    assert [r.p for r in df.select(non_empty_split("t", ",").alias("p")).collect()] == [
        ["a", "B"], None, []]


def test_split_table_function_agrees_with_builtin(spark):
    name = register_split_pieces(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(SPLIT_CASES)], "id int, t string")
    df.createOrReplaceTempView("lists")
    via_udtf = {(r.id, r.pos, r.piece) for r in spark.sql(
        f"SELECT id, pos, piece FROM lists, LATERAL {name}(t, ',')").collect()}
    builtin = {(r.id, r.pos + 1, r.piece) for r in df.select(
        "id", F.posexplode(split_keep_inner("t", ",")).alias("pos", "piece")).collect()}
    assert via_udtf == builtin


def test_first_char_function_counts_code_points(spark):
    fn = register_first_char(spark)
    # an astral-plane character is one character, not two UTF-16 units
    df = spark.createDataFrame([("\U0001F600abc",), ("",), (None,), ("Łukasz",)], "s string")
    assert [r.c for r in df.select(call(fn, "s").alias("c")).collect()] == [
        "\U0001F600", "", None, "Ł"]


def test_csv_lines_with_quotes_and_bad_rows(spark):
    # made-up CSV lines, several deliberately malformed
    lines = [(1, "1,ann,30,female"), (2, ' 2 , "Smith, J" , 41 , male '), (3, "3,bob,,male"),
             (4, "4,eve"), (5, ""), (6, "x,joe,20,male"), (7, "7,kim,n/a,female"),
             (8, "8,lee,20,male,extra"), (9, '9,"say ""hi""",5,x')]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    rows, bad = typed_csv(df, "line", ["line_no"], [("id", "bigint"), ("name", "string"),
                                                   ("age", "int"), ("gender", "string")],
                          required=["id"])
    assert {tuple(r) for r in rows.collect()} == {
        (1, 1, "ann", 30, "female"), (2, 2, "Smith, J", 41, "male"), (3, 3, "bob", None, "male"),
        (9, 9, 'say "hi"', 5, "x")}
    assert {r.line_no for r in bad.collect()} == {4, 5, 6, 7, 8}


def test_cdc_fold_equals_current_table(spark):
    # made-up change envelopes, one redelivered
    env = [
        (1, '{"before":null,"after":{"id":1,"line":"a"},"op":"r","ts_ms":1}'),
        (2, '{"before":null,"after":{"id":2,"line":null},"op":"c","ts_ms":2}'),
        (3, '{"before":{"id":1,"line":"a"},"after":{"id":1,"line":"b"},"op":"u","ts_ms":3}'),
        (4, '{"before":{"id":2,"line":null},"after":null,"op":"d","ts_ms":4}'),
        (5, '{"before":null,"after":{"id":1,"line":"a"},"op":"r","ts_ms":1}'),
        (6, '{"before":null,"after":{"id":2,"line":"again"},"op":"c","ts_ms":6}'),
    ]
    df = spark.createDataFrame(env, "change_seq bigint, envelope string")
    changes = envelope_changes(first_captures(df))
    assert changes.count() == 6
    got = {tuple(r) for r in current_rows(changes).collect()}
    assert got == {(1, "b", 3), (2, "again", 6)}


def test_declared_stream_view_carries_watermark(spark, small_dir):
    from tideway.sources.tables import declare_table
    from tideway.streaming.runner import table_stream

    stream = declare_table(table_stream(spark, small_dir, "page_events"),
                           computed={"event_ts": "timestamp_millis(event_time)"},
                           event_time="event_ts", watermark_delay="10 seconds",
                           view="page_events_declared")
    assert stream.isStreaming
    windowed = spark.sql("SELECT window(event_ts, '1 minute') AS w, count(*) AS n "
                         "FROM page_events_declared GROUP BY window(event_ts, '1 minute')")
    assert windowed.isStreaming
    # a watermark on the view lets append mode close windows
    plan = windowed._jdf.queryExecution().analyzed().toString()
    assert "EventTimeWatermark" in plan


def test_generated_rows_are_deterministic_and_in_range(spark):
    from tideway.sources.generated import generated_rows

    a = generated_rows(spark, 200, seed=7, string_length=5, int_range=(3, 9)).collect()
    b = generated_rows(spark, 200, seed=7, string_length=5, int_range=(3, 9)).collect()
    assert a == b and len(a) == 200
    assert all(len(r.word) == 5 and r.word.isalpha() and 3 <= r.value <= 9 for r in a)
    other = generated_rows(spark, 200, seed=8).collect()
    assert [r.word for r in other] != [r.word for r in a]


def test_insert_select_matches_columns_by_position(spark, scratch_dir):
    from tideway.sinks import insert_select

    spark.sql("DROP TABLE IF EXISTS insert_target")
    spark.createDataFrame([], "a int, b string").write.saveAsTable(
        "insert_target", path=f"{scratch_dir}/insert_target")
    insert_select(spark.createDataFrame([(1, "x")], "first int, second string"), "insert_target")
    assert [tuple(r) for r in spark.table("insert_target").collect()] == [(1, "x")]
