"""Change-data-capture envelopes (Debezium-style JSON) as changelog rows.

An envelope holds ``before`` and ``after`` images of a row, the operation
``op`` (r = snapshot read, c = create, u = update, d = delete) and the
capture time ``ts_ms``. Redelivered envelopes -- the same text captured
again later -- are dropped, keeping the earliest capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.scan import FOLLOWING_EXCLUSIVE, bucket_of, ordered_scan
from tideway.session import scan_width

ENVELOPE_FIELDS = ("before STRUCT<id: BIGINT, line: STRING>, after STRUCT<id: BIGINT, line: STRING>, "
                   "op STRING, ts_ms BIGINT")


def first_captures(envelopes: DataFrame, seq: str = "change_seq",
                   text: str = "envelope") -> DataFrame:
    """Envelopes with their redeliveries removed: per distinct text the one
    with the smallest sequence number."""
    return envelopes.groupBy(text).agg(F.min(seq).alias(seq))


def envelope_changes(envelopes: DataFrame, seq: str = "change_seq",
                     text: str = "envelope") -> DataFrame:
    """One changelog row per image an envelope yields: r and c give ``+I``
    from after, u gives ``-U`` from before then ``+U`` from after, d gives
    ``-D`` from before. Columns: seq, ord, op_kind, id, line, ts_ms."""
    env = F.from_json(F.col(text), ENVELOPE_FIELDS)
    parsed = envelopes.select(seq, env.alias("_e"))
    op = F.col("_e.op")

    def image(ord_, kind, img):
        return F.struct(F.lit(ord_).alias("ord"), F.lit(kind).alias("op_kind"),
                        F.col(f"_e.{img}.id").alias("id"), F.col(f"_e.{img}.line").alias("line"))

    rows = (F.when(op.isin("r", "c"), F.array(image(1, "+I", "after")))
            .when(op == "u", F.array(image(1, "-U", "before"), image(2, "+U", "after")))
            .when(op == "d", F.array(image(1, "-D", "before"))))
    return parsed.select(seq, F.explode(rows).alias("_c"), F.col("_e.ts_ms").alias("ts_ms")).select(
        seq, F.col("_c.ord").alias("ord"), F.col("_c.op_kind").alias("op_kind"),
        F.col("_c.id").alias("id"), F.col("_c.line").alias("line"), "ts_ms")


def current_rows(changes: DataFrame, seq: str = "change_seq") -> DataFrame:
    """Fold a changelog into the keyed table: per id the last change in
    ``(seq, ord)`` order wins; ids whose last change is ``-D`` or ``-U``
    are absent. A partial (map-side combined) aggregate per id."""
    last = changes.groupBy("id").agg(F.max_by(F.struct("op_kind", "line", "ts_ms"),
                                              F.struct(seq, "ord")).alias("_last"))
    return last.where(F.col("_last.op_kind").isin("+I", "+U")).select(
        "id", F.col("_last.line").alias("line"), F.col("_last.ts_ms").alias("last_ts_ms"))


def row_versions(changes: DataFrame, seq: str = "change_seq") -> DataFrame:
    """Every version a changelog gives a row, with the changes that began and ended it.

    ``+I`` and ``+U`` begin a version of their id, and the next change of the id ends
    it; ``-U`` only repeats what its ``+U`` replaces. One scan finds each change's
    successor, in ranges of the sequence, so that an id changed all the time is
    spread over tasks. ``to_seq`` and ``to_ms`` are NULL for current versions.
    """
    effects = changes.where("op_kind != '-U'").select("id", "line", seq, "ts_ms", "op_kind")
    width = scan_width(changes.sparkSession, "sequenceRows")
    followed = ordered_scan(effects, ["id"], [F.col(seq)], bucket_of(seq, width),
                            {"next": ("min", F.struct(seq, "ts_ms"))}, frame=FOLLOWING_EXCLUSIVE)
    return followed.where("op_kind != '-D'").select(
        "id", "line", F.col(seq).alias("from_seq"), F.col(f"next.{seq}").alias("to_seq"),
        F.col("ts_ms").alias("from_ms"), F.col("next.ts_ms").alias("to_ms"))
