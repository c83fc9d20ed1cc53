"""Jobs over captured change envelopes of the table ``lines(id, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideway.sources.cdc import current_rows, envelope_changes, first_captures
from tideway.sources.tables import read_table


def cdc_envelopes_to_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Captured envelopes as changelog rows tagged +I, -U, +U and -D, with
    redelivered envelopes dropped."""
    return envelope_changes(first_captures(read_table(spark, root, "cdc_envelopes")))


CDC_ENVELOPES_TO_CHANGELOG_SQL = """
WITH f AS (SELECT envelope, min(change_seq) AS change_seq FROM cdc_envelopes GROUP BY envelope),
e AS (SELECT change_seq, envelope::JSON AS j FROM f)
SELECT change_seq, 1 AS ord, '+I' AS op_kind, CAST(j->'after'->>'id' AS BIGINT) AS id,
       j->'after'->>'line' AS line, CAST(j->>'ts_ms' AS BIGINT) AS ts_ms FROM e WHERE j->>'op' IN ('r', 'c')
UNION ALL
SELECT change_seq, 1, '-U', CAST(j->'before'->>'id' AS BIGINT), j->'before'->>'line',
       CAST(j->>'ts_ms' AS BIGINT) FROM e WHERE j->>'op' = 'u'
UNION ALL
SELECT change_seq, 2, '+U', CAST(j->'after'->>'id' AS BIGINT), j->'after'->>'line',
       CAST(j->>'ts_ms' AS BIGINT) FROM e WHERE j->>'op' = 'u'
UNION ALL
SELECT change_seq, 1, '-D', CAST(j->'before'->>'id' AS BIGINT), j->'before'->>'line',
       CAST(j->>'ts_ms' AS BIGINT) FROM e WHERE j->>'op' = 'd'
"""


def cdc_table_current(spark: SparkSession, root: str) -> DataFrame:
    """The captured table kept current: snapshot and changes applied in
    change_seq order, deletes removing rows, redeliveries ignored."""
    return current_rows(cdc_envelopes_to_changelog(spark, root))


CDC_TABLE_CURRENT_SQL = """
WITH f AS (SELECT envelope, min(change_seq) AS change_seq FROM cdc_envelopes GROUP BY envelope),
e AS (SELECT change_seq, envelope::JSON AS j FROM f),
a AS (SELECT change_seq, j->>'op' AS op,
        CAST(CASE WHEN j->>'op' = 'd' THEN j->'before'->>'id' ELSE j->'after'->>'id' END AS BIGINT) AS id,
        j->'after'->>'line' AS line, CAST(j->>'ts_ms' AS BIGINT) AS ts_ms FROM e),
l AS (SELECT id, arg_max({'op': op, 'line': line, 'ts': ts_ms}, change_seq) AS v FROM a GROUP BY id)
SELECT id, v.line AS line, v.ts AS last_ts_ms FROM l WHERE v.op <> 'd'
"""
