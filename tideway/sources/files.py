"""Text-file records: headerless CSV lines and JSON documents.

CSV lines are split by Spark's own CSV parser; malformed lines are routed to a quarantine
output with their line number instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CSV_OPTIONS = {"columnNameOfCorruptRecord": "_malformed", "escape": '"',
                "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}

#: Stands for an empty field while a line is parsed, so that quoted empty text differs from it.
_ABSENT = "\0absent\0"


def csv_fields(line: Column, count: int) -> Column:
    """The ``count`` fields of one CSV line, trimmed, without quotes; empty fields
    are empty text. NULL when the line has another number of fields."""
    names = [f"f{i}" for i in range(count)]
    parsed = F.from_csv(line, ", ".join(f"{n} STRING" for n in [*names, "_malformed"]), _CSV_OPTIONS)
    fields = F.transform(F.array(parsed), lambda p: F.when(p["_malformed"].isNull(), F.array(
        *[F.trim(F.coalesce(p[n], F.lit(""))) for n in names])))
    return F.get(fields, F.lit(0))


def typed_csv(lines: DataFrame, line: str, keep: Sequence[str], fields: Sequence[tuple[str, str]],
              required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines into typed columns.

    ``fields`` lists (name, type) in file order. A line is well formed when
    it has exactly that many fields, every field converts to its type (an
    empty field is NULL) and the ``required`` fields are not NULL. Returns
    (rows, quarantine); the quarantine keeps the ``keep`` columns and the
    raw line.
    """
    # the split runs once per line: the one-element explode keeps the
    # optimizer from copying the split into every field and the filter
    lines = lines.select(*keep, line, F.explode(F.array(csv_fields(F.col(line), len(fields)))).alias("_parts"))
    parts = F.col("_parts")
    typed = []
    ok = parts.isNotNull()
    for i, (name, dtype) in enumerate(fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        if dtype == "string":
            value = raw
        else:
            value = F.when(raw != F.lit(""), raw.try_cast(dtype))
            ok = ok & (raw.isNull() | (raw == F.lit("")) | value.isNotNull())
        if name in required:
            ok = ok & value.isNotNull()
        typed.append(value.alias(name))
    parsed = lines.select(*keep, line, ok.alias("_ok"), *typed)
    rows = parsed.where(F.col("_ok")).select(*keep, *[name for name, _ in fields])
    quarantine = parsed.where(~F.col("_ok")).select(*keep, line)
    return rows, quarantine


def typed_delimited_lines(lines: DataFrame, line: str, fields: Sequence[tuple[str, str]],
                          label: str = "", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse lines of comma-separated fields, optionally led by a ``label``
    prefix, into typed columns; malformed lines are returned separately.

    Text in double quotes can hold commas, line ends and doubled quotes, and keeps
    its spaces. An empty field is NULL, a quoted empty one is empty text."""
    body = F.substring(F.col(line), len(label) + 1, 1 << 30)
    schema = ", ".join(f"{name} {kind}" for name, kind in [*fields, ("_malformed", "string")])
    parsed = F.from_csv(body, schema, {"columnNameOfCorruptRecord": "_malformed", "escape": '"',
                                       "nullValue": _ABSENT})
    # parsed once per line (see typed_csv)
    parsed = lines.select(*keep, line, F.explode(F.array(parsed)).alias("_row"))
    ok = F.coalesce(F.col(line).startswith(label) & F.col("_row._malformed").isNull(), F.lit(False))
    return (parsed.where(ok).select(*keep, *[F.col(f"_row.{name}").alias(name) for name, _ in fields]),
            parsed.where(~ok).select(*keep, line))
