"""String helpers as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def non_empty_split(col: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop every empty piece (NULL gives NULL)."""
    return F.filter(F.split(_c(col), _literal(sep)), lambda piece: piece != F.lit(""))


def split_keep_inner(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces only.

    Empty text gives one empty piece; text made only of separators gives
    an empty array; NULL gives NULL.
    """
    c = _c(col)
    lit_sep = _literal(sep)
    trimmed = F.regexp_replace(c, f"(?:{lit_sep})+\\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, lit_sep)))


def first_char(col: Column | str) -> Column:
    """First Unicode character (code point) of a string."""
    return F.substring(_c(col), 1, 1)


def _literal(sep: str) -> str:
    """Regex matching ``sep`` literally."""
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)
