"""User-defined functions for SQL users.

Scalar functions are registered as SQL functions whose body is a built-in
expression, so the optimizer inlines them and they run JVM-side inside
generated code. The table function that splits a delimited list is also
offered as a Python table function for ``LATERAL`` queries; its built-in
equivalent (``posexplode`` over ``split_keep_inner``) is what the jobs use.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def register_first_char(spark: SparkSession, name: str = "first_char") -> str:
    """Register ``name(s)``: the first Unicode character of ``s`` (empty text
    stays empty, NULL stays NULL)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              "RETURN substring(s, 1, 1)")
    return name


def call(name: str, *cols: Column | str) -> Column:
    """Call a registered function from the DataFrame API."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> str:
    """Register the table function ``name(text, sep)`` yielding (pos, piece,
    len) per piece of a separated list, trailing empty pieces dropped;
    empty text yields one empty piece and NULL yields nothing.

    Use it with ``LATERAL`` (inner) or ``LEFT JOIN LATERAL ... ON true``
    (keeping rows without pieces)."""
    from pyspark.sql.functions import udtf

    @udtf(returnType="pos: int, piece: string, len: int")
    class SplitPieces:
        def eval(self, text, sep):
            if text is None:
                return
            pieces = [""] if text == "" else text.split(sep)
            while len(pieces) > 0 and pieces[-1] == "" and text != "":
                pieces.pop()
            for i, piece in enumerate(pieces):
                yield i + 1, piece, len(piece)

    spark.udtf.register(name, SplitPieces)
    return name


def register_weighted_mean(spark: SparkSession, name: str = "weighted_mean") -> None:
    """Register an aggregate for SQL: the mean of a column weighted by another.

    Rows without a value or weight don't count; without any weight it is NULL. A
    group meets in one task, so large groups should be averaged in parts first.
    """
    def weighted_mean(value: pd.Series, weight: pd.Series) -> float:
        known = value.notna() & weight.notna()
        total = float(weight[known].sum())
        return float((value[known] * weight[known]).sum()) / total if total else None

    spark.udf.register(name, F.pandas_udf(weighted_mean, "double"))
