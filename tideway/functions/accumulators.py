"""User-defined aggregates whose partial results merge.

An ``Accumulator`` says how a block of a group's values becomes a small state,
how two states merge, and which values a state gives in the end. Every task that
reads rows folds them into one state per group, so only states cross the shuffle:
a group of any size is spread over all tasks that hold its rows.

The final step is a set of SQL functions over the states::

    register_accumulator(spark, MEAN)
    states = partial_states(people, ["gender"], ["score"], MEAN)
    spark.sql("SELECT gender, mean_of(state) FROM {states} GROUP BY gender", states=states)
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Groups a task keeps a state for; beyond it, it hands on what it has and starts over.
MOST_GROUPS = 1 << 17


@dataclass(frozen=True)
class Accumulator:
    """``state`` declares the fields of a partial result. ``start`` makes one from
    the values of a block of rows, one Series for each column; ``merge`` joins two.
    ``results`` maps the name of each SQL function to its type and to how it reads
    its value from a state."""

    state: str
    start: Callable[..., tuple]
    merge: Callable[[tuple, tuple], tuple]
    results: Mapping[str, tuple[str, Callable[[tuple], Any]]]


def _sum_and_count(values: pd.Series) -> tuple:
    known = values.dropna()
    return float(known.sum()), len(known)


#: The mean of a column's non-NULL values, and how many there are.
MEAN = Accumulator(
    "total double, n bigint", _sum_and_count, lambda a, b: (a[0] + b[0], a[1] + b[1]),
    {"mean_of": ("double", lambda s: s[0] / s[1] if s[1] else None), "known_of": ("bigint", lambda s: s[1])})


def register_accumulator(spark: SparkSession, accumulator: Accumulator) -> None:
    """Register one SQL aggregate over ``state`` columns for each of the accumulator's results."""
    def finisher(read: Callable[[tuple], Any]) -> Callable:
        def finish(states: pd.Series) -> Any:
            return read(functools.reduce(accumulator.merge, (tuple(s.values()) for s in states)))

        return finish

    for name, (kind, read) in accumulator.results.items():
        spark.udf.register(name, F.pandas_udf(finisher(read), kind))


def partial_states(rows: DataFrame, keys: Sequence[str], values: Sequence[str], accumulator: Accumulator) -> DataFrame:
    """The columns ``keys`` beside ``state``: a row for each group and task that holds rows of it.

    NULL keys are groups like others. Rows are read where they lie, without a shuffle.
    """
    source = rows.select(*keys, *values)
    state = T.StructType.fromDDL(accumulator.state)
    schema = T.StructType([*source.schema.fields[:len(keys)], T.StructField("state", state)])
    parts = to_arrow_schema(state)

    def emit(held: dict, kinds: list[pa.DataType]) -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*held), kinds, strict=True)]
        fields = [pa.array(column, field.type) for column, field in zip(zip(*held.values()), parts, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, pa.StructArray.from_arrays(fields, parts.names)], schema.names)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            table, kinds = pa.Table.from_batches([batch]), batch.schema.types[:len(keys)]
            groups = table.select(keys).append_column("row", pa.array(np.arange(len(table)))).group_by(
                list(keys)).aggregate([("row", "list")])
            order = groups["row_list"].combine_chunks()
            sorted_values = [c.to_pandas() for c in table.select(values).take(order.flatten()).columns]
            ends = order.offsets.to_numpy()
            for place, key in enumerate(zip(*(groups[k].to_pylist() for k in keys))):
                part = accumulator.start(*(v.iloc[ends[place]:ends[place + 1]] for v in sorted_values))
                held[key] = accumulator.merge(held[key], part) if key in held else part
            if len(held) > MOST_GROUPS:
                yield emit(held, kinds)
                held = {}
        if held:
            yield emit(held, kinds)

    return source.mapInArrow(fold, schema)
