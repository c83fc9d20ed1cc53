"""Reading corpus tables and running batch functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows handed to a batch function at once. Texts can be long, so blocks stay small.
BLOCK_ROWS = 512


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_texts(docs: DataFrame, keep: Sequence[Column], added: str,
              start: Callable[[], Callable[[list[str]], list]], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Columns computed from whole texts, block by block, beside the columns ``keep``.

    ``added`` declares the new columns. ``start`` runs once per task and
    returns a function from a list of texts to one sequence or Arrow array per
    new column, so models and vocabularies load once. Output order follows the input.
    """
    source = docs.select(*keep, whole_text().alias("whole_text"))
    kept = source.schema.fields[:-1]
    new = T.StructType.fromDDL(added)
    schema = T.StructType([*kept, *new.fields])
    names, arrow = schema.names, [_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first in range(0, batch.num_rows, block_rows):
                block = batch.slice(first, block_rows)
                made = compute(block.column(block.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:-1], *(x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, arrow, strict=True))],
                    names=names)

    return source.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "binary": pa.binary(), "boolean": pa.bool_(), "float": pa.float32()}[kind.simpleString()]


def held_out(column: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out quarter: their
    columns beside ``label``. The same documents are drawn each time, by a
    hash of their id; their ids are few, so they travel to the scan of the
    texts and no text is shuffled."""
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
             .select(F.col("doc_id").alias("labelled_id"), "label"))
    return docs.join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
