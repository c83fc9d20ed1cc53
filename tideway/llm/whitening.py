"""Whitening: vectors turned and scaled so that their components are uncorrelated with variance one.

Vectors hold whole numbers, so their mean is exact and every vector is centred
before anything is multiplied. The scatter of the centred vectors is added up
over the cluster; it has as many rows and columns as a vector has components,
whatever the number of vectors. Its pivoted Cholesky factor is then rotated from
the right until its columns are orthogonal: their squared lengths are the
eigenvalues, their directions the components. Working on the factor rather than
on the scatter keeps small eigenvalues as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.vectors import as_matrix

COMPONENTS = 32
#: Longest vectors supported: their scatter and components travel through the driver and to every task.
MOST_DIMENSIONS = 2048
_ROUNDING = np.finfo(np.float64).eps
_SWEEPS = 60


@dataclass
class Whitening:
    """``rows`` vectors with the exact ``sums`` of their components; unit ``components`` as
    columns, from the highest ``variances`` down; ``total`` variance over all."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``rows`` times the difference of each vector from the mean, in whole numbers."""
        return self.rows * vectors - self.sums

    def apply(self, vectors: np.ndarray, most: int) -> np.ndarray:
        return self.deviations(vectors) / self.rows @ self.components[:, :most] / np.sqrt(self.variances[:most])


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T`` equal to ``scatter``, as many columns as its rank.
    With rows in the order they were chosen it is triangular."""
    size = len(scatter)
    factor, left = np.zeros((size, size)), np.diag(scatter).copy()
    least, chosen = size * _ROUNDING * left.max(initial=0), np.zeros(size, bool)
    for rank in range(size):
        pivot = int(np.where(chosen, -np.inf, left).argmax())
        if left[pivot] <= least:
            return factor[:, :rank]
        column = (scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(left[pivot])
        column[chosen] = 0
        factor[:, rank], chosen[pivot] = column, True
        left -= column ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns rotated in pairs until all are orthogonal. Each round turns
    pairs that share no column, and over a sweep every two columns meet once."""
    width = factor.shape[1]
    columns = np.concatenate([factor, np.zeros((len(factor), width % 2))], axis=1)
    order = np.arange(columns.shape[1])
    for _ in range(_SWEEPS):
        widest = 0.0
        for _ in range(len(order) - 1):
            a, b = np.split(order, 2)
            b = b[::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            slant = np.abs(xy) / np.sqrt(np.where(xx * yy > 0, xx * yy, 1))
            widest = max(widest, slant.max())
            turn = slant > _ROUNDING
            half = (yy - xx) / np.where(turn, 2 * xy, 1)
            tangent = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if widest <= len(factor) * _ROUNDING:
            break
    return columns[:, :width]


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``measure``, which gives an array of fixed size for a block of them."""
    number = {"bigint": np.int64, "double": np.float64}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(as_matrix(batch.column(0))).astype(number).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"place bigint, value {kind}")
    total = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return total["value"].to_numpy()


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit over all of ``vectors``, whose column ``vector`` holds arrays of one length
    of whole numbers. None where there are no vectors."""
    sums = _added(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)]), "bigint")
    if not len(sums):
        return None
    fit = Whitening(int(sums[0]), sums[1:], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = len(fit.sums)
    if size > MOST_DIMENSIONS:
        raise ValueError(f"vectors have {size} components; at most {MOST_DIMENSIONS} are supported")

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = fit.deviations(x) / fit.rows
        return centred.T @ centred

    total = _added(vectors, scatter, "double").reshape(size, size)
    turned = orthogonal_columns(pivoted_cholesky(total))
    lengths = np.sqrt((turned ** 2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    return Whitening(fit.rows, fit.sums, (turned / lengths)[:, order], lengths[order] ** 2 / fit.rows,
                     float(np.trace(total)) / fit.rows)


def whitened_components(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: each
    vector along the ``most`` components of highest variance, numbered from 1.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. ``n`` is
    the number of vectors; ``deviation`` the squared length of ``n`` times a vector
    less the sum of all, exact, NULL beyond what a long holds; ``explained`` the
    component's share of the total variance. ``identity_error`` tells how far the
    whitened vectors' own covariance, measured over all of them, is from the identity.

    Vectors that are NULL or hold a NULL take no part, nor do those of another
    length than most have (of equally many, the longest). Directions in which
    vectors don't differ have no component, so equal vectors give no rows.
    Repeated rows count, and come back, as often as they occur.
    """
    whole = vectors.where(F.forall("vector", lambda x: x.isNotNull())).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<bigint>").alias("vector"))
    commonest = whole.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    whole = whole.where(F.size("vector") == (commonest.length if commonest else 0))
    schema = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    fit = fit_whitening(whole) if commonest else None
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    size = min(most, len(fit.variances))

    def covariance(x: np.ndarray) -> np.ndarray:
        turned = fit.apply(x, size)
        return turned.T @ turned

    spread = _added(whole, covariance, "double").reshape(size, size) / fit.rows
    error = float(np.abs(spread - np.eye(size)).max())
    explained = fit.variances[:size] / fit.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = as_matrix(batch.column(1)), batch.num_rows
            if not rows:
                continue
            apart = fit.deviations(x)
            beyond = (apart.astype(np.float64) ** 2).sum(1) >= 2.0 ** 63
            columns = [batch.column(0).take(pa.array(np.repeat(np.arange(rows), size))),
                       np.tile(np.arange(1, size + 1, dtype=np.int32), rows), np.full(rows * size, fit.rows),
                       pa.array(np.repeat((apart ** 2).sum(1), size), mask=np.repeat(beyond, size)),
                       fit.apply(x, size).ravel(), np.tile(explained, rows), np.full(rows * size, error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                             [part.split()[0] for part in schema.split(", ")])

    return whole.mapInArrow(run, schema)
