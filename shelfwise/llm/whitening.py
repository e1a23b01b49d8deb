"""Whitening of embeddings: their leading principal components, each scaled to unit spread.

Spark gathers the covariance of the distinct vectors; its size depends on the
vectors' length alone. The leading eigenvalues are then found by slicing the
spectrum: a symmetric LDLᵀ factorisation of the covariance minus a shift has
as many positive pivots as there are eigenvalues above the shift. Halving
intervals by these counts isolates one eigenvalue after another, Rayleigh
quotient iteration converges to it, and two more counts certify its number.

Vectors are taken as whole numbers, ``floor(scale * entry)``, so that sums and
the test for equal vectors are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.common import fresh_folder, store_table
from shelfwise.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
#: A 1 by 1 pivot must reach this share of the largest entry, else a 2 by 2 one is taken; it keeps the factors small.
PIVOT_SHARE = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, from the pivots of an LDLᵀ factorisation."""
    rest = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(rest):
        sizes = np.abs(rest)
        i, j = divmod(int(sizes.argmax()), len(rest))
        k = int(sizes.diagonal().argmax())
        if sizes[i, j] == 0:
            break
        if sizes[k, k] >= PIVOT_SHARE * sizes[i, j]:
            pivot = [k]
            count += int(rest[k, k] > 0)
        else:
            pivot = [i, j]  # its determinant is negative: one eigenvalue on each side
            count += 1
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
        rest = (rest + rest.T) / 2
    return count


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: list[np.ndarray], slack: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector, at right angles to those ``found``."""

    def solved(at: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - at * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (at + slack) * np.eye(len(matrix)), vector)
        for _ in range(2):
            for other in found:
                vector = vector - (vector @ other) * other
            vector = vector / np.linalg.norm(vector)
        return vector

    vector = np.random.default_rng(1).standard_normal(len(matrix))
    for _ in range(3):
        vector = solved(shift, vector)
    for _ in range(20):
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= slack / 8:
            break
        vector = solved(value, vector)
    vector = vector * np.sign(vector[np.abs(vector).argmax()])
    return float(vector @ matrix @ vector), vector


def leading_components(covariance: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get eigenvectors at right angles. Directions without
    spread have no component, so there may be fewer than ``most``.
    """
    top = float(np.abs(covariance).sum(axis=1).max(initial=0)) * 1.001
    slack = top * len(covariance) * 1e-15
    values, vectors = [], []
    spread = eigenvalues_above(covariance, slack) if top else 0
    for number in range(1, min(most, spread) + 1):
        low, high, above_low, above_high = slack, top, spread, 0
        while True:
            narrow = high - low <= slack
            if narrow or above_low == number and above_high == number - 1:
                value, vector = rayleigh_iteration(covariance, (low + high) / 2, vectors, slack)
                if low < value < high or narrow:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(covariance, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        margin = 2 * slack
        if not eigenvalues_above(covariance, value + margin) < number <= eigenvalues_above(covariance, value - margin):
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(covariance))


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the distinct vectors: their number, sums and leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float


def whole_vectors(table: DataFrame, id_column: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``x``, the vector in whole numbers, of rows whose vector is finite and without NULLs."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    named = table.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(finite)
    return named.select("id", F.transform("v", lambda c: F.floor(c * scale).cast("long")).alias("x"))


def rows_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(parts: DataFrame) -> np.ndarray:
    """Sum, place by place, of the arrays in the column ``part``."""
    places = parts.select(F.posexplode("part").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    return places.orderBy("place").toArrow()["value"].to_numpy()


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table's distinct ``x``; None for an empty table.

    Two passes over the written distinct vectors give exact sums and then the
    products of centred vectors. All vectors must have one length.
    """
    spark = vectors.sparkSession
    distinct = store_table(vectors.select("x").distinct(), f"{fresh_folder(spark, 'whitening')}/distinct")
    n, shortest, length = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not length:
        return None
    if shortest != length:
        raise ValueError(f"vectors have lengths from {shortest} to {length}")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((rows_of(b.column(0)).sum(axis=0) for b in batches), np.zeros(length, np.int64))
        yield pa.record_batch([pa.array([total])], names=["part"])

    sums = summed(distinct.mapInArrow(add, "part array<long>"))
    mean = sums / n
    upper = np.triu_indices(length)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            centred = rows_of(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.record_batch([pa.array([total[upper]])], names=["part"])

    covariance = np.zeros((length, length))
    covariance[upper] = summed(distinct.mapInArrow(multiply, "part array<double>")) / n
    covariance = np.triu(covariance) + np.triu(covariance, 1).T
    values, components = leading_components(covariance, most)
    scaled = components / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, values, components, float(np.trace(covariance)), float(error))


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_vectors(
    table: DataFrame, id_column: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS
) -> DataFrame:
    """Per row and leading component: the row's whitened coordinate, and how far the whitening can be trusted.

    ``n`` counts the distinct vectors, ``deviation`` is the exact squared
    distance of n times the row from their sum (NULL where a long cannot hold
    it), ``explained`` the component's share of all spread, and
    ``identity_error`` the largest deviation of the whitened covariance from
    the identity. Rows whose vector is NULL or holds NULL or non-finite
    entries are left out; repeated rows each get their coordinates; a table
    without usable vectors, or whose vectors are all equal, gives no rows.
    Vectors of different lengths are an error.
    """
    usable = whole_vectors(table, id_column, vector)
    fitted = fit_whitening(usable, most)
    kind = dict(table.dtypes)[id_column]
    schema = f"{id_column} {kind}, {WHITENED}"
    if fitted is None or not len(fitted.values):
        return table.sparkSession.createDataFrame([], schema)
    count = len(fitted.values)
    scaled = (fitted.vectors / np.sqrt(fitted.values)[:, None]).T
    mean = fitted.sums / fitted.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch.column(1))
            centred = x - mean
            # Whole-number arithmetic wraps around, so it is exact wherever the result itself fits.
            deviation = ((fitted.n * x - fitted.sums) ** 2).sum(axis=1)
            fits = (centred**2).sum(axis=1) * float(fitted.n) ** 2 < 2.0**63 * (1 - 1e-9)
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), fitted.n)),
                    pa.array(deviation[rows], mask=~fits[rows]),
                    pa.array((centred @ scaled).ravel()),
                    pa.array(np.tile(fitted.values / fitted.total, len(x))),
                    pa.array(np.full(len(rows), fitted.identity_error)),
                ],
                names=[id_column, *(field.split()[0] for field in WHITENED.split(", "))],
            )

    return usable.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Leading whitened coordinates of every embedding, for comparing texts without the directions all of them share."""
    return whitened_vectors(read_table(spark, base, "embeddings"))
