"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first put on a fixed-point grid, so that counts, sums and distances
from the mean are exact whole numbers.  Each task centres its vectors on the
exact mean before it multiplies them; Spark adds up the scatter matrices.  Only
matrices as wide as a vector reach the driver.  There, a pivoted Cholesky
factor of the covariance is rotated column by column (one-sided Jacobi) until
its columns are orthogonal: their squared norms are the eigenvalues, and the
normalised columns are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text import read_documents

SCALE = 64
OFFSET = 1_000_000
LARGEST_ENTRY = 2.0**56
SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """What tasks need to whiten a vector: mean = shift + rest / count, by dimension."""

    count: int
    shift: np.ndarray
    rest: np.ndarray
    projection: np.ndarray
    explained: np.ndarray


def usable_vectors(vectors: DataFrame, id_column: str, column: str) -> tuple[DataFrame, int]:
    """Ids and vectors fit for whitening, and their length.

    Null vectors go, and so do those with a null, non-finite or immense entry
    (from 2**56 on) and those that are not as long as most (the longer length
    among equals).
    """
    sound = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("vector")).where(
        F.forall("vector", lambda entry: entry.isNotNull() & (F.abs(entry) < LARGEST_ENTRY)) & (F.size("vector") > 0)
    )
    lengths = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    length = most["length"] if most else 0
    return sound.where(F.size("vector") == length), length


def fixed_points(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries.reshape(-1, length)).astype(np.int64) + OFFSET


def exact_sums(vectors: DataFrame, length: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(length, dtype=object)
        for batch in batches:
            points = fixed_points(batch, length)
            count += len(points)
            # Two halves, so that no sum of a batch leaves 64 bits.
            sums += (points >> 24).sum(axis=0).astype(object) * 2**24 + (points & (2**24 - 1)).sum(axis=0)
        totals = [Decimal(int(total)) for total in [count, *sums]]
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, length), pa.int32()), pa.array(totals, pa.decimal128(38, 0))], names=["dimension", "total"])

    rows = vectors.mapInArrow(add, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").alias("total")).collect()
    totals = {row["dimension"]: int(row["total"]) for row in rows}
    return totals[-1], [totals[i] for i in range(length)]


def scatter(vectors: DataFrame, length: int, width: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of ``centred`` vectors, which have ``width`` entries."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            values = centred(fixed_points(batch, length))
            products += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(products.ravel())], names=["cell", "product"])

    cells = vectors.mapInArrow(multiply, "cell int, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    products = np.zeros(width * width)
    for cell, product in cells.collect():
        products[cell] = product
    return products.reshape(width, width)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == matrix`` and as many columns as the matrix has rank.

    The largest remaining variance comes first; with rows in that order the factor is triangular.
    """
    size = len(matrix)
    factor, order, left = np.zeros((size, size)), np.arange(size), matrix.diagonal().copy()
    least = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        largest = k + int(np.argmax(left[order[k:]]))
        order[[k, largest]] = order[[largest, k]]
        pivot, rest = order[k], order[k + 1 :]
        if left[pivot] <= least:
            return factor[:, :k]
        factor[pivot, k] = np.sqrt(left[pivot])
        factor[rest, k] = (matrix[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal.

    Each turn rotates pairs that share no column at once; in a sweep every column meets every other.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))  # a column of zeros is never rotated
    half, players = columns.shape[1] // 2, np.arange(columns.shape[1])
    smallest = np.finfo(float).eps * max(1, len(factor)) ** 0.5
    for _ in range(SWEEPS):
        rotated = False
        for _ in range(2 * half - 1):
            first, second = players[:half], players[half:][::-1]
            a, b = columns[:, first], columns[:, second]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > smallest * np.sqrt(aa * bb)
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, first], columns[:, second] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            players[1:] = np.roll(players[1:], 1)
            rotated |= bool(turn.any())
        if not rotated:
            break
    return columns[:, : factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


def fit(vectors: DataFrame, length: int, components: int) -> Whitening:
    """Learn the whitening of all ``vectors``."""
    count, sums = exact_sums(vectors, length)
    shift = np.array([total // count for total in sums], dtype=np.int64)
    rest = np.array([total % count for total in sums], dtype=object)
    fraction = np.array([value / count for value in rest])
    covariance = scatter(vectors, length, length, lambda points: (points - shift) - fraction) / count
    values, axes = principal_components(covariance)
    values, axes = values[:components], axes[:, :components]
    return Whitening(count, shift, rest, axes / np.sqrt(values), values / covariance.trace())


def project(points: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened vectors, as rows."""
    return ((points - model.shift) - (model.rest / model.count).astype(np.float64)) @ model.projection


def deviations(points: np.ndarray, model: Whitening) -> list[int]:
    """Exact squared distances of ``count * point`` from the sum of all points."""
    moved, n = points - model.shift, model.count
    largest = int(np.abs(moved).max(initial=0))
    kind = np.int64 if moved.shape[1] * largest * max(largest, n) < 2**63 else object
    moved, rest = moved.astype(kind), model.rest.astype(kind)
    squares, products = (moved * moved).sum(axis=1), (moved * rest).sum(axis=1)
    constant = sum(value * value for value in model.rest)
    return [n * n * int(square) - 2 * n * int(product) + constant for square, product in zip(squares, products)]


def whiten(vectors: DataFrame, id_column: str, column: str, components: int = 32) -> DataFrame:
    """Whitened ``components`` of every usable vector, one row per vector and component.

    Columns: the id, ``component`` (from 1, by falling eigenvalue), ``n`` (number
    of vectors), ``deviation`` (exact squared distance of n times the vector from
    the sum of all), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (largest difference between the covariance of the whitened
    vectors, measured over all of them, and the identity).  There are fewer
    components where vectors are shorter or vary in fewer directions, and no rows
    without usable vectors or when all are equal; see ``usable_vectors`` for those
    left out.  Repeated rows count each, and other columns are ignored.
    """
    usable, length = usable_vectors(vectors, id_column, column)
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n long, deviation decimal(38,0), whitened array<double>"
    explained, error = np.zeros(0), 0.0
    model = None
    if length:
        model = fit(usable, length, components)
        explained = model.explained
        # Whitened vectors are centred, as each was centred on the exact mean.
        found = scatter(usable, length, len(explained), lambda points: project(points, model)) / model.count
        error = float(np.abs(found - np.eye(len(explained))).max(initial=0))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = fixed_points(batch, length)
            whitened = project(points, model)
            exact = pa.array([Decimal(value) for value in deviations(points, model)], pa.decimal128(38, 0))
            ends = pa.array(np.arange(len(points) + 1, dtype=np.int32) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(points), model.count)), exact, pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                names=["id", "n", "deviation", "whitened"],
            )

    rows = usable.mapInArrow(transform, schema).select("id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*map(F.lit, explained.tolist())) if len(explained) else F.lit(None).cast("array<double>")
    return rows.select(
        F.col("id").alias(id_column),
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings of a folder; a deviation beyond 64 bits becomes null."""
    rows = whiten(read_documents(spark, folder, "embeddings"), "vec_id", "embedding")
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
