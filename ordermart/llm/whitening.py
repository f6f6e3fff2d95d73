"""Embedding whitening: project vectors on their main axes, each with variance one.

* **Moments:** two passes over the vectors give the sum of each dimension and the
  products of the centred values.  Values are fixed-point integers, so both are
  exact and do not depend on how the rows are spread over tasks.  What reaches the
  driver is one number for each pair of dimensions, however many vectors there are.
* **Axes:** the covariance is split again and again.  The orthogonal factor of the
  covariance less a shift (found by dynamically weighted Halley steps) tells the
  directions with more variance than the shift from those with less; each side is
  then split on its own, down to single directions.
* **Whitening:** every task gets the few axes asked for and projects its rows.

Vectors that are NULL or hold a NULL, NaN or infinite entry are left out.  Shorter
vectors count as if zeros followed.  Entries are held within 2**40.  A direction
without any variance has a NULL coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.frames import empty
from ordermart.workspace import materialize

COMPONENTS = 8
#: Steps per unit of the fixed-point values, and the value that stands for zero.
STEPS, ZERO = 1024, 100_000

_EPS = np.finfo(float).eps
_LONG = 2**63


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 or -1."""
    x = matrix / np.linalg.norm(matrix)
    least = _EPS / 4
    eye = np.eye(len(x))
    while least < 1 - 4 * _EPS:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[: len(x)] @ q[len(x) :].T
        x = (x + x.T) / 2
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
    return x


def main_axes(matrix: np.ndarray, wanted: int, noise: float | None = None) -> np.ndarray:
    """Unit eigenvectors (columns) of a symmetric matrix for its largest eigenvalues, largest first."""
    size = len(matrix)
    if noise is None:
        noise = 8 * _EPS * np.linalg.norm(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if size == 1 or spread <= noise:
        return np.eye(size)[:, :wanted]
    # Eigenvalues lie on both sides of any shift this close to their mean; one that hits an eigenvalue gives no projector.
    for step in (0, 1, -1, 2, -2, 3, -3):
        shift = mean + step * spread / (4 * np.sqrt(size))
        projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        if np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    above = min(max(round(np.trace(projector)), 1), size - 1)
    start = np.random.default_rng(size).standard_normal((size, above))
    for _ in range(3):
        start, _ = np.linalg.qr(projector @ start)
    basis, _ = np.linalg.qr(start, mode="complete")
    found = []
    for side in (basis[:, :above], basis[:, above:]):
        if wanted > 0:
            part = side.T @ matrix @ side
            found.append(side @ main_axes((part + part.T) / 2, wanted, noise))
            wanted -= side.shape[1]
    return np.hstack(found)


def fixed_point(vector: Column) -> Column:
    """The vector as integers, ``STEPS`` to the unit and ``ZERO`` for zero; NULL if an entry is no number."""
    number = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    limit = float(2**40)
    scaled = F.transform(
        vector, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(limit)), F.lit(-limit)) * STEPS) + ZERO
    )
    return F.when(number, scaled)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Fixed-point vectors as rows of values around zero; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0))
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False) - ZERO
    return rows


def _widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def _exact(rows: np.ndarray, factor: int, limit: int) -> np.ndarray:
    """``rows`` as floats or integers where a sum of squares stays below ``limit``, else as unbounded integers."""
    most = int(np.abs(rows).max(initial=0)) * factor
    return rows if most * most * max(rows.shape) < limit else rows.astype(object)


def vector_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors, and the exact sum of each dimension around zero."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(0, object)
        for batch in batches:
            rows = _matrix(batch.column(0))
            own = rows.sum(axis=0).astype(object)
            width = max(len(own), len(total))
            total = np.pad(total, (0, width - len(total))) + np.pad(own, (0, width - len(own)))
            count += len(rows)
        values = [Decimal(int(v)) for v in (count, *total)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, len(total)), pa.int32()), pa.array(values, pa.decimal128(38))], names=["dimension", "total"]
        )

    sums = vectors.mapInArrow(add, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").alias("total"))
    found = [int(row["total"]) for row in sums.orderBy("dimension").collect()]
    return (found[0], found[1:]) if found else (0, [])


def covariance(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """Covariance of the vectors with divisor ``count``, from exact products of centred values."""
    width = len(sums)
    centre = [(2 * total + count) // (2 * count) for total in sums]
    lower = np.tril_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lower[0]), object)
        for batch in batches:
            rows = _widened(_matrix(batch.column(0)), width) - np.array(centre, np.int64)
            rows = _exact(rows, 1, 2**53)
            rows = rows if rows.dtype == object else rows.astype(float)
            total = total + np.array([int(v) for v in (rows.T @ rows)[lower]], object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lower[0], pa.int32()), pa.array(lower[1], pa.int32()), pa.array([Decimal(int(v)) for v in total], pa.decimal128(38))],
            names=["i", "j", "product"],
        )

    products = vectors.mapInArrow(multiply, "i int, j int, product decimal(38,0)").groupBy("i", "j").agg(F.sum("product").alias("product"))
    rest = [total - count * middle for total, middle in zip(sums, centre)]
    matrix = np.zeros((width, width))
    for i, j, product in products.collect():
        # What rounding the centre to whole steps left over is taken off exactly.
        matrix[i, j] = matrix[j, i] = (count * int(product) - rest[i] * rest[j]) / count**2
    return matrix


def project(
    rows: DataFrame, keys: list[str], vector: str, count: int, sums: list[int], axes: np.ndarray, scales: np.ndarray
) -> DataFrame:
    """``keys`` with ``deviation``, ``distance`` and ``coordinates`` of every row.

    ``deviation`` is the exact sum of squares of ``count * value - sum``, NULL where
    that is beyond a long; ``distance`` is the same as a squared distance from the mean.
    """
    width = len(sums)
    total = np.array(sums, object)
    mean = np.array([s / count for s in sums])
    centre = np.array([s // count for s in sums], object)
    weights = axes / np.where(scales > 0, scales, np.nan)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _widened(_matrix(batch.column(len(keys))), width)
            near = _exact(held - centre.astype(np.int64), count, _LONG // 8)
            away = near * count - (total - centre * count).astype(near.dtype)
            squares = [int(v) for v in (away * away).sum(axis=1)]
            coordinates = (held - mean) @ weights
            flat = pa.array(coordinates.ravel(), mask=np.isnan(coordinates.ravel()))
            lists = pa.ListArray.from_arrays(np.arange(0, coordinates.size + 1, axes.shape[1], dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(i) for i in range(len(keys))],
                    pa.array([v if v < _LONG else None for v in squares], pa.int64()),
                    pa.array([v / count**2 for v in squares], pa.float64()),
                    lists,
                ],
                names=[*keys, "deviation", "distance", "coordinates"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)
    schema = f"{kept}, deviation long, distance double, coordinates array<double>"
    return rows.select(*keys, vector).mapInArrow(whiten, schema)


def whiteness_error(rows: DataFrame, coordinates: str, used: list[int]) -> float:
    """Largest difference between the covariance of the coordinates and the identity, over those ``used``."""
    if not used:
        return 0.0
    at = {i: F.get(coordinates, F.lit(i)) for i in used}
    errors = [F.abs(F.covar_pop(at[i], at[j]) - float(i == j)) for i in used for j in used if j <= i]
    return max(rows.agg(*errors).first())


def whitened_embeddings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coordinates of every embedding on the main axes of all embeddings, one row for each axis.

    All vectors are fitted, none is sampled.  Repeated ids keep a set of rows each.
    ``explained`` is the axis' share of the whole variance, 0 if there is none.
    """
    table = spark.read.parquet(f"{raw_dir}/embeddings.parquet")
    vectors = table.select("vec_id", fixed_point(F.col("embedding")).alias("vector")).where(F.col("vector").isNotNull())
    count, sums = vector_sums(vectors.select("vector"))
    key = table.schema["vec_id"].dataType.simpleString()
    if not sums:
        schema = f"vec_id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double, distance double"
        return empty(spark, schema)

    matrix = covariance(vectors.select("vector"), count, sums)
    axes = main_axes(matrix, min(COMPONENTS, len(sums)))
    variances = np.einsum("ij,ik,kj->j", axes, matrix, axes)
    variances[variances <= len(sums) * _EPS * np.trace(matrix)] = 0
    placed = materialize(project(vectors, ["vec_id"], "vector", count, sums, axes, np.sqrt(variances)), "whitened")
    error = whiteness_error(placed, "coordinates", [int(i) for i in np.flatnonzero(variances)])

    explained = F.lit([float(v) for v in variances / max(np.trace(matrix), np.finfo(float).tiny)])
    return placed.select("vec_id", "deviation", "distance", F.posexplode("coordinates").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
        "distance",
    )
