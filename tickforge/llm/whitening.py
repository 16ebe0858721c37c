"""Whitening of embeddings: principal components of unit variance.

The components are eigenvectors of the vectors' covariance.  The FEAST method finds
them: solving shifted systems at complex points around an interval and summing the
solutions projects a few trial vectors onto the eigenvectors whose eigenvalues lie inside.
The Rayleigh-Ritz step extracts these, and counts of eigenvalues above the interval's
lower end (from the inertia of the shifted matrix) prove that none is missed.  Spark sums
the covariance from all vectors; only matrices of the vectors' width reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.sources.tables import materialize

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
QUADRATURE_POINTS = 8
MOST_ROUNDS = 60
LARGEST = (1 << 63) - 1


def whole_vectors(df: DataFrame, id_col: str, vector: str, scale: int, offset: int) -> DataFrame:
    """``id, x``: floor(scale * c) + offset of each component, without unusable vectors."""
    doubled = F.col(vector).cast("array<double>")
    bad = F.exists(doubled, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(doubled, lambda c: F.floor(c * scale) + F.lit(offset).cast("long"))
    return df.where(~bad & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column(batch.schema.get_field_index("x")).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def column_sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each component, whatever their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, high, low = 0, np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in batches:
            x = _matrix(batch, width)
            rows, high, low = rows + len(x), high + (x >> 32).sum(0), low + (x & 0xFFFFFFFF).sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array([rows] * width), pa.array(high), pa.array(low)],
            ["at", "n", "high", "low"])

    parts = vectors.select("x").mapInArrow(run, "at int, n long, high long, low long")
    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("n", "high", "low")]
    found = parts.groupBy("at").agg(*exact).orderBy("at").collect()
    return int(found[0]["n"]) if found else 0, [(int(r["high"]) << 32) + int(r["low"]) for r in found]


class Centre:
    """The mean of whole vectors as a nearest whole vector and the exact rest."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.near = [(2 * s + n) // (2 * n) for s in sums]
        self.rest = [s - n * near for s, near in zip(sums, self.near)]

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array(self.near, np.int64)).astype(float) - np.array(self.rest, float) / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum of (n * x - sum) ** 2 over the components, exactly; null beyond a long."""
        y = x - np.array(self.near, np.int64)
        if (self.n * (float(np.abs(y).max(initial=0)) + 1)) ** 2 * x.shape[1] < LARGEST / 2:
            return pa.array(((self.n * y - np.array(self.rest, np.int64)) ** 2).sum(1))
        exact = [sum((self.n * int(a) - r) ** 2 for a, r in zip(row, self.rest)) for row in y]
        return pa.array([e if e <= LARGEST else None for e in exact], pa.int64())


def covariance(vectors: DataFrame, width: int, centre: Centre, projection: np.ndarray) -> np.ndarray:
    """The covariance (divisor n) of the centred vectors times ``projection``."""
    size = projection.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = centre.centred(_matrix(batch, width)) @ projection
            total += z.T @ z
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                         ["i", "j", "total"])

    products = vectors.select("x").mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total"))
    found = np.zeros((size, size))
    for i, j, total in products.collect():
        found[i, j] = found[j, i] = total / centre.n
    return found


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, by Householder reflections."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1 :, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[i + 1 :, i:] -= 2 * np.outer(v, v @ a[i + 1 :, i:])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    tiny = np.finfo(float).tiny
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - shift - b * b / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        count += pivot > 0
    return count


def _edges(holds, low: float, high: float, width: float) -> tuple[float, float]:
    """Bounds, ``width`` apart at most, of the point up to which ``holds`` is true."""
    while high - low > width:
        middle = (low + high) / 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low, high


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    width, total = len(matrix), float(np.trace(matrix))
    if total <= 0:
        return np.zeros(0), np.zeros((width, 0))
    unit = matrix / total
    diagonal, beside = tridiagonal(unit)
    noise = width * np.finfo(float).eps
    inside = min(wanted, count_above(diagonal, beside, noise))
    # The interval reaches a little beyond the wanted values and so takes in those that nearly equal the last one.
    _, top = _edges(lambda shift: count_above(diagonal, beside, shift) > 0, noise, 1 + noise, noise)
    _, least = _edges(lambda shift: count_above(diagonal, beside, shift) >= inside, noise, top, noise)
    margin = (top - least + least / 100) / 10
    low, high = max(least - margin, noise), top + margin
    inside = count_above(diagonal, beside, low)
    values, vectors = _inside(unit, low, high, inside)
    return values[:wanted] * total, vectors[:, :wanted]


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``count`` eigenpairs between ``low`` and ``high``, the largest first."""
    width, size = len(matrix), min(len(matrix), 2 * count + 8)
    points, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(0.5j * np.pi * (points + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    basis = np.random.default_rng(1).standard_normal((width, size))
    for _ in range(MOST_ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            shifted = (centre + radius * turn) * np.eye(width) - matrix
            projected += weight / 2 * (radius * turn * np.linalg.solve(shifted, basis.astype(complex))).real
        orthogonal = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(orthogonal.T @ matrix @ orthogonal)
        basis = orthogonal @ turned
        best = np.argsort(-values)[:count]
        errors = np.linalg.norm(matrix @ basis[:, best] - basis[:, best] * values[best], axis=0)
        if errors.max(initial=0) < 8 * np.finfo(float).eps * width**0.5 and (values > low).sum() == count:
            return values[best], basis[:, best]
    raise ArithmeticError(f"eigenvectors between {low} and {high} did not converge: error {errors.max()}")


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """One row per vector and component: ``id_col, component, n, deviation, whitened, explained, identity_error``.

    Vectors are taken as whole numbers, floor(scale * c) + offset.  Those that are null or
    empty or hold a null or non-finite entry are left out; widths that differ are an error.
    Components are numbered from 1 by falling variance; those without any variance are left
    out, so a single vector, or equal ones, gives no rows.  ``whitened`` is the centred
    vector's share of a component at unit variance, ``explained`` the component's share of all
    variance, ``deviation`` the exact sum of (n * x - sum) ** 2 (null beyond a long), and
    ``identity_error`` how far the covariance of the result is from the identity matrix.
    Rows that repeat an id each count; a null id stays.
    """
    usable = materialize(whole_vectors(vectors, id_col, vector, scale, offset), "whole_vectors")
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    id_type = usable.schema["id"].dataType.simpleString()
    widths = [r[0] for r in usable.select(F.size("x")).distinct().limit(2).collect()]
    if len(widths) > 1:
        raise ValueError(f"vectors differ in width: {sorted(widths)}")
    width = widths[0] if widths else 0
    n, sums = column_sums(usable, width) if width else (0, [])
    names = [id_col, *(part.split()[0] for part in schema.split(", "))]
    if not n:
        return usable.sparkSession.createDataFrame([], f"id {id_type}, {schema}").toDF(*names)
    centre = Centre(n, sums)
    spread = covariance(usable, width, centre, np.eye(width))
    values, found = largest_eigenpairs(spread, components)
    projection, explained, count = found / np.sqrt(values), values / np.trace(spread), len(values)
    error = float(np.abs(covariance(usable, width, centre, projection) - np.eye(count)).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            of_row = pa.array(np.repeat(np.arange(len(x)), count))
            rows = len(of_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of_row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(rows, n)), centre.deviations(x).take(of_row),
                 pa.array((centre.centred(x) @ projection).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(rows, error))], ["id", *names[1:]])

    return usable.mapInArrow(run, f"id {id_type}, {schema}").toDF(*names)
