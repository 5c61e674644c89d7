"""Whitening of vectors: rotated and scaled so that their covariance is the identity.

Each component becomes a whole number of steps. The sums of all products of two dimensions then are
exact: every bit of a dimension is packed over many rows into words, and the number of ones in the
bitwise AND of two such planes, times both bits' values, adds up to the product. They are centred as
whole numbers too, so that nothing cancels, before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Context

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM_SCHEMA = "place int, total decimal(38,0)"
WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double,"
                   " explained double")
MOST_STEPS = 2.0**40
DIGITS = Context(prec=38)


@dataclass(frozen=True)
class Whitening:
    """``steps`` for a difference of 1; the number of fitted rows and their sums in steps; unit
    eigenvectors as rows, by falling variance, and these variances; and that of all dimensions."""

    steps: int
    rows: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float


def usable_vectors(vectors: DataFrame, steps: int, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) without vectors that are null, empty or shorter than the
    longest ones, or that hold null, non-finite or enormous components (2**40 steps or more). Rows
    may repeat and may lack an id."""
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"),
                          vectors[vector_column].cast("array<double>").alias("vector"))
    rows = rows.where(f"size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x)"
                      f" and abs(x) < {MOST_STEPS / steps}D)")
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == F.lit(longest))


def fit(usable: DataFrame, steps: int, most: int) -> Whitening | None:
    """Learns from all rows; at most ``most`` axes, without those of no variance. None without rows."""
    sums = usable.select("vector").mapInArrow(_product_sums(steps), SUM_SCHEMA)
    rows = sums.groupBy("place").agg(F.sum("total").cast("decimal(38,0)")).collect()
    if not rows:
        return None
    size = int(np.sqrt(len(rows)))
    products = np.zeros(size * size, object)
    for place, total in rows:
        products[place] = int(total)
    products = products.reshape(size, size)
    count, sums = products[0, 0], products[0, 1:]
    scatter = count * products[1:, 1:] - np.outer(sums, sums)  # the covariance times count**2
    covariance = (scatter / count**2).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:most], axes.T[::-1][:most]
    some = variances > max(variances[0], 0) * size * 4 * np.finfo(float).eps
    return Whitening(steps, count, [*sums], axes[some], variances[some], float(np.trace(covariance)))


def whiten(usable: DataFrame, fitted: Whitening) -> DataFrame:
    """One row for each vector and axis (``component``, from 1): the vector's place on the axis
    (``whitened``) and the share of all variance that the axis explains.

    ``n`` is the number of fitted rows; ``deviation`` is the squared distance of ``n`` times the
    vector from the sum of all, in steps, exactly (null beyond 38 digits).
    """
    return usable.mapInArrow(_whitener(fitted), WHITENED_SCHEMA)


def identity_error(usable: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = 0.0
        for batch in batches:
            placed = _with_ones(_projected(in_steps(batch.column("vector"), fitted.steps), fitted))
            products = products + placed.T @ placed
        if np.ndim(products):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(products.size), pa.int32()), pa.array(products.reshape(-1))],
                names=["place", "total"])

    rows = usable.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total"))
    size = len(fitted.axes) + 1
    products = np.zeros(size * size)
    for place, total in rows.collect():
        products[place] = total
    products = products.reshape(size, size) / fitted.rows
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def in_steps(vectors: pa.Array, steps: int) -> np.ndarray:
    """Vectors of one length as a matrix of whole steps."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * steps).astype(np.int64).reshape(len(vectors), -1)


def _with_ones(rows: np.ndarray) -> np.ndarray:
    """With a first column of ones, so that products with it are sums, and its square the count."""
    return np.concatenate([np.ones((len(rows), 1), rows.dtype), rows], axis=1)


def products_by_bits(columns: np.ndarray) -> np.ndarray:
    """Sums of the products of every two columns of whole numbers, as Python integers."""
    least = columns.min(0)
    shifted = (columns - least).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([shifted >> np.uint64(bit) & np.uint64(1) for bit in range(bits)], axis=2)
    packed = np.packbits(planes.astype(np.uint8).reshape(len(columns), -1), axis=0).T
    packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).copy().view(np.uint64)
    shared = np.empty((len(packed), len(packed)), np.int64)
    for row, plane in enumerate(packed):
        shared[row, row:] = np.bitwise_count(packed[row:] & plane).sum(1, dtype=np.int64)
        shared[row:, row] = shared[row, row:]
    width = columns.shape[1]
    shared = shared.reshape(width, bits, width, bits)
    products = sum(shared[:, a, :, b].astype(object) << a + b for a in range(bits) for b in range(bits))

    shift, sums = least.astype(object), shifted.astype(object).sum(0)
    shifts = np.outer(shift, sums)
    return products + shifts + shifts.T + len(columns) * np.outer(shift, shift)


def _product_sums(steps: int) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = None
        for batch in batches:
            if batch.num_rows:
                own = products_by_bits(_with_ones(in_steps(batch.column("vector"), steps)))
                products = own if products is None else products + own
        if products is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(products.size), pa.int32()), _decimals(products.reshape(-1))],
                names=["place", "total"])
    return add


def _decimals(numbers: np.ndarray) -> pa.Array:
    """Whole numbers with up to 38 digits; null for longer ones."""
    return pa.array([DIGITS.create_decimal(int(x)) if abs(x) < 10**38 else None for x in numbers],
                    pa.decimal128(38, 0))


def _projected(rows: np.ndarray, fitted: Whitening) -> np.ndarray:
    mean = np.array([total / fitted.rows for total in fitted.sums])
    return (rows - mean) @ fitted.axes.T / np.sqrt(fitted.variances)


def _deviations(rows: np.ndarray, fitted: Whitening) -> pa.Array:
    sums = np.array(fitted.sums, object)
    farthest = max(np.abs(fitted.rows * edge.astype(object) - sums).max()
                   for edge in (rows.min(0), rows.max(0)))
    if rows.shape[1] * farthest**2 < 2**63 and fitted.rows * int(np.abs(rows).max()) < 2**63:
        away = fitted.rows * rows - sums.astype(np.int64)
        return pa.array(np.square(away).sum(1)).cast(pa.decimal128(38, 0))
    return _decimals(np.square(fitted.rows * rows.astype(object) - sums).sum(1))


def _whitener(fitted: Whitening) -> Callable:
    axes, explained = len(fitted.axes), fitted.variances / fitted.total if fitted.total else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not axes:
                continue
            rows, each = in_steps(batch.column("vector"), fitted.steps), np.arange(batch.num_rows)
            each = pa.array(np.repeat(each, axes))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, axes + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), fitted.rows)), _deviations(rows, fitted).take(each),
                pa.array(_projected(rows, fitted).reshape(-1)),
                pa.array(np.tile(explained, batch.num_rows))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained"])
    return place
