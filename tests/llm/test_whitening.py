"""Whitening against exact sums of products and a plain eigenvalue computation."""

from __future__ import annotations

import numpy as np

from starloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened double"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 5, 0.5) for i, v in vectors], SCHEMA).repartition(3)


def _whitened(table, most=32):
    usable = whitening.usable_vectors(table, 64)
    fitted = whitening.fit(usable, 64, most)
    return whitening.whiten(usable, fitted).collect(), whitening.identity_error(usable, fitted)


def test_equals_plain_computation(spark):
    dice = np.random.default_rng(2)
    vectors = (dice.normal(size=(700, 12)) @ dice.normal(size=(12, 12)) + 3).astype(np.float32)
    vectors[50:90] = vectors[50]  # repeated rows
    rows, error = _whitened(_table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), 5)
    assert error < 1e-9 and len(rows) == 700 * 5

    steps = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    variances, axes = np.linalg.eigh(np.cov(steps.T.astype(float), bias=True))
    far = np.square(len(steps) * steps - steps.sum(0)).sum(1)
    for row in rows:
        variance = variances[-row.component]
        expected = (steps[row.vec_id] - steps.mean(0)) @ axes[:, -row.component] / np.sqrt(variance)
        assert abs(abs(row.whitened) - abs(expected)) < 1e-6
        assert abs(row.explained - variance / variances.sum()) < 1e-9
        assert (row.n, int(row.deviation)) == (700, far[row.vec_id])


def test_products_by_bits():
    columns = np.random.default_rng(1).integers(-5000, 3000, size=(131, 7))
    columns[:, 3], columns[5, 2] = -7, 2**40
    exact = columns.astype(object)
    assert (whitening.products_by_bits(columns) == exact.T @ exact).all()


def test_unusable_vectors_and_axes_without_variance(spark):
    vectors = [(0, [1.0, 2.0, 3.0]), (1, None), (2, [0.0, None, 1.0]), (3, [float("nan"), 1.0, 2.0]),
               (4, [float("inf"), 1.0, 2.0]), (5, []), (6, [1.0]), (None, [2.0, 2.0, -1.0]),
               (8, [0.0, 2.0, 1.0]), (8, [0.0, 2.0, 1.0]), (9, [3e38, 0.0, 0.0])]
    rows, error = _whitened(_table(spark, vectors))
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.component) for r in rows) == sorted(
        (i, axis) for i in (-1, 0, 8, 8) for axis in (1, 2))
    assert error < 1e-9 and {r.n for r in rows} == {4}


def test_far_vectors(spark):
    """Squares that need more than 64 bits."""
    rows, error = _whitened(_table(spark, [(0, [1e9, 0.0]), (1, [-1e9, 1.0]), (2, [5e8, 7.0])]))
    steps = [[64 * 10**9, 0], [-64 * 10**9, 64], [32 * 10**9, 448]]
    sums = [sum(x) for x in zip(*steps)]
    exact = [sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for row in steps]
    assert {r.vec_id: int(r.deviation) for r in rows} == dict(enumerate(exact))


def test_no_vectors_and_equal_vectors(spark):
    usable = whitening.usable_vectors(_table(spark, [(1, None)]), 64)
    assert whitening.fit(usable, 64, 32) is None
    assert _whitened(_table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])) == ([], 0)
