"""The adaptive scan against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import adaptive_scan, vector_search
from starloom.llm.adaptive_scan import Listed, Scan, Space


def _pairs(found) -> dict[tuple[int, int], float]:
    return {(row.query_id, row.vec_id): row.score for row in found.collect()}


def _both(table, k=20, **settings):
    is_query = F.col("vec_id") % 20 == 0
    return (_pairs(adaptive_scan.nearest(table, is_query, k, Scan(**settings))),
            _pairs(vector_search.nearest(table, is_query, k)))


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(20, 24))
    rows = centres[dice.integers(20, size=3000)] + dice.normal(size=(3000, 24)) * 0.6
    rows[500:900] = rows[500]  # many copies of one vector
    return rows


def _table(spark, vectors):
    rows = [(i, row.tolist(), 3) for i, row in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, part int").repartition(3)


@pytest.mark.parametrize("part_rows", [50_000, 40])
def test_finds_nearly_all_neighbours(spark, vectors, part_rows):
    found, exact = _both(_table(spark, vectors), part_rows=part_rows)
    assert len(found) == len(exact) and len(found.keys() & exact) >= 0.95 * len(exact)
    assert all(abs(found[pair] - exact[pair]) < 1e-12 for pair in found.keys() & exact)


def test_all_lists_without_early_drops_find_all(spark, vectors):
    found, exact = _both(_table(spark, vectors[:1000]), probed=32, doubt=1e9)
    assert found == exact


def test_scattered_vectors_are_compared_in_bulk(monkeypatch):
    """Vectors without any clusters: nearly all pairs must be dropped by products of matrices."""
    singly, may_be_near = [], Listed._may_be_near

    def counted(*args):
        for rows, columns in may_be_near(*args):
            singly.append(len(rows))
            yield rows, columns

    monkeypatch.setattr(Listed, "_may_be_near", counted)
    vectors = np.random.default_rng(6).normal(size=(20_000, 64))
    listed = Listed(Space(vectors[:2000], np.sqrt(np.square(vectors).sum(1).max()), 8),
                    np.arange(len(vectors)), vectors, Scan())
    asked, near, _ = listed.nearest(np.arange(128), vectors[:128], 20)
    assert sum(singly) < 0.02 * 128 * len(vectors)
    exact = vectors[:128] @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    best = {(a, b) for a, own in enumerate(np.argsort(-exact, axis=1)[:, :20]) for b in own}
    assert len(near) == len(best) and len(best & set(zip(asked, near))) >= 0.95 * len(best)


def test_one_vector_much_longer_than_the_rest(spark):
    uneven = np.random.default_rng(5).normal(size=(2000, 50))
    uneven[7] *= 100
    found, exact = _both(_table(spark, uneven), probed=32)
    assert len(found) == len(exact) == 100 * 20


def test_unusable_and_repeated_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]),
            (4, [float("nan"), 1.0]), (None, [1.0, 2.0]), (20, [1.0, 2.0]), (21, [1.0, 2.0]), (22, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    expected = [(0, 1, 20), (0, 2, 21), (20, 1, 0), (20, 2, 0), (20, 3, 21)]
    for search in (adaptive_scan.nearest, vector_search.nearest):
        found = search(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
        assert [tuple(row)[:3] for row in found] == expected
        assert search(table.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0
