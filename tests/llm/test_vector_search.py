"""Vector search against computing all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.vector_search import nearest


def _exact(vectors: dict[int, np.ndarray], k: int, every: int) -> dict[int, list[int]]:
    ids = np.array([*vectors])
    matrix = np.array([*vectors.values()], np.float64)
    found = {}
    for query in ids[ids % every == 0]:
        scores = matrix @ vectors[query].astype(np.float64)
        order = np.lexsort((ids, -scores))
        found[int(query)] = [int(ids[i]) for i in order if ids[i] != query][:k]
    return found


def _found(df) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for row in df.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row["rank"] == len(found[row.query_id])
    return found


@pytest.fixture(scope="module")
def vectors() -> dict[int, np.ndarray]:
    dice = np.random.default_rng(4)
    centres = dice.normal(size=(20, 24))
    rows = centres[dice.integers(20, size=3000)] + dice.normal(size=(3000, 24)) * 0.6
    rows[500:900] = rows[500]  # many copies of one vector
    return {i: row.astype(np.float32) for i, row in enumerate(rows)}


def _table(spark, vectors):
    rows = [(i, row.tolist(), 3) for i, row in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int").repartition(3)


def test_equals_all_products(spark, vectors):
    found = _found(nearest(_table(spark, vectors), F.col("vec_id") % 20 == 0, 20))
    assert found == _exact(vectors, 20, 20)


def test_one_vector_much_longer_than_the_rest(spark):
    uneven = dict(enumerate(np.random.default_rng(5).normal(size=(3000, 50)).astype(np.float32)))
    uneven[7] *= 100
    found = _found(nearest(_table(spark, uneven), F.col("vec_id") % 20 == 0, 20))
    assert found == _exact(uneven, 20, 20)


def test_parts_of_vectors_and_queries(spark, vectors):
    few = {i: vectors[i] for i in range(400, 700)}
    found = nearest(_table(spark, few), F.col("vec_id") % 5 == 0, 7, part_rows=9)
    assert _found(found) == _exact(few, 7, 5)


def test_unusable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (20, [1.0, 2.0]), (21, [1.0, 2.0]), (22, []), (23, [-1.0, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, F.col("vec_id") % 20 == 0, 20)
    assert _found(found) == {0: [20, 21, 23], 20: [0, 21, 23]}
    assert {r.score for r in found.where("vec_id = 21").collect()} == {5.0}
    assert nearest(table.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0
