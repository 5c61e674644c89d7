"""Approximate nearest neighbours by inner product, with an adaptive scan of the dimensions.

Vectors are put into lists around centroids, and a query scans the lists nearest to it. One further
component makes all vectors equally long, so that the largest inner product is the smallest distance,
and a random rotation spreads every difference evenly over the dimensions. A list is then scanned in
blocks of columns: the distance over the columns so far predicts the whole one, and a candidate that
a hypothesis test finds farther than the query's k-th best so far is dropped early. What remains is
scored in double precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.vector_search import FOUND_SCHEMA, as_matrix, distinct_queries, usable_vectors

LISTED_SCHEMA = "part long, vec_id long, vector array<double>"
PLACED_AT_ONCE = 1_000
AT_ONCE = 128  # queries that are compared in one product of matrices
TILE_ROWS = 8_192  # vectors that are compared with them
FIRST_BOUND = 1_024  # vectors whose scores give the first bound
FEW = 8  # pairs are compared one by one when only one of so many is left
PAIRS_AT_ONCE = 50_000


@dataclass(frozen=True)
class Scan:
    """A query scans ``probed`` of ``lists`` lists, whose centroids are fitted to at most ``sample``
    vectors. ``columns`` is the width of a block. ``doubt`` is the width of the test in units of its
    standard error; larger values drop fewer near neighbours. A task scans about ``part_rows``
    vectors of a list at once."""

    lists: int = 32
    probed: int = 24
    sample: int = 20_000
    columns: int = 32
    doubt: float = 2.1
    part_rows: int = 50_000


def nearest(vectors: DataFrame, is_query: Column, k: int, scan: Scan = Scan(),
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` nearest vectors
    found. Which rows take part, and ties, are as in ``vector_search.nearest``, which finds all."""
    usable = usable_vectors(vectors, id_column, vector_column, is_query)
    squares = F.expr("aggregate(vector, 0D, (sum, x) -> sum + x * x)")
    longest = usable.agg(F.max(squares)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(scan.sample).select("vector")
    space = Space(np.array(chosen.toArrow()["vector"].to_pylist()), float(np.sqrt(longest)), scan.lists)

    listed = usable.select("vec_id", "vector").mapInArrow(_lister(space, None), LISTED_SCHEMA)
    sizes = listed.groupBy("part").count().collect()  # one row for each list
    parts = F.create_map(*(F.lit(x).cast("long") for row in sizes
                           for x in (row.part, -(-row["count"] // scan.part_rows))))
    # A list that holds very many rows is scanned in several parts.
    of_list = parts[F.col("part")]
    candidates = listed.withColumn("sub", F.pmod(F.xxhash64("vec_id"), of_list))
    probes = distinct_queries(usable).mapInArrow(_lister(space, scan.probed), LISTED_SCHEMA)
    queries = probes.where(F.map_contains_key(parts, F.col("part"))).withColumn(
        "sub", F.explode(F.sequence(F.lit(0).cast("long"), of_list - 1)))
    found = (candidates.groupBy("part", "sub").cogroup(queries.groupBy("part", "sub"))
             .applyInArrow(_scanner(space, k, scan), FOUND_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


class Space:
    """Where all vectors have the same length, with a rotation and centroids."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int):
        dice = np.random.default_rng(0)
        self.longest = longest
        self.rotation = np.linalg.qr(dice.normal(size=(sample.shape[1] + 1,) * 2))[0]
        points = self.place(sample)
        self.centroids = points[dice.permutation(len(points))[:lists]]
        for _ in range(10):
            nearest_one = self.order(points, 1)[:, 0]
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest_one, points)
            counts = np.bincount(nearest_one, minlength=len(sums))
            self.centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated points. A query is as long as it may be, as that doesn't change its neighbours, so
        it has nothing in the further component."""
        rest = self.longest ** 2 - np.square(vectors).sum(1)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, rest))
        return np.column_stack([vectors, last]) @ self.rotation

    def order(self, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest centroids of each point, in any order."""
        far = np.square(self.centroids).sum(1) - 2 * points @ self.centroids.T
        return np.argpartition(far, min(count, far.shape[1]) - 1, 1)[:, :count]


def _lister(space: Space, probed: int | None) -> Callable:
    """Rows with the list of each vector or, for queries, one row for each list to scan."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, PLACED_AT_ONCE) for whole in batches
                      for i in range(0, whole.num_rows, PLACED_AT_ONCE)):
            points = space.place(as_matrix(batch.column("vector")), query=probed is not None)
            lists = space.order(points, probed or 1)
            rows = batch.take(pa.array(np.repeat(np.arange(len(points)), lists.shape[1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists.reshape(-1), pa.int64()), *rows.columns],
                names=["part", "vec_id", "vector"])
    return assign


def _scanner(space: Space, k: int, scan: Scan) -> Callable:
    """The best ``k`` of one part of a list for each query that scans it."""
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if candidates.num_rows and queries.num_rows:
            listed = Listed(space, candidates["vec_id"].to_numpy(), as_matrix(candidates["vector"]), scan)
            asked, wanted = queries["vec_id"].to_numpy(), as_matrix(queries["vector"])
            for begin in range(0, len(asked), AT_ONCE):
                found.append(listed.nearest(asked[begin:begin + AT_ONCE], wanted[begin:begin + AT_ONCE], k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return search


class Listed:
    """Vectors of one list, with their points cut into blocks of columns.

    A further column of each block has half of the points' squared length there, negative, so that the
    product with a query's block, which has a one there, tells the distance over these columns.
    """

    def __init__(self, space: Space, ids: np.ndarray, vectors: np.ndarray, scan: Scan):
        self.space, self.ids, self.vectors, self.scan = space, ids, vectors, scan
        self.blocks = [np.column_stack([x, np.square(x).sum(1) / -2]).astype(np.float32)
                       for x in self._cut(space.place(vectors))]

    def _cut(self, points: np.ndarray) -> list[np.ndarray]:
        return np.split(points, range(self.scan.columns, points.shape[1], self.scan.columns), axis=1)

    def nearest(self, asked: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The queries' ids, their ``k`` best vectors' ids and the scores."""
        cut = self._cut(self.space.place(wanted, query=True))
        places = [np.column_stack([x, np.ones(len(x))]).astype(np.float32) for x in cut]
        lengths = np.cumsum([np.square(x).sum(1) for x in cut], axis=0)
        both = self.space.longest ** 2 + lengths[-1]  # a whole distance is this less twice the score
        bound = np.full(len(asked), np.inf)
        some = self.vectors[:FIRST_BOUND]
        if len(some) > k:  # one more than wanted, as the query may be among them
            bound = both - 2 * np.partition(wanted @ some.T, -k - 1, axis=1)[:, -k - 1]
        row, near, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        start, size = 0, TILE_ROWS // 4
        while start < len(self.ids):
            for rows, columns in self._may_be_near(slice(start, start + size), places, lengths, both, bound):
                other = self.ids[columns] != asked[rows]
                rows, columns = rows[other], columns[other]
                exact = (self.vectors[columns] * wanted[rows]).sum(1)  # equal for equal vectors
                row, near, scores = (np.concatenate(x) for x in ((row, rows), (near, columns), (scores, exact)))
                order = np.lexsort((self.ids[near], -scores, row))
                place = np.arange(len(order)) - np.searchsorted(row[order], row[order])
                order, last = order[place < k], order[place == k - 1]
                bound[row[last]] = np.minimum(bound[row[last]], both[row[last]] - 2 * scores[last])
                row, near, scores = row[order], near[order], scores[order]
            start, size = start + size, TILE_ROWS
        return asked[row], self.ids[near], scores

    def _may_be_near(self, tile: slice, places: list[np.ndarray], lengths: np.ndarray, both: np.ndarray,
                     bound: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of queries and vectors that may be within the queries' bounds.

        The distance over d of D columns, times D / d, is an estimate of the whole one; pairs whose
        estimate is above the bound by more than it can err are dropped. Blocks are compared for all
        pairs at once until few are left, then only for these.
        """
        least = self._least_products(lengths, both, bound)
        products, done = np.zeros((len(bound), 1), np.float32), 0
        while True:
            products = products + places[done] @ self.blocks[done][tile].T
            stays = products >= least[done][:, None]
            done += 1
            if done == len(places) or FEW * np.count_nonzero(stays) <= stays.size:
                break
        left = np.flatnonzero(stays)
        for begin in range(0, len(left), PAIRS_AT_ONCE):
            rows, columns = np.divmod(left[begin:begin + PAIRS_AT_ONCE], stays.shape[1])
            partial = products[rows, columns]
            columns += tile.start
            for block in range(done, len(places)):
                partial = partial + np.einsum("ij,ij->i", places[block][rows], self.blocks[block][columns])
                near = partial >= least[block][rows]
                rows, columns, partial = rows[near], columns[near], partial[near]
            yield rows, columns

    def _least_products(self, lengths: np.ndarray, both: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each block and query, the least sum of products so far that a near vector can have."""
        size = self.space.rotation.shape[0]
        ends = np.minimum(np.arange(1, len(lengths) + 1) * self.scan.columns, size)[:, None]
        error = self.scan.doubt * np.sqrt(2 * (1 - ends / size) / ends)  # none over all columns
        rounding = 4 * size * np.finfo(np.float32).eps * both
        least = (lengths - bound * (1 + error) * ends / size - rounding) / 2
        return np.maximum(least, np.finfo(np.float32).min).astype(np.float32)
