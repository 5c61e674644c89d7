"""Nearest neighbours by inner product, exactly: every query is compared with every vector.

Vectors and queries are dealt out in parts, and a task takes one part of each. It computes whole
inner products for many queries at once, as a product of matrices, and keeps each query's best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND_SCHEMA = "query_id long, vec_id long, score double"
LEAST_PARTS = 16  # so that small tables are searched in parallel too
AT_ONCE = 64  # queries in one product of matrices


def nearest(vectors: DataFrame, is_query: Column, k: int, part_rows: int = 50_000,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` nearest vectors.

    Queries are the rows for which ``is_query`` holds; a query isn't its own candidate. Of equal
    scores, the smaller id comes first. Vectors that are null or zero, that hold null or
    non-finite components, that are shorter than the longest ones or that lack an id take no part.
    Repeated rows are candidates each, but one query. One task compares about ``part_rows`` vectors
    with as many queries at most.
    """
    usable = usable_vectors(vectors, id_column, vector_column, is_query)
    rows, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    parts, query_parts = max(LEAST_PARTS, -(-rows // part_rows)), max(1, -(-asked // part_rows))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own part, once for each part of the other side."""
        every = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        return table.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own),
                            F.explode(every).alias(other), "vec_id", "vector")

    candidates = dealt(usable, "part", parts, "query_part", query_parts)
    queries = dealt(distinct_queries(usable), "query_part", query_parts, "part", parts)
    found = (candidates.groupBy("part", "query_part").cogroup(queries.groupBy("part", "query_part"))
             .applyInArrow(_scanner(k), FOUND_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column) -> DataFrame:
    """Vectors that take part, as ``vec_id``, ``is_query`` and ``vector`` of doubles."""
    rows = vectors.select(vectors[id_column].cast("long").alias("vec_id"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          vectors[vector_column].cast("array<double>").alias("vector"))
    finite = ("exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x)"
              " and abs(x) < double('infinity'))")
    rows = rows.where(finite).where("vec_id is not null")
    size = rows.agg(F.max(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == F.lit(size))


def distinct_queries(usable: DataFrame) -> DataFrame:
    """The queries, each id once."""
    return usable.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scanner(k: int) -> Callable:
    """The best ``k`` of one part of the vectors for each query."""
    def scan(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if candidates.num_rows and queries.num_rows:
            ids, vectors = candidates["vec_id"].to_numpy(), as_matrix(candidates["vector"])
            query_ids, wanted = queries["vec_id"].to_pylist(), as_matrix(queries["vector"])
            kept = min(k + 1, len(ids))  # the query may be among them
            # Products of matrices round differently from row to row; this is more than they can differ.
            rounding = 4 * vectors.shape[1] * np.finfo(float).eps * np.sqrt(np.square(vectors).sum(1).max())
            for begin in range(0, len(wanted), AT_ONCE):
                some = wanted[begin:begin + AT_ONCE]
                products = some @ vectors.T
                least = np.partition(products, -kept, axis=1)[:, -kept]
                least -= rounding * np.sqrt(np.square(some).sum(1))
                for query_id, vector, own, bound in zip(query_ids[begin:], some, products, least):
                    near = np.flatnonzero(own >= bound)
                    near = near[ids[near] != query_id]
                    scores = (vectors[near] * vector).sum(1)  # equal for equal vectors
                    best = np.lexsort((ids[near], -scores))[:k]
                    found.append((query_id, ids[near][best], scores[best]))
        return pa.table({
            "query_id": pa.array([q for q, own, _ in found for _ in own], pa.int64()),
            "vec_id": pa.array(np.concatenate([x[1] for x in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([x[2] for x in found]) if found else [], pa.float64())})
    return scan
