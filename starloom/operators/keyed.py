"""One row per key, insert-ignore and upserts, written as aggregations.

"First" and "last" need a total order; a DataFrame has none, so every operator here takes the
order explicitly. Each pick is a ``min``/``max`` over a struct whose leading fields are the order
columns. That is an ordinary aggregate (hash-based, or sort-based when the struct holds
strings): it combines map-side before the shuffle, so a key that holds a third of all rows
costs one partial result per task, not one task with all its rows.

Upserts are pure functions ``(stored, batch) -> new table``; callers write the result to a new
location and switch to it, which keeps reruns and replays safe on file-based tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_fields(order: Sequence[str | Column]) -> list[Column]:
    cols = []
    for i, c in enumerate(order):
        cols.append((F.col(c) if isinstance(c, str) else c).alias(f"_o{i}"))
    return cols


def pick_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             values: Sequence[str], latest: bool = False) -> DataFrame:
    """One row per key holding the values of the first (or, if ``latest``, last) row in order.

    All values come from the same row. Rows tied on the order are broken by the values
    themselves (smallest for first, largest for last).
    """
    packed = F.struct(*_order_fields(order),
                      *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)])
    pick = (F.max(packed) if latest else F.min(packed)).alias("_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_pick._v{i}").alias(v) for i, v in enumerate(values)])


def pick_columns(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 first: Sequence[str] = (), last: Sequence[str] = ()) -> DataFrame:
    """One row per key; each column independently from the first or last rows in order.

    Among rows tied at the first position the smallest non-NULL value is taken; among rows
    tied at the last position the largest. One aggregation, no window.
    """
    aggs = []
    for c in first:
        packed = F.struct(*_order_fields(order), F.col(c).isNull().alias("_null"),
                          F.col(c).alias("_v"))
        aggs.append(F.min(packed)["_v"].alias(c))
    for c in last:
        packed = F.struct(*_order_fields(order), F.col(c).alias("_v"))
        aggs.append(F.max(packed)["_v"].alias(c))
    return df.groupBy(*keys).agg(*aggs)


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column]) -> DataFrame:
    """Insert the first batch row per key; a key already stored is never changed."""
    values = [c for c in stored.columns if c not in keys]
    fresh = pick_row(batch, keys, order, values, latest=False)
    new_rows = fresh.join(stored.select(*keys), on=list(keys), how="left_anti")
    return stored.unionByName(new_rows.select(*stored.columns))


def upsert_columns(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column], update: Sequence[str]) -> DataFrame:
    """Insert new keys; for known keys replace only the ``update`` columns.

    A new key takes its kept columns from its first batch row. Every key takes the update
    columns from its last batch row, or keeps its stored value when the batch lacks it.
    Stored rows sort before every batch row.
    """
    kept = [c for c in stored.columns if c not in keys and c not in update]
    n_order = len(order)
    stored_tagged = stored.select(
        *keys, F.lit(0).alias("_src"),
        *[F.lit(None).alias(f"_k{i}") for i in range(n_order)],
        *kept, *update)
    batch_tagged = batch.select(
        *keys, F.lit(1).alias("_src"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"_k{i}") for i, c in enumerate(order)],
        *kept, *update)
    both = stored_tagged.unionByName(batch_tagged)
    full_order = _order_fields(["_src"] + [f"_k{i}" for i in range(n_order)])
    first = F.min(F.struct(*full_order, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(kept)]))
    last = F.max(F.struct(*full_order, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(update)]))
    merged = both.groupBy(*keys).agg(first.alias("_first"), last.alias("_last"))
    return merged.select(*keys, *[F.col(f"_first._v{i}").alias(c) for i, c in enumerate(kept)],
                         *[F.col(f"_last._v{i}").alias(c) for i, c in enumerate(update)]
                         ).select(*stored.columns)


def upsert_replace(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """The last write per key replaces the whole stored row; stored rows come first."""
    values = [c for c in stored.columns if c not in keys]
    n_order = len(order)
    stored_tagged = stored.select(*keys, F.lit(0).alias("_src"),
                                  *[F.lit(None).alias(f"_k{i}") for i in range(n_order)],
                                  *values)
    batch_tagged = batch.select(
        *keys, F.lit(1).alias("_src"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"_k{i}") for i, c in enumerate(order)],
        *values)
    both = stored_tagged.unionByName(batch_tagged)
    full_order = ["_src"] + [f"_k{i}" for i in range(n_order)]
    return pick_row(both, keys, full_order, values, latest=True).select(*stored.columns)
