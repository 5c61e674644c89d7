"""Join patterns: first-match lookups and key-existence filters.

Only code lists have a documented fixed size, so only they are broadcast by hint
(``bounded=True``). Every other join is left to the planner: its size estimate and adaptive
execution broadcast a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and fall back to a sort-merge join (with skewed
partitions split) beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keyed import pick_row


def maybe_broadcast(df: DataFrame, bounded: bool) -> DataFrame:
    """Broadcast hint only for inputs whose size is fixed by definition (code lists)."""
    return F.broadcast(df) if bounded else df


def lookup_first(left: DataFrame, lookup: DataFrame, on: Sequence[tuple[str, str]],
                 order: Sequence[str | Column], values: Sequence[str]) -> DataFrame:
    """Attach at most one lookup row per left row: the first matching one in ``order``.

    The lookup is reduced to one row per key before the join, so the left row count never
    changes; a left row without a match gets NULL values.
    """
    right_keys = [r for _, r in on]
    reduced = pick_row(lookup, right_keys, order, values)
    renamed = reduced.select(*[F.col(r).alias(f"_lk{i}") for i, (_, r) in enumerate(on)],
                             *values)
    cond = None
    for i, (l, _) in enumerate(on):
        term = left[l] == renamed[f"_lk{i}"]
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_lk{i}" for i in range(len(on))])


def keep_known(df: DataFrame, checks: Sequence[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Keep rows whose every key exists in its dimension (chain of left-semi joins).

    ``checks`` holds (column, dimension, dimension key, bounded). Exact equality: a NULL key
    never matches, and a row stays once however many dimension rows match, so the key sets
    need no dedup (and no shuffle) before they are broadcast.
    """
    out = df
    for column, dim, key, bounded in checks:
        keys = dim.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
        keys = maybe_broadcast(keys, bounded)
        out = out.join(keys, out[column] == keys["_key"], "left_semi")
    return out


def flag_known(df: DataFrame, checks: Sequence[tuple[str, str, DataFrame, str, bool]]
               ) -> DataFrame:
    """Add one boolean per check: does the row's key exist in the dimension.

    ``checks`` holds (flag name, column, dimension, key, bounded). Each dimension is reduced to
    its distinct keys first, so the left row count never changes.
    """
    out = df
    for flag, column, dim, key, bounded in checks:
        keys = (dim.select(F.col(key).alias(f"_{flag}_key"))
                .where(F.col(f"_{flag}_key").isNotNull()).distinct()
                .withColumn(f"_{flag}_hit", F.lit(True)))
        keys = maybe_broadcast(keys, bounded)
        out = (out.join(keys, out[column] == keys[f"_{flag}_key"], "left")
               .withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False)))
               .drop(f"_{flag}_key", f"_{flag}_hit"))
    return out
