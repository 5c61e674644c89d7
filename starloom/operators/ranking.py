"""Rankings and top-k.

Global ranks are only computed over results already reduced to a bounded number of groups
(modes, ports, the k leading rows), because a window without a partition runs in one task.
Top-k over a large input uses ``orderBy().limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition; top-k per group uses a ``row_number``
filter, which Spark plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_bounded(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank 1..n without gaps over a small, already aggregated result, in rank order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order))).orderBy(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The k leading rows of a ranking, numbered 1..k."""
    return rank_bounded(df.orderBy(*order).limit(k), order, name)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The k leading rows of each group, numbered 1..k within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
