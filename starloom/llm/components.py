"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node tells its larger neighbours, then its
    smaller ones, the smallest node that it knows. The number of rounds grows with the logarithm
    of the longest path, and only minima are gathered for a node, however many links it has.
    """
    checkpoint_root(links.sparkSession)
    edges = _outward(links.where("a != b"))
    before = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _toward_smaller(_toward_larger(edges))
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _outward(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _toward_larger(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node that it knows."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return moved.union(least).toDF("a", "b").distinct()
