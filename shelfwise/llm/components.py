"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hooked(edges: DataFrame, keep: str) -> DataFrame:
    """Every neighbour of a node hung on the node's smallest neighbour or itself, where ``keep`` holds."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = edges.join(least, "a").where(keep)
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """For links (a, b) of integer ids: each linked ``id`` and ``component``, the smallest id it can reach.

    Alternately hangs each node's larger neighbours, then the smaller ones
    and the node itself, on the smallest id around it, until every node hangs
    directly on its component's smallest. The number of passes grows with the
    logarithm of the graph's size. ``store`` writes each pass as a table, so
    that a lost executor costs one pass.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = hooked(both, "b > a").distinct()
        small = hooked(wide, "b != least").union(wide.groupBy("a").agg(F.min("b").alias("b")))
        edges = store(small.where("a != b").distinct(), "edges")
        before, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
