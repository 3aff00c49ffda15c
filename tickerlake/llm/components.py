"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stage import staged


def _hang(edges: DataFrame, smaller: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and itself, on the smallest node it knows."""
    both = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.join(least.withColumn("least", F.least("a", "least")), "a")
    if smaller:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        out = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of ``edges`` (a, b) that is not the smallest of its component; root is.

    Nodes are moved in turns to the smallest neighbour of their larger and of
    their smaller neighbours, which ends in one star per component after a
    number of turns that grows with the logarithm of its size.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    before = None
    while True:
        edges = staged(_hang(_hang(edges, smaller=False), smaller=True), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
