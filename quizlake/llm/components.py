"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizlake.llm.common import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with the least neighbour of ``a``, itself included, as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("_a"), F.least("a", "least").alias("least"))
    return edges.join(least, F.col("a") == F.col("_a")).drop("_a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id reachable, for every id on an edge ``(a, b)``.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its least neighbour, then its smaller ones. The number of
    rounds grows with the logarithm of the longest path. Null ids and loops are
    left out.
    """
    # Written first: every round reads its edges several times.
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        pairs = _to_least(large).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(pairs.select("e.*").filter("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
