"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paddock.llm.texts import stored


def _toward_minimum(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest among them and the node.

    ``larger``: only the neighbours above the node; else only those below it,
    and the node itself.  Either keeps components as they are.
    """
    near = edges.select("high", "low")
    if larger:
        near = near.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    moved = near.join(least, "high")
    if larger:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low")))
    return moved.where("high != low").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of
    ``pairs`` (two columns of one type; NULLs and loops are ignored).

    Alternates the two star operations until nothing changes, about log(n) rounds.
    Each round is written to the shared folder.  Nothing is gathered per node, so a
    hub may hold any share of the pairs.
    """
    a, b = (F.col(c) for c in pairs.columns)
    edges = stored(pairs.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where((a != b) & a.isNotNull() & b.isNotNull()).distinct(), "links")
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == state or not digest[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
        state = digest
        edges = stored(_toward_minimum(_toward_minimum(edges, True), False), "links")
