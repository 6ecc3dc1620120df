"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe import workspace


def _hooked(pairs: DataFrame, upward: bool) -> DataFrame:
    """Link each neighbour (``v``) of ``u`` to the smallest of them all instead of to ``u``."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    least = least.select(F.col("u").alias("_u"), F.least("u", "least").alias("least"))
    joined = pairs.join(least, F.col("u") == F.col("_u"))
    if upward:
        links = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("node"), F.col("least").alias("root"))
    else:
        own = least.select(F.col("_u").alias("node"), F.col("least").alias("root"))
        links = joined.select(F.col("v").alias("node"), F.col("least").alias("root")).unionByName(own)
    return links.filter(F.col("node") != F.col("root")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges (a, b)`` but the roots, the smallest of their components.

    Edges are hooked to ever smaller neighbours until nothing changes, which
    takes about as many rounds as the logarithm of the longest path.  Each
    round works on one table of at most as many rows as there are edges, and a
    node with very many neighbours is summed up before it is shuffled.
    """
    spark = edges.sparkSession
    folder = workspace.run_dir(spark, "components")
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node != root").distinct()
    before, turn = None, 0
    while True:
        links = workspace.materialize(links, f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links
        before, turn = now, turn + 1
        down = links.select(F.col("node").alias("u"), F.col("root").alias("v"))
        both = down.unionByName(links.select(F.col("root").alias("u"), F.col("node").alias("v")))
        large = _hooked(both, upward=True)
        links = _hooked(large.select(F.col("node").alias("u"), F.col("root").alias("v")), upward=False)
