"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects the larger neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    others = down.join(smallest, "u").filter("v != m").select("v", "m")
    return others.union(smallest).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Loops are ignored; a node without another edge is not listed. The number of passes grows
    with the logarithm of the number of nodes; a node with many edges is a join key that
    adaptive execution can split.
    """
    edges = stored(edges.select("a", "b").filter("a != b"))
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)))
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first())
        if state == before or not state[0]:
            break
        before = state
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
