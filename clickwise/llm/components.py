"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edge table (a, b).

    Each round puts the nodes in a new random-like order, points every node at its
    first neighbour, follows the pointers twice and merges nodes that meet, until no
    edge joins two groups.  At most half of the nodes come before all of their
    neighbours, on average, so the number of rounds grows with the logarithm of the
    graph's size, whatever its shape.
    Nodes and labels stay in tables; each round's tables are written to the
    shared checkpoint folder, so a lost executor repeats one round at most.
    Which node names a component is fixed by the edges alone.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    groups = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    rounds = 0
    while not edges.isEmpty():
        rounds += 1

        def place(node: str, number: int = rounds) -> Column:
            return F.struct(F.xxhash64(F.lit(number), node).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        parent = both.groupBy("a").agg(F.min(place("b")).alias("p")).select(F.col("a").alias("node"), F.least(place("a"), "p")["node"].alias("parent"))
        parent = materialize(parent, "parents")
        for _ in range(2):
            up = parent.select(F.col("node").alias("parent"), F.col("parent").alias("up"))
            parent = parent.join(up, "parent").select("node", F.col("up").alias("parent"))
        parent = materialize(parent, "parents")
        groups = materialize(
            groups.join(parent.select(F.col("node").alias("component"), "parent"), "component", "left")
            .select("node", F.coalesce("parent", "component").alias("component")),
            "groups",
        )
        left = parent.select(F.col("node").alias("a"), F.col("parent").alias("x"))
        right = parent.select(F.col("node").alias("b"), F.col("parent").alias("y"))
        edges = materialize(
            edges.join(left, "a").join(right, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "edges",
        )
    return groups
