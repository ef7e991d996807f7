"""Connected components of a graph given as a table of edges.

Each round every node looks at its neighbours and itself and moves to the one
that comes first in an order that is drawn anew per round; nodes that moved to
the same place become one node, and edges inside a node disappear. A constant
share of the nodes disappears per round whatever the graph looks like, so the
number of rounds grows with the logarithm of the longest chain and there is no
limit on rounds. The first round orders nodes by their own value, which
settles stars around their smallest node at once.

A node with very many edges is reduced by partial aggregation when it picks
its neighbour, and the joins that rename nodes split hot keys. Every round is
checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_splitting_hot_keys
from ledgerlake.sources.tables import checkpoint


def _rename(edges: DataFrame, end: str, other: str, moves: DataFrame) -> DataFrame:
    """Replace the node in column ``end`` by the node it moved to."""
    moved = moves.select(F.col("node").alias(end), "into")
    joined = join_splitting_hot_keys(edges, moved, end, "inner", [other])
    return joined.select(F.col("into").alias(end), other)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); component is its smallest node.

    Edges with a NULL end are ignored; a node that only has an edge to itself
    is its own component.
    """
    edges = edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")
    both = checkpoint(edges.union(edges.select("dst", "src")).distinct())
    members = both.select(F.col("src").alias("node"), F.col("src").alias("root")).distinct()
    live = both.filter("src <> dst")
    turn = 0
    while not live.isEmpty():

        def place(node: str, turn: int = turn) -> Column:
            order = F.col(node) if turn == 0 else F.xxhash64(F.lit(turn), F.col(node))
            return F.struct(order.alias("at"), F.col(node).alias("into"))

        moves = checkpoint(
            live.groupBy("src")
            .agg(F.min(place("dst")).alias("first"))
            .select(F.col("src").alias("node"), F.least("first", place("src"))["into"].alias("into"))
        )
        renamed = join_splitting_hot_keys(
            members, moves.withColumnRenamed("node", "root"), "root", "left", ["node"]
        )
        members = checkpoint(renamed.select("node", F.coalesce("into", "root").alias("root")))
        live = _rename(_rename(live, "src", "dst", moves), "dst", "src", moves)
        live = checkpoint(live.filter("src <> dst").select("src", "dst").distinct())
        turn += 1
    smallest = members.groupBy("root").agg(F.min("node").alias("component"))
    return join_splitting_hot_keys(members, smallest, "root", "inner", ["node"]).select(
        "node", "component"
    )
