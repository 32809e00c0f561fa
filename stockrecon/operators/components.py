"""Connected components of a graph given as a table of edges.

Randomised contraction: in each round every node moves to the neighbour (or itself) with
the smallest hash, edges are rewritten to the new nodes, and loops and repeats drop out.
Because the hash changes every round, each round removes a constant share of the nodes on
average, whatever the shape of the graph: a chain of a million links settles in a few
dozen rounds, a star in one or two. There is no limit on the number of rounds.

Every step is a join or a grouped minimum, which Spark combines on the map side, so a
node with very many neighbours is never gathered in one place. The edges and moves of a
round are saved as tables, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.sources.stages import save_scratch


def _moves(edges: DataFrame, turn: int) -> DataFrame:
    """(node, target): each node's neighbour or itself with the smallest hash."""
    both = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("target")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("target")),
        F.struct(F.col("a").alias("node"), F.col("a").alias("target")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("target")))).alias("e")).select("e.*")
    rank = F.struct(F.xxhash64("target", F.lit(turn)).alias("hash"), "target")
    return both.groupBy("node").agg(F.min(rank)["target"].alias("target"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has an edge; ``component`` is the smallest
    node reachable. Edges with a NULL end are ignored; a node linked only to itself is
    its own component; repeated edges change nothing. Both columns need one type."""
    edges = (edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    edges = save_scratch(edges.distinct(), "edges")
    moved = []
    while not edges.isEmpty() or not moved:
        moves = save_scratch(_moves(edges, len(moved)), "moves")
        moved.append(moves)
        to_a = moves.select(F.col("node").alias("a"), F.col("target").alias("to_a"))
        to_b = moves.select(F.col("node").alias("b"), F.col("target").alias("to_b"))
        edges = save_scratch(edges.join(to_a, "a").join(to_b, "b")
                             .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                             .where(F.col("a") != F.col("b")).distinct(), "edges")
    labels = moved[0]
    for moves in moved[1:]:
        step = moves.select(F.col("node").alias("target"), F.col("target").alias("next"))
        labels = (labels.join(step, "target", "left")
                  .select("node", F.coalesce("next", "target").alias("target")))
    labels = save_scratch(labels, "labels")
    names = labels.groupBy("target").agg(F.min("node").alias("component"))
    return labels.join(names, "target").select("node", "component")
