"""Connected components of a graph that is too large for one machine.

Randomised contraction: every node picks the node with the smallest seeded
hash among itself and its neighbours, then each edge is redrawn between the
picks.  An expected constant share of the nodes disappears in each round,
whatever the shape of the graph, so long chains take a logarithmic number of
rounds.  A round is one grouped minimum and two joins; a hub with many edges
collapses in the map-side partial minimum, and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexpulse.sources.tables import materialize


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node of the undirected edges.

    component is one node of the same component, the same for all its nodes.
    Edges with a null end and loops are ignored; repeated edges count once.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(edges.where(a != b).select(F.least(a, b).alias("left"), F.greatest(a, b).alias("right"))
                        .distinct())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), F.col(c)).alias("rank"), F.col(c).alias("pick"))
        ends = edges.select("left", "right").union(edges.select("right", "left"))
        picks = materialize(ends.groupBy(F.col("left").alias("node"))
                            .agg(F.min(rank("right")).alias("best"))
                            .select("node", F.least("best", rank("node"))["pick"].alias("pick")))
        moved = (edges.join(picks.toDF("left", "from"), "left").join(picks.toDF("right", "to"), "right")
                 .where(F.col("from") != F.col("to")))
        edges = materialize(moved.select(F.least("from", "to").alias("left"), F.greatest("from", "to").alias("right"))
                            .distinct())
        rounds.append(picks)
    if not rounds:
        return edges.select(F.col("left").alias("node"), F.col("right").alias("component"))
    found = rounds.pop().toDF("node", "component")
    while rounds:
        found = (rounds.pop().join(found.toDF("pick", "component"), "pick", "left")
                 .select("node", F.coalesce("component", "pick").alias("component")))
    return materialize(found)
