"""Connected components of a graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telefeat.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) of every node in `edges` (`a`, `b`, both bigint).

    Each round merges every node into the neighbour that comes first in an order drawn anew, which
    leaves a constant share of the nodes, so chains take few rounds too. A node with very many
    edges only costs partial sums. Nodes without edges don't appear; nulls link nothing.
    """
    edges = stored(edges.where("a is not null and b is not null").select("a", "b").distinct(), "edges")
    members = stored(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("at", F.col("node")), "members")
    edges = edges.where("a != b")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        place = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min(place("b")).alias("first")).where(F.col("first") < place("a"))
                       .select(F.col("a").alias("old"), F.col("first.id").alias("new")), "moves")
        members = stored(members.join(moves, F.col("at") == F.col("old"), "left").select("node", F.coalesce("new", "at").alias("at")), "members")
        for end in ("a", "b"):
            edges = edges.join(moves, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("new", end)).select("a", "b")
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    least = members.groupBy("at").agg(F.min("node").alias("component"))
    return members.join(least, "at").select("node", "component")
