"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``) the ``root`` of its component.

    In each round a node moves to the neighbour, or itself, that comes first in
    an order drawn anew, and edges follow their nodes.  The graph stays
    connected and loses about half of its nodes each round, so the rounds grow
    with the logarithm of the longest chain.  The root is any one of the nodes.
    """
    edges = checkpoint(edges.select("a", "b").where("a != b").distinct())
    roots, turn = None, 0
    while roots is None or not edges.isEmpty():
        def rank(c: str):
            return F.struct(F.xxhash64(F.lit(turn), c).alias("order"), F.col(c).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = checkpoint(both.groupBy("a").agg(F.min(rank("b")).alias("next")).select(
            F.col("a").alias("node"), F.least(rank("a"), "next").getField("node").alias("to")))
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            roots = checkpoint(roots.join(moves.withColumnRenamed("node", "root"), "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")))
        start, end = (moves.select(F.col("node").alias(c), F.col("to").alias(f"{c}2")) for c in "ab")
        edges = checkpoint(edges.join(start, "a").join(end, "b").select(
            F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).where("a != b").distinct())
        turn += 1
    return roots
