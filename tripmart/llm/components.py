"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(df: DataFrame) -> DataFrame:
    """Store `df` in the session's shared checkpoint folder and go on from there, so that a lost executor costs no earlier step."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return df.checkpoint()


def connected(edges: DataFrame) -> DataFrame:
    """Rows (a, root): every node of the edges (a, b) beside the smallest node connected with it; a root stands beside itself.

    In turns, every node passes the smallest of its neighbours to the larger ones and then to the smaller ones, until only
    stars are left; that takes about as many turns as the logarithm of the longest path. Loops and repeated edges are allowed.
    """
    nodes = edges.select("a").union(edges.select("b")).distinct()
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = checkpointed(least.select("a", F.col("m").alias("b")).union(down).distinct())
    return nodes.join(edges, "a", "left").select("a", F.coalesce("b", "a").alias("root"))
