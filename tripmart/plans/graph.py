"""Zone importance in the network of trips: weighted PageRank by power iteration.

The graph is kept as two DataFrames (nodes, and edges with transition
weights). Each iteration is one join and one grouped sum; the only value
brought to the driver per iteration is a pair of scalars (the rank mass of
nodes without outflow, which is spread evenly, and the largest change).
Lineage is cut with ``checkpoint()`` into the session's checkpoint folder
after every iteration, so the plan stays small and a lost executor
recomputes one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 1_000


def trip_graph(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): ids seen as pickup or dropoff, and trip counts between non-NULL ids."""
    pairs = (fact.groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight"))).checkpoint(eager=True)
    nodes = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id"))).where("id IS NOT NULL").distinct()
    edges = pairs.where("src IS NOT NULL AND dst IS NOT NULL")
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = TOLERANCE,
             max_iter: int = MAX_ITERATIONS) -> DataFrame:
    """Scores summing to 1: ``(1 - d)/N`` plus ``d`` times the weighted share each node
    receives, nodes without outflow spreading evenly to all. Iterates until no
    score moves by more than ``tol``."""
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("location_id"), F.lit(None).cast("double").alias("score"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    trans = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
    trans = trans.checkpoint(eager=True)
    has_out = out.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank"))
    ranks = ranks.checkpoint(eager=True)
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = (ranks.join(trans, ranks["id"] == trans["src"])
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib, "id", "left")
               .select("id", "has_out", F.col("rank").alias("prev"),
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")))
        # Cut the lineage every iteration: the plan would otherwise grow with
        # each step, and a lost executor would replay every earlier one.
        new = new.checkpoint(eager=True)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks = new.select("id", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] <= tol:
            break
    else:
        raise RuntimeError(f"PageRank still moves by more than {tol} after {max_iter} iterations")
    return ranks.select(F.col("id").cast("int").alias("location_id"), F.col("rank").alias("score"))


def zone_flow_rank(fact: DataFrame) -> DataFrame:
    nodes, edges = trip_graph(fact)
    return pagerank(nodes, edges)
