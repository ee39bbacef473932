"""Location importance in the one-way trip network (weighted PageRank).

Power iteration on DataFrames: each step joins the current ranks to the
edge transition weights and sums per target, adds the mass of nodes without
outgoing edges spread evenly, and applies teleportation. Every step's ranks
are written to the reliable checkpoint folder so the plan never grows with
the iteration count, and a lost executor recomputes one step, not all of
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.operators.fleet import one_way_flows
from rentscope.session import cut_lineage


def trip_graph(rentals: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, weight) between different locations."""
    return one_way_flows(rentals).select(
        F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst"), F.col("trips").alias("weight")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """Stationary weighted PageRank of the nodes on any edge; ranks sum to 1.

    r(v) = (1 - d)/N + d * (sum over edges u->v of r(u) w(u,v)/W(u)
           + sum over nodes u without out-edges of r(u)/N)

    Each step joins the ranks to the edge transition weights, sums per
    target, and adds the mass of nodes without out-edges (a scalar subquery)
    spread evenly. Ranks are checkpointed at every step, and iteration stops when
    their L1 change is below `tolerance`. Ranks that have not settled after
    `max_iterations` steps raise an error.
    """
    edges = cut_lineage(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    )
    has_out = transitions.select(F.col("src").alias("node")).distinct().withColumn("sink", F.lit(False))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = cut_lineage(nodes.join(has_out, "node", "left").select("node", F.coalesce("sink", F.lit(True)).alias("sink")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))

    teleport = (1.0 - damping) / n
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(max_iterations):
        flowed = (
            transitions.join(ranks, ranks["node"] == transitions["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        sinks = ranks.where(F.col("sink")).agg(F.sum("rank").alias("m")).first()["m"] or 0.0
        updated = F.lit(teleport) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(sinks / n))
        stepped = cut_lineage(ranks.join(flowed, "node", "left").select("node", "sink", updated.alias("rank"), F.abs(updated - F.col("rank")).alias("change")))
        ranks = stepped.drop("change")
        if stepped.agg(F.sum("change").alias("d")).first()["d"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change after {max_iterations} steps")


def location_flow_rank(rentals: DataFrame) -> DataFrame:
    """PageRank of locations over one-way trips weighted by trip counts."""
    ranks = pagerank(trip_graph(rentals))
    return ranks.select(F.col("node").alias("location_id"), F.col("rank").alias("flow_rank"))
