"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of `edges` (`a`, `b`): `node` and the `root` of its component.

    In every round each node joins the neighbour (or itself) that comes first in
    a random order, and the nodes that joined become one. A fresh order each
    round makes the graph shrink by a constant factor whatever its shape, so the
    number of rounds grows with the logarithm of its size. Each round's tables
    are checkpointed: a lost executor costs one round at most.
    """
    edges = edges.where("a <> b").select("a", "b").distinct()
    steps = []
    while True:
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("order"), F.col(c).alias("id"))
        joined = both.groupBy("a").agg(F.least(F.min(rank("b")), rank("a")).alias("to")).select(F.col("a").alias("node"), F.col("to.id").alias("root"))
        joined = cut_lineage(joined)
        if joined.isEmpty():
            break
        steps.append(joined)
        edges = (
            edges.join(joined.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .where("a <> b")
            .distinct()
        )
        edges = cut_lineage(edges)
    if not steps:
        return joined
    # A node takes part until it has joined another; follow the joins back from the last round.
    out = steps[-1]
    for earlier in reversed(steps[:-1]):
        later = out.select(F.col("node").alias("root"), F.col("root").alias("last"))
        out = earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return out
