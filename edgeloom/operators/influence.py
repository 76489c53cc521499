"""PageRank over interaction weights, with a proven bound on the error of every rank.

Ranks r solve r(v) = (1 - d)/n + d * sum of r(u) * w(u, v) / k(u), where k is a
vertex's strength. The steps work on x = r/k. There, one step changes the largest
error by a factor of at most d, so if a step moves no x by more than m, no x is
further than m / (1 - d) from the solution. The walk is on an undirected graph, so its
eigenvalues are real, and Chebyshev's semi-iteration needs about a quarter of the
plain steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.spread import lay_out
from edgeloom.session import materialize, materialize_observing, release

MAX_STEPS = 500


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``id, rank`` for every vertex with a neighbour; each rank's relative error is at most ``tolerance``.

    ``edges`` has ``src, dst, weight`` (positive). Rows of a pair add up in either orientation and loops
    add nothing, so vertices with loops only have no rank. Raises if ``MAX_STEPS`` steps don't reach the bound.
    """
    graph = lay_out(edges)
    start = F.lit(1.0 / max(graph.strength, 1))
    state = graph.vertices.select("id", "parts", "strength", start.alias("x"), F.lit(0.0).alias("before"))
    omega = 1.0
    for step in range(MAX_STEPS):
        sent = graph.received(state.select("id", "parts", "x")).select("id", (F.col("weight") * F.col("x")).alias("got"))
        own = state.select("id", "parts", "strength", "x", "before", F.lit(0.0).alias("got"))
        kept = ["parts", "strength", "x", "before"]
        gathered = own.unionByName(sent, allowMissingColumns=True).groupBy("id").agg(
            F.sum("got").alias("got"), *[F.max(c).alias(c) for c in kept]
        )
        new = ((1 - damping) / max(graph.n, 1) + damping * F.col("got")) / F.col("strength")
        moved = gathered.withColumn("new", new)
        ahead = F.lit(omega) * (F.col("new") - F.col("before")) + F.col("before")
        following, seen = materialize_observing(
            moved.select("id", "parts", "strength", ahead.alias("x"), F.col("x").alias("before"), "new"),
            {"moved": F.max(F.abs(F.col("new") - F.col("before"))), "least": F.min("new")},
            "ranks",
        )
        release(state)
        state = following
        if seen["moved"] is None or seen["moved"] <= tolerance * (1 - damping) * seen["least"]:
            break
        omega = 1 / (1 - damping**2 / 2) if step == 0 else 1 / (1 - damping**2 * omega / 4)
    else:
        raise RuntimeError(f"ranks did not reach the error bound in {MAX_STEPS} steps")
    graph.close()
    ranks = materialize(state.select("id", (F.col("new") * F.col("strength")).alias("rank")), "pagerank")
    release(state)
    return ranks
