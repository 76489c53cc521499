"""Connected components by repeated contraction.

In every round each vertex moves to the neighbour that comes first in a random
order (a new one each round), if that neighbour comes before the vertex itself,
and on to where that neighbour moves. Links are then redrawn between the new
places. At least a constant share of the vertices disappears from the links per
round, whatever the shape of the graph, so a long path takes O(log n) rounds.

Each round's tables are stored before they are joined. Both sides of every join
are then plain scans, which lets adaptive execution split the partition of a
vertex that a large share of the rows has moved to; a join whose other side is an
aggregate on the same key can not be split. Neighbourhoods are only ever reduced
by ``min``, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import graph_vertices
from edgeloom.session import materialize, materialize_counting, release

DEFAULT_MAX_ROUNDS = 200


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
            )
        )
    )


def _moves(links: DataFrame, round_no: int) -> DataFrame:
    """For every linked vertex ``u`` the place it moves to, two steps on."""
    order = lambda c: F.xxhash64(c, F.lit(round_no))
    first = _both_ways(links).groupBy("u").agg(F.min_by("v", order("v")).alias("v"))
    steps = materialize(
        first.select("u", F.when(order("v") < order("u"), F.col("v")).otherwise(F.col("u")).alias("v")), "steps"
    )
    onward = steps.select(F.col("u").alias("v"), F.col("v").alias("to"))
    moves = materialize(steps.join(onward, "v").select("u", "to"), "moves")
    release(steps)
    return moves


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """``id, component``: each vertex labelled with the smallest id it can reach.

    ``edges`` has ``src, dst`` (orientation, repeats and loops do not
    matter). ``vertices`` (``id``) defaults to every endpoint; vertices with no
    link are components by themselves. Raises if ``max_rounds`` rounds do not
    reach the fixed point.
    """
    if vertices is None:
        vertices = graph_vertices(edges)
    links, left = materialize_counting(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct(),
        F.lit(True),
        "links",
    )
    labels = materialize(vertices.select("id", F.col("id").alias("label")), "labels")
    for round_no in range(max_rounds):
        if not left:
            break
        moves = _moves(links, round_no)
        moved = links
        for end in ("a", "b"):
            moved = moved.join(moves.select(F.col("u").alias(end), F.col("to").alias(f"{end}2")), end)
        drawn = moved.where("a2 != b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
        new_links, left = materialize_counting(drawn.distinct(), F.lit(True), "links")
        placed = labels.join(moves.select(F.col("u").alias("label"), "to"), "label", "left")
        new_labels = materialize(placed.select("id", F.coalesce("to", "label").alias("label")), "labels")
        for old in (moves, links, labels):
            release(old)
        links, labels = new_links, new_labels
    if left:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    least = materialize(labels.groupBy("label").agg(F.min("id").alias("component")), "least")
    result = materialize(labels.join(least, "label").select("id", "component"), "components")
    for old in (links, labels, least):
        release(old)
    return result


def component_sizes(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per component: number of vertices and of distinct links inside it."""
    if labels is None:
        labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    pairs = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("id"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    links = (
        pairs.join(labels, "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return sizes.join(links, "component", "left").select(
        "component",
        F.col("vertices").cast("bigint"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
    )
