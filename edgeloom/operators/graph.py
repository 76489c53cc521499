"""Graph construction, projections and degrees over an edge DataFrame.

An edge table has ``src`` and ``dst`` (bigint) and, where noted, ``weight``.
Rows are a bag: repeats, both orientations of a link and loops may all
occur, and each operator states how it treats them.

Every aggregate here is a keyed ``groupBy`` whose map-side partial
aggregation collapses a hub vertex's rows before the shuffle, so a vertex
touching a third of all rows costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.pairs import both_ends


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids from both endpoints (loop-only vertices included)."""
    return edges.select(F.inline(both_ends())).distinct()


def symmetric_edges(edges: DataFrame) -> DataFrame:
    """Every row in both directions, as a bag (a loop gives two equal rows)."""
    extra = [c for c in edges.columns if c not in ("src", "dst")]
    fwd = F.struct(F.col("src").alias("src"), F.col("dst").alias("dst"), *[F.col(c) for c in extra])
    rev = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), *[F.col(c) for c in extra])
    return edges.select(F.inline(F.array(fwd, rev)))


def simple_pairs(edges: DataFrame) -> DataFrame:
    """Links of the simple undirected graph: distinct ``src < dst`` pairs, loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def canonical_edges(edges: DataFrame) -> DataFrame:
    """One row per linked pair ``src < dst`` with the number of rows naming it."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def simple_adjacency(edges: DataFrame) -> DataFrame:
    """Directed ``src -> dst`` rows of the simple graph: each link both ways once."""
    return symmetric_edges(simple_pairs(edges))


def neighbors(edges: DataFrame, simple: bool = True) -> DataFrame:
    """Adjacency list per vertex.

    ``simple=True``: ``id, neighbors, degree`` with the distinct neighbours
    other than the vertex itself, ascending; loop-only vertices have no row.
    ``simple=False``: ``id, neighbors, size``, the bag in which each row adds
    each endpoint to the other's list (a loop adds the vertex twice).

    The result holds a vertex's whole list in one row, so a hub's row is as
    large as its degree; operators that only need counts or triangles never
    build it.
    """
    if simple:
        adj = simple_adjacency(edges)
        return adj.groupBy(F.col("src").alias("id")).agg(
            F.sort_array(F.collect_list("dst")).alias("neighbors")
        ).withColumn("degree", F.size("neighbors").cast("bigint"))
    adj = symmetric_edges(edges.select("src", "dst"))
    return adj.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    ).withColumn("size", F.size("neighbors").cast("bigint"))


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights of rows with the same oriented ``(src, dst)``; count them."""
    return edges.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("rows")
    )


def weighted_degree(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Strength per vertex: summed weight of incident rows, a loop twice."""
    return (
        edges.select(F.inline(both_ends(value=F.col(weight))))
        .groupBy("id")
        .agg(F.sum("value").alias("degree"))
    )


def total_weight(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """One row: ``edge_weight`` m, ``strength_total`` 2m and ``rows``."""
    return edges.agg(
        F.coalesce(F.sum(weight), F.lit(0)).alias("edge_weight"),
        F.count(F.lit(1)).alias("rows"),
    ).select(
        F.col("edge_weight").cast("bigint").alias("edge_weight"),
        (F.col("edge_weight") * 2).cast("bigint").alias("strength_total"),
        "rows",
    )


def unit_weights(edges: DataFrame) -> DataFrame:
    """Distinct oriented rows without loops, each with weight 1."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
        .withColumn("weight", F.lit(1).cast("bigint"))
    )


def double_weights(edges: DataFrame) -> DataFrame:
    """``src, dst, weight`` with the weight converted to double."""
    return edges.select("src", "dst", F.col("weight").cast("double").alias("weight"))


def simple_degree(edges: DataFrame) -> DataFrame:
    """``id, degree`` for every vertex: distinct neighbours, 0 for loop-only vertices."""
    deg = (
        simple_pairs(edges)
        .select(F.inline(both_ends()))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return graph_vertices(edges).join(deg, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """One-row profile: rows, distinct rows, loop rows, pairs, reciprocal pairs, vertices."""
    oriented = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_row = oriented.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias(
            "loop_rows"
        ),
    )
    pairs = (
        oriented.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.count(F.lit(1)).alias("orientations"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col("orientations") == 2).alias("reciprocal_pairs"),
        )
    )
    vertices = graph_vertices(oriented).agg(F.count(F.lit(1)).alias("vertices"))
    return per_row.crossJoin(pairs).crossJoin(vertices).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        F.col("loop_rows").cast("bigint"),
        F.col("pairs").cast("bigint"),
        F.col("reciprocal_pairs").cast("bigint"),
        F.col("vertices").cast("bigint"),
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Number of vertices with each simple-graph degree."""
    return simple_degree(edges).groupBy("degree").agg(
        F.count(F.lit(1)).alias("vertices")
    )


def hub_report(edges: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` vertices by distinct neighbours, with their raw row counts.

    Ties go to the smaller id. The ranking is a distributed top-k
    (``orderBy().limit()`` plans a per-partition top-k and a merge), so only
    ``top`` rows per partition move.
    """
    deg = simple_degree(edges)
    rows = (
        edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    best = deg.join(rows, "id").orderBy(F.col("degree").desc(), F.col("id")).limit(top)
    w = Window.orderBy(F.col("degree").desc(), F.col("id"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "degree", "rows"
    )
