"""Operators on a community assignment of a weighted graph.

An assignment is a DataFrame ``id, community``. Edge tables are
``src, dst, weight`` bags: parallel rows add up, a loop ``(v, v)`` counts
twice toward ``v``'s strength and twice toward ``link(v, c(v))``.

Notation: ``deg(v)`` is the weighted degree, ``int(v)`` the internal weight
of a contracted vertex (0 before any contraction), ``k(v) = deg(v) + int(v)``,
``M = sum of k``, ``tot(C) = sum of k over C`` and ``link(v, C)`` the weight
of rows from ``v`` to members of ``C``.

Scores are compared as ``gain * M``, which ranks like the modularity gain
and is an exact integer for integer weights. Integer arithmetic switches to
``decimal(38,0)`` once ``M`` is large enough for products to leave the
64-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import graph_vertices, weighted_degree
from edgeloom.operators.skew import splittable


def exact_type(weight_type: str = "bigint") -> str:
    """Type to do score arithmetic in: exact for whole-number weights, whatever the size of the graph."""
    if weight_type not in ("bigint", "int", "long"):
        return "double"
    return "decimal(38,0)"


def _score_type(kind: str) -> str:
    """Type that scores are returned in; one that does not fit is an error."""
    return "double" if kind == "double" else "bigint"


def vertex_labels(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Labels for every vertex of ``edges``; unlisted vertices are their own community.

    Rows of ``assignment`` for vertices outside the graph are ignored.
    """
    own = F.col("id").cast(assignment.schema["community"].dataType)
    return graph_vertices(edges).join(assignment, "id", "left").select(
        "id", F.coalesce(F.col("community"), own).alias("community")
    )


def singleton_communities(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Initial state: each vertex its own community, strength, internal weight 0."""
    return weighted_degree(edges, weight).select(
        "id",
        F.col("id").alias("community"),
        "degree",
        F.lit(0).cast(edges.schema[weight].dataType).alias("internal_weight"),
    )


def relabel_communities(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Apply ``new_labels``; vertices it does not list keep their label."""
    new = new_labels.select("id", F.col("community").alias("_new"))
    return labels.join(new, "id", "left").select(
        "id", F.coalesce("_new", "community").alias("community")
    )


def community_totals(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> DataFrame:
    """Every graph vertex with its community, strength and community total."""
    deg = weighted_degree(edges, weight)
    own = F.col("id").cast(labels.schema["community"].dataType)
    lab = deg.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("community"), own).alias("community"), "degree"
    )
    tot = lab.groupBy("community").agg(F.sum("degree").alias("total"))
    return lab.join(splittable(tot, "community"), "community").select("id", "community", "degree", "total")


def _directed(edges: DataFrame, weight: str) -> DataFrame:
    """``id, nbr, w``: each row in both directions (a loop twice at its vertex)."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr"), F.col(weight).alias("w")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr"), F.col(weight).alias("w")),
            )
        )
    )


def links_to_communities(directed: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, candidate, link`` from directed rows ``id, nbr, w`` and labels."""
    lab = labels.select(F.col("id").alias("nbr"), F.col("community").alias("candidate"))
    return (
        directed.join(lab, "nbr")
        .groupBy("id", "candidate")
        .agg(F.sum("w").alias("link"))
    )


def community_links(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> DataFrame:
    """Per vertex and neighbouring community: ``link`` weight and community ``total``."""
    totals = community_totals(edges, labels, weight)
    lab = totals.select("id", "community")
    links = links_to_communities(_directed(edges, weight), lab)
    tot = totals.select(F.col("community").alias("candidate"), "total").distinct()
    return links.join(tot, "candidate").select("id", "candidate", "link", "total")


def _graph_total(edges: DataFrame, weight: str) -> float | int:
    row = edges.agg(F.sum(weight).alias("m")).collect()[0]
    return 0 if row["m"] is None else 2 * row["m"]


def _cast(col: Column, kind: str) -> Column:
    return col.cast(kind)


def alternating_score(
    link: Column, own: Column, k: Column, internal: Column, tot: Column, total: Column, kind: str
) -> Column:
    """Score ``gain * M`` of the alternating variant.

    Another community: ``link * M - k * tot``. The own community:
    ``(link + int) * M - k * (tot - k)``, or 0 when the vertex is alone in it.
    """
    link, k, internal, tot, total = (_cast(c, kind) for c in (link, k, internal, tot, total))
    other = link * total - k * tot
    mine = F.when(tot == k, F.lit(0).cast(kind)).otherwise(
        (link + internal) * total - k * (tot - k)
    )
    return F.when(own, mine).otherwise(other)


def merging_score(
    link: Column, own: Column, k: Column, tot: Column, total: Column, resolution: float, kind: str
) -> Column:
    """Score ``gain * M`` of the merging variant: ``link * M - resolution * k * T``.

    ``T`` is ``tot - k`` for the own community and ``tot`` otherwise.
    """
    link, k, tot, total = (_cast(c, kind) for c in (link, k, tot, total))
    t = F.when(own, tot - k).otherwise(tot)
    res = F.lit(resolution).cast(kind) if float(resolution).is_integer() and kind != "double" else F.lit(float(resolution))
    return link * total - res * k * t


def modularity_gain(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> DataFrame:
    """``id, candidate, score`` for every neighbouring community (alternating rule)."""
    total = _graph_total(edges, weight)
    kind = exact_type(edges.schema[weight].dataType.simpleString())
    totals = community_totals(edges, labels, weight)
    links = community_links(edges, labels, weight)
    me = totals.select("id", F.col("community").alias("own"), F.col("degree").alias("k"))
    scored = links.join(me, "id").select(
        "id",
        "candidate",
        alternating_score(
            F.col("link"),
            F.col("candidate") == F.col("own"),
            F.col("k"),
            F.lit(0),
            F.col("total"),
            F.lit(total),
            kind,
        )
        .cast(_score_type(kind))
        .alias("score"),
    )
    return scored


def best_community(
    edges: DataFrame, labels: DataFrame, resolution: float = 2.0, weight: str = "weight"
) -> DataFrame:
    """The merging variant's proposal per vertex.

    ``current`` is the vertex's label, ``proposal`` the neighbouring community
    with the highest positive score (ties prefer the own community, then the
    smallest id), otherwise the own community with score 0.
    """
    total = _graph_total(edges, weight)
    kind = exact_type(edges.schema[weight].dataType.simpleString())
    totals = community_totals(edges, labels, weight)
    links = community_links(edges, labels, weight)
    me = totals.select("id", F.col("community").alias("current"), F.col("degree").alias("k"))
    scored = links.join(me, "id").withColumn(
        "score",
        merging_score(
            F.col("link"),
            F.col("candidate") == F.col("current"),
            F.col("k"),
            F.col("total"),
            F.lit(total),
            resolution,
            kind,
        ),
    )
    best = scored.where(F.col("score") > 0).groupBy("id").agg(
        F.max(
            F.struct(
                F.col("score"),
                (F.col("candidate") == F.col("current")).alias("own"),
                F.bitwise_not("candidate").alias("smallest"),
                F.col("candidate"),
            )
        ).alias("b")
    )
    return me.join(best, "id", "left").select(
        "id",
        "current",
        F.coalesce(F.col("b.candidate"), F.col("current")).alias("proposal"),
        F.coalesce(F.col("b.score"), F.lit(0)).cast(_score_type(kind)).alias("score"),
    )


def modularity_terms(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> tuple[DataFrame, float]:
    """Per graph vertex: ``id, community, k, num`` with ``q(v) = num / M**2``; and ``M``."""
    total = _graph_total(edges, weight)
    kind = exact_type(edges.schema[weight].dataType.simpleString())
    totals = community_totals(edges, labels, weight)
    lab = totals.select("id", "community")
    own = (
        links_to_communities(_directed(edges, weight), lab)
        .join(lab, "id")
        .where(F.col("candidate") == F.col("community"))
        .select("id", "link")
    )
    terms = totals.join(own, "id", "left").select(
        "id",
        "community",
        F.col("degree").alias("k"),
        (
            F.coalesce(F.col("link"), F.lit(0)).cast(kind) * F.lit(total).cast(kind)
            - F.col("total").cast(kind) * F.col("degree").cast(kind)
        ).alias("num"),
    )
    return terms, total


def modularity(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> DataFrame:
    """One row: standard ``q_standard``, the clamped ``q_clamped`` and ``communities``.

    ``q_standard`` sums ``q(v)`` over all graph vertices. ``q_clamped`` sums
    ``max(q(v), 0)`` over vertices with edges, a figure some reports use.
    Both are 0 for an empty graph.
    """
    terms, total = modularity_terms(edges, labels, weight)
    m2 = float(total) ** 2 if total else 1.0
    return terms.agg(
        F.coalesce(F.sum("num"), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.when((F.col("k") > 0) & (F.col("num") > 0), F.col("num"))), F.lit(0)).alias("c"),
        F.count_distinct("community").alias("communities"),
    ).select(
        (F.col("s").cast("double") / F.lit(m2)).alias("q_standard"),
        (F.col("c").cast("double") / F.lit(m2)).alias("q_clamped"),
        F.col("communities").cast("bigint"),
    )


def moved_vertices(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: vertices labelled in both assignments and how many differ."""
    pair = old.select("id", F.col("community").alias("a")).join(
        new.select("id", F.col("community").alias("b")), "id"
    )
    return pair.agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("a") != F.col("b")).alias("moved"),
    )


def membership_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vertices labelled in both assignments whose labels differ."""
    pair = old.select("id", F.col("community").alias("old_community")).join(
        new.select("id", F.col("community").alias("new_community")), "id"
    )
    return pair.where(F.col("old_community") != F.col("new_community"))


def _label_rows(edges: DataFrame, labels: DataFrame, weight: str) -> DataFrame:
    """Edge rows with ``c_src`` and ``c_dst``; unlabelled ends are their own community."""
    lab = labels.select("id", "community")
    kind = labels.schema["community"].dataType
    return (
        edges.join(lab.select(F.col("id").alias("src"), F.col("community").alias("c_src")), "src", "left")
        .join(lab.select(F.col("id").alias("dst"), F.col("community").alias("c_dst")), "dst", "left")
        .select(
            F.coalesce(F.col("c_src"), F.col("src").cast(kind)).alias("c_src"),
            F.coalesce(F.col("c_dst"), F.col("dst").cast(kind)).alias("c_dst"),
            F.col(weight).alias("w"),
        )
    )


def contract_edges(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> DataFrame:
    """One edge per pair of different communities, ``src < dst``, weights summed."""
    rows = _label_rows(edges, labels, weight)
    return (
        rows.where(F.col("c_src") != F.col("c_dst"))
        .groupBy(F.least("c_src", "c_dst").alias("src"), F.greatest("c_src", "c_dst").alias("dst"))
        .agg(F.sum("w").alias("weight"))
    )


def contract_vertices(
    edges: DataFrame,
    labels: DataFrame,
    weight: str = "weight",
    internal: DataFrame | None = None,
) -> DataFrame:
    """One super-vertex per community of a graph vertex.

    ``internal_weight`` is twice the weight of rows inside the community plus
    the members' own internal weights (``internal``: ``id, internal_weight``,
    optional), ``degree`` the weight of rows with exactly one end in it and
    ``members`` the number of graph vertices in it. Communities without any
    outside row are kept.
    """
    rows = _label_rows(edges, labels, weight)
    inside = rows.where(F.col("c_src") == F.col("c_dst")).select(
        F.col("c_src").alias("id"), (F.col("w") * 2).alias("inside"), F.lit(None).alias("cross")
    )
    cross = rows.where(F.col("c_src") != F.col("c_dst")).select(
        F.inline(
            F.array(
                F.struct(F.col("c_src").alias("id"), F.col("w").alias("cross")),
                F.struct(F.col("c_dst").alias("id"), F.col("w").alias("cross")),
            )
        )
    )
    zero = F.lit(0).cast(edges.schema[weight].dataType)
    verts = vertex_labels(edges, labels.select("id", "community"))
    if internal is not None:
        verts = verts.join(internal.select("id", "internal_weight"), "id", "left")
    else:
        verts = verts.withColumn("internal_weight", F.lit(None).cast(edges.schema[weight].dataType))
    members = verts.groupBy(F.col("community").alias("id")).agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("internal_weight"), zero).alias("own_internal"),
    )
    weights = (
        inside.select("id", "inside", F.lit(None).cast(edges.schema[weight].dataType).alias("cross"))
        .unionByName(cross.select("id", F.lit(None).cast(edges.schema[weight].dataType).alias("inside"), "cross"))
        .groupBy("id")
        .agg(F.sum("inside").alias("inside"), F.sum("cross").alias("cross"))
    )
    return members.join(weights, "id", "left").select(
        "id",
        (F.col("own_internal") + F.coalesce("inside", zero)).alias("internal_weight"),
        F.coalesce("cross", zero).alias("degree"),
        F.col("members").cast("bigint"),
    )


def community_peers(labels: DataFrame) -> DataFrame:
    """Each vertex with every vertex of its community, itself included, sorted.

    The output repeats a community's member list once per member, so it is
    quadratic in the size of the largest community.
    """
    lists = labels.groupBy("community").agg(F.sort_array(F.collect_set("id")).alias("peers"))
    return labels.select("id", "community").join(splittable(lists, "community"), "community").select("id", "community", "peers")


def final_communities(level1: DataFrame, level2: DataFrame) -> DataFrame:
    """Compose two assignments: a vertex's level-1 label mapped through level 2."""
    up = level2.select(F.col("id").alias("community"), F.col("community").alias("_up"))
    return level1.join(up, "community", "left").select(
        "id", F.coalesce("_up", "community").alias("community")
    )


def community_members(level1: DataFrame, level2: DataFrame) -> DataFrame:
    """For each final community of a two-level assignment, its original vertices."""
    final = final_communities(level1, level2)
    return final.groupBy("community").agg(
        F.sort_array(F.collect_set("id")).alias("members")
    ).withColumn("size", F.size("members").cast("bigint"))


def community_report(edges: DataFrame, labels: DataFrame, weight: str = "weight") -> DataFrame:
    """Per community label: members, members with edges, internal and cut weight.

    A row whose other end has no label counts as cut; a loop inside a
    community counts once toward its internal weight.
    """
    lab = labels.select("id", "community")
    ends = (
        edges.join(lab.select(F.col("id").alias("src"), F.col("community").alias("c_src")), "src", "left")
        .join(lab.select(F.col("id").alias("dst"), F.col("community").alias("c_dst")), "dst", "left")
    )
    same = F.coalesce(F.col("c_src") == F.col("c_dst"), F.lit(False))
    internal = ends.where(same).groupBy(F.col("c_src").alias("community")).agg(
        F.sum(weight).alias("internal_weight")
    )
    cut = (
        ends.where(~same)
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("c_src").alias("community"), F.col(weight).alias("w")),
                    F.struct(F.col("c_dst").alias("community"), F.col(weight).alias("w")),
                )
            )
        )
        .where(F.col("community").isNotNull())
        .groupBy("community")
        .agg(F.sum("w").alias("cut_weight"))
    )
    active_ids = graph_vertices(edges).withColumn("_active", F.lit(1))
    members = lab.join(active_ids, "id", "left").groupBy("community").agg(
        F.count(F.lit(1)).alias("members"), F.count("_active").alias("active")
    )
    zero = F.lit(0).cast(edges.schema[weight].dataType)
    return (
        members.join(internal, "community", "left")
        .join(cut, "community", "left")
        .select(
            "community",
            F.col("members").cast("bigint"),
            F.col("active").cast("bigint"),
            F.coalesce("internal_weight", zero).alias("internal_weight"),
            F.coalesce("cut_weight", zero).alias("cut_weight"),
        )
    )


__all__ = [
    "alternating_score",
    "best_community",
    "community_links",
    "community_members",
    "community_peers",
    "community_report",
    "community_totals",
    "contract_edges",
    "contract_vertices",
    "exact_type",
    "final_communities",
    "links_to_communities",
    "membership_changes",
    "merging_score",
    "modularity",
    "modularity_gain",
    "modularity_terms",
    "moved_vertices",
    "relabel_communities",
    "singleton_communities",
    "vertex_labels",
]
