"""Keeping a stored community assignment useful between clustering runs.

An assignment has one row ``id, community`` per vertex. The operators follow communities from one run to
the next, place newcomers, split communities that fell apart, measure how well the assignment still
fits new interactions, and describe the communities to readers. Joins attach labels to stored tables,
so that Spark can split the partition of a hub or a giant community at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.pairs import both_ends
from edgeloom.operators.components import connected_components
from edgeloom.operators.graph import graph_vertices, simple_pairs
from edgeloom.session import materialize
from edgeloom.sources.nodes import normalized_records


def match_communities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every old and new community with common members, and whether the old one continues in the new one.

    ``overlap`` is the share of common members in all members of the two. A community continues where each
    is the other's best match; equal overlaps, compared as exact fractions, go to the smallest label.
    """
    sizes = lambda labels, name: labels.groupBy("community").agg(F.count("*").alias(f"{name}_size"))
    a, b = (x.withColumnRenamed("community", f"{n}_community") for x, n in ((old, "old"), (new, "new")))
    shared = a.join(b, "id").groupBy("old_community", "new_community").agg(F.count("*").alias("shared"))
    sized = shared
    for labels, name in ((old, "old"), (new, "new")):
        sized = sized.join(sizes(labels, name).withColumnRenamed("community", f"{name}_community"), f"{name}_community")
    union = F.col("old_size") + F.col("new_size") - F.col("shared")
    # 25 digits tell any two different fractions of communities below 10^12 members apart.
    exact = F.col("shared").cast("decimal(12,0)") * F.lit("1e25").cast("decimal(26,0)") / union.cast("decimal(13,0)")
    first = lambda mine, other: F.row_number().over(Window.partitionBy(mine).orderBy(F.desc("exact"), other)) == 1
    return sized.withColumn("exact", exact).select(
        "old_community",
        "new_community",
        "shared",
        (F.col("shared") / union).alias("overlap"),
        (first("old_community", "new_community") & first("new_community", "old_community")).alias("continues"),
    )


def place_newcomers(edges: DataFrame, stored: DataFrame) -> DataFrame:
    """Every stored vertex and every vertex of ``edges`` with its community, without clustering anew.

    Stored vertices keep theirs (``source`` 'stored'). Others join the community of stored vertices they have the most
    weight with ('placed', with that ``link_weight``; ties to the smallest label), or stay 'alone' under their own id.
    """
    label = lambda end: stored.select(F.col("id").alias(end), F.col("community").alias(f"{end}_community"))
    rows = edges.join(label("src"), "src", "left").join(label("dst"), "dst", "left")
    at_src = F.col("src_community").isNull()
    joins = rows.where(at_src != F.col("dst_community").isNull()).select(
        F.when(at_src, F.col("src")).otherwise(F.col("dst")).alias("id"),
        F.coalesce("src_community", "dst_community").alias("community"),
        "weight",
    )
    per_community = joins.groupBy("id", "community").agg(F.sum("weight").alias("link"))
    best = per_community.groupBy("id").agg(F.min(F.struct((-F.col("link")).alias("less"), "community")).alias("best"))
    new = graph_vertices(edges).join(stored, "id", "left_anti").join(best, "id", "left")
    found = F.col("best").isNotNull()
    placed = new.select(
        "id",
        F.coalesce("best.community", "id").alias("community"),
        F.when(found, "placed").otherwise("alone").alias("source"),
        (-F.col("best.less")).alias("link_weight"),
    )
    kept = stored.select("id", "community", F.lit("stored").alias("source"), F.lit(None).cast("long").alias("link_weight"))
    return kept.unionByName(placed)


def inner_links(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """``src < dst, community`` for the distinct links between members of one community."""
    label = lambda end: assignment.select(F.col("id").alias(end), F.col("community").alias(f"c_{end}"))
    pairs = simple_pairs(edges).join(label("src"), "src").join(label("dst"), "dst")
    return pairs.where("c_src = c_dst").select("src", "dst", F.col("c_src").alias("community"))


def split_broken_communities(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Every stored vertex with the ``piece`` of its community that links inside the community hold together.

    A piece is named by its smallest vertex. ``pieces`` is the number of pieces of the community, 1 if it is whole.
    """
    parts = connected_components(inner_links(edges, assignment), assignment.select("id"))
    pieces = parts.groupBy(F.col("component").alias("piece")).agg(F.count("*").alias("piece_size"))
    labelled = materialize(assignment.join(parts.withColumnRenamed("component", "piece"), "id"), "pieces")
    per_community = labelled.where("id = piece").groupBy("community").agg(F.count("*").alias("pieces"))
    return labelled.join(pieces, "piece").join(per_community, "community").select(
        "id", "community", "piece", "piece_size", "pieces"
    )


def utc_day(rows: DataFrame, column: str) -> Column:
    """The UTC calendar day of a timestamp column, whatever the session's time zone. Timestamps without a zone are in UTC."""
    if rows.schema[column].dataType.typeName() == "timestamp_ntz":
        return F.col(column).cast("date")
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int"))


def drift_by_month(interactions: DataFrame, assignment: DataFrame) -> DataFrame:
    """How well the stored communities fit the interactions of every UTC month.

    A vertex without a community is its own. Rows are first added up per month and pair, so every later step
    works on that smaller table, for all months at once.
    """
    month = F.trunc(utc_day(interactions, "seen_at"), "month")
    pairs = interactions.groupBy(
        month.alias("month"), F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).agg(F.sum("weight").alias("weight"))
    pairs = materialize(pairs, "monthly-pairs")
    for end in ("a", "b"):
        label = assignment.select(F.col("id").alias(end), F.struct(F.lit(True).alias("placed"), F.col("community").alias("c")).alias(f"l_{end}"))
        own = F.struct(F.lit(False).alias("placed"), F.col(end).alias("c"))
        pairs = pairs.join(label, end, "left").withColumn(f"l_{end}", F.coalesce(f"l_{end}", own))
    pairs = materialize(pairs, "labelled-pairs")
    inside = F.when(F.col("l_a") == F.col("l_b"), F.col("weight")).otherwise(0)
    totals = pairs.groupBy("month").agg(
        F.count_if(F.col("a") != F.col("b")).alias("links"), F.sum("weight").alias("weight"), F.sum(inside).alias("inside_weight")
    )
    first = pairs.where("a != b").groupBy("a", "b").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count("*").alias("new_links"))
    end = lambda x: F.struct(F.col(x).alias("id"), F.col(f"l_{x}").alias("label"), "weight")
    ends = pairs.select("month", F.inline(F.array(end("a"), end("b"))))
    vertices = ends.groupBy("month", "label", "id").agg(F.sum("weight").alias("s"))
    communities = vertices.groupBy("month", "label").agg(F.sum("s").alias("s"), F.count("*").alias("n"))
    squares = communities.groupBy("month").agg(
        F.sum("n").alias("vertices"),
        F.sum(F.when(~F.col("label.placed"), F.col("n")).otherwise(0)).alias("unplaced"),
        F.sum(F.pow(F.col("s").cast("double"), 2)).alias("squares"),
    )
    weight = F.col("weight").cast("double")
    q = F.col("inside_weight") / weight - F.col("squares") / (4 * weight * weight)
    return totals.join(squares, "month").join(new, "month", "left").select(
        "month", "vertices", "unplaced", "links", F.coalesce("new_links", F.lit(0)).alias("new_links"), "weight", "inside_weight", q.alias("q")
    )


def community_directory(assignment: DataFrame, edges: DataFrame, records: DataFrame) -> DataFrame:
    """One row per community: its size, its best linked member with a name, and the group most members carry.

    The leader is linked to the most other members (ties to the smallest id). A vertex's group and name are the
    smallest non-empty ones among its records; of equally common groups the smallest is taken.
    """
    known = normalized_records(records).where("node_id is not null").groupBy(F.col("node_id").alias("id")).agg(
        F.min("group_code").alias("group"), F.min("name").alias("name")
    )
    degrees = inner_links(edges, assignment).select(F.inline(both_ends())).groupBy("id").agg(F.count("*").alias("links"))
    members = assignment.join(degrees, "id", "left").join(known, "id", "left")
    members = materialize(members.fillna(0, "links"), "described-members")
    leader = F.min(F.struct((-F.col("links")).alias("fewer"), "id", "name")).alias("leader")
    sizes = members.groupBy("community").agg(F.count("*").alias("members"), leader)
    groups = members.where("group is not null").groupBy("community", "group").agg(F.count("*").alias("n"))
    top = groups.groupBy("community").agg(F.min(F.struct((-F.col("n")).alias("fewer"), "group")).alias("top"))
    return sizes.join(top, "community", "left").select(
        "community",
        "members",
        F.col("leader.id").alias("leader"),
        (-F.col("leader.fewer")).alias("leader_links"),
        F.col("leader.name").alias("leader_name"),
        F.col("top.group").alias("top_group"),
        F.coalesce(-F.col("top.fewer"), F.lit(0)).alias("top_group_members"),
    )
