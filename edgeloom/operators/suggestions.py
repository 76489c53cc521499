"""Suggesting missing links by common neighbours, and testing such suggestions on past data.

Two vertices share a neighbour if both are in its list. A vertex's list is split by
the community of its members, since only members of one community are suggested to
each other, and the pairs of each short list are counted.

The members of one community that share a hub can be very many, and listing their pairs
would grow with the square. Such a *crowd* is treated as a whole: a pair's common
crowds are counted from the two vertices' own lists of crowds. Pairs that have nothing but crowds in
common all tie, and ties go to the smallest ids, so each vertex only needs the first
few members of each kind of crowd member: as many as it could be linked to already, and
ten more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.graph import simple_pairs
from edgeloom.operators.positions import with_position
from edgeloom.session import materialize, materialize_counting, release

TOP = 10
CROWD = 256


def _both_ways(pairs: DataFrame, a: str, b: str, *others: str) -> DataFrame:
    """Every row once from each end, as ``v``, ``u`` and ``others``."""
    end = lambda x, y: F.struct(F.col(x).alias("v"), F.col(y).alias("u"), *others)
    return pairs.select(F.inline(F.array(end(a, b), end(b, a))))


def _list_pairs(near: DataFrame) -> DataFrame:
    """``v < u`` and ``common``, how many short lists hold both."""
    lists = near.groupBy("w", "community").agg(F.sort_array(F.collect_list("v")).alias("m")).where("size(m) > 1")
    each = lists.select("m", F.posexplode("m").alias("i", "v"))
    pairs = each.select("v", F.explode(F.slice("m", F.col("i") + 2, F.size("m"))).alias("u"))
    return pairs.groupBy("v", "u").agg(F.count("*").alias("common"))


def _crowd_pairs(members: DataFrame, near: DataFrame, assignment: DataFrame, top: int) -> DataFrame:
    """``v < u`` for the pairs that can be among a vertex's best through common crowds alone.

    ``members`` has each crowd member ``v`` with its ``community`` and its ``crowds``.
    """
    placed = with_position(members, "community", "crowds", "v")
    kinds = placed.groupBy("community", "crowds").agg(F.min("position").alias("first"), F.count("*").alias("members"))
    kinds = materialize(kinds, "crowd-kinds")
    by_crowd = kinds.select("community", "first", "members", F.explode("crowds").alias("w"))
    other = by_crowd.select("community", "w", F.col("first").alias("start"), F.col("members").alias("length"))
    meets = by_crowd.join(other, ["community", "w"]).select("first", "start", "length").distinct()
    home = assignment.select(F.col("id").alias("w"), F.col("community").alias("home"))
    linked = near.join(home, "w").where("community = home").groupBy("v").agg(F.count("*").alias("linked"))
    asks = placed.join(kinds.drop("members"), ["community", "crowds"]).join(linked, "v", "left").select("v", "first", "linked")
    wanted = F.least("length", F.coalesce("linked", F.lit(0)) + top + 1)
    asked = asks.join(meets, "first").select("v", F.explode(F.sequence("start", F.col("start") + wanted - 1)).alias("position"))
    found = asked.join(placed.select("position", F.col("v").alias("u")), "position").where("v != u")
    return found.select(F.least("v", "u").alias("v"), F.greatest("v", "u").alias("u")).distinct()


def suggest_links(edges: DataFrame, assignment: DataFrame, top: int = TOP, crowd: int = CROWD) -> DataFrame:
    """Up to ``top`` missing links per vertex: ``id, rank, suggested, common``.

    Candidates are the members of the vertex's community (``assignment``: id, community) it isn't linked to
    and shares a neighbour with, by falling number of common neighbours, then by smaller id. Common neighbours may lie
    anywhere. ``crowd`` only decides which way pairs are counted, not the result.
    """
    pairs = materialize(simple_pairs(edges), "links")
    near = _both_ways(pairs, "src", "dst").join(assignment.withColumnRenamed("id", "v"), "v")
    near = materialize(near.select(F.col("u").alias("w"), "community", "v"), "members-near")
    sizes = near.groupBy("w", "community").count().where(F.col("count") > crowd).select("w", "community")
    crowds, found = materialize_counting(sizes, F.lit(True), "crowds")
    scored = _list_pairs(near.join(crowds, ["w", "community"], "left_anti"))
    if found:
        own = near.join(crowds, ["w", "community"]).groupBy("v", "community")
        members = materialize(own.agg(F.sort_array(F.collect_list("w")).alias("crowds")), "crowd-members")
        extra = _crowd_pairs(members, near, assignment, top).withColumn("common", F.lit(0).cast("long"))
        scored = scored.unionByName(extra).groupBy("v", "u").agg(F.sum("common").alias("common"))
        for end in ("v", "u"):
            side = members.select(F.col("v").alias(end), F.col("crowds").alias(f"crowds_{end}"))
            scored = scored.join(side, end, "left")
        shared = F.coalesce(F.size(F.array_intersect("crowds_v", "crowds_u")), F.lit(0))
        both = F.col("crowds_v").isNotNull() & F.col("crowds_u").isNotNull()
        scored = scored.select("v", "u", (F.col("common") + F.when(both, shared).otherwise(0)).alias("common"))
    missing = scored.join(pairs.select(F.col("src").alias("v"), F.col("dst").alias("u")), ["v", "u"], "left_anti")
    best = Window.partitionBy("v").orderBy(F.desc("common"), "u")
    ranked = _both_ways(missing, "v", "u", "common").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    result = materialize(ranked.select(F.col("v").alias("id"), "rank", F.col("u").alias("suggested"), "common"), "suggestions")
    for old in (pairs, near, crowds):
        release(old)
    return result


def backtest(interactions: DataFrame, assignment: DataFrame, since: str, top: int = TOP) -> DataFrame:
    """How well links suggested from the rows before ``since`` (such as 2026-10-01T00:00:00Z) foretell the links first seen later.

    ``interactions`` has ``src, dst, seen_at``. One row per ``rank``: vertices with a suggestion there, ``hits`` among them,
    and ``recall``, the share of new links suggested at this rank or a better one to at least one end (null without new links).
    """
    seen = interactions.where("src != dst").groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    moment = F.lit(since).cast(interactions.schema["seen_at"].dataType)
    links = materialize(seen.agg((F.min("seen_at") >= moment).alias("is_new")), "first-seen")
    new = links.where("is_new").select("src", "dst", F.lit(True).alias("hit"))
    suggested = suggest_links(links.where("not is_new"), assignment, top)
    judged = suggested.select(
        "rank", F.least("id", "suggested").alias("src"), F.greatest("id", "suggested").alias("dst")
    ).join(new, ["src", "dst"], "left")
    per_rank = judged.groupBy("rank").agg(F.count("*").alias("suggestions"), F.count("hit").alias("hits"))
    first = judged.where("hit").groupBy("src", "dst").agg(F.min("rank").alias("rank")).groupBy("rank").agg(F.count("*").alias("found"))
    so_far = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)  # at most ``top`` rows
    total = new.agg(F.count("*").alias("new"))
    share = F.sum(F.coalesce("found", F.lit(0))).over(so_far) / F.nullif("new", F.lit(0))
    joined = per_rank.join(first, "rank", "left").crossJoin(total)
    return joined.select("rank", "suggestions", "hits", share.alias("recall"))
