"""Triangles of the simple undirected graph, per link, per vertex and in total.

Enumeration follows the degree-ordering method for counting triangles in
MapReduce (Suri and Vassilvitskii, 2011): every link is oriented from the
endpoint with the smaller ``(degree, id)`` to the larger one. A vertex then
has at most sqrt(2m) out-neighbours, so the out-list collected per vertex is
bounded whatever the hubs look like, and a triangle ``u < v < w`` (in that
order) is found exactly once, on its link ``u -> v``, as the intersection of
the out-lists of ``u`` and ``v``. Nothing ever holds a hub's whole
neighbourhood, and no pairs are emitted within a vertex's neighbourhood.

The joins that attach a per-vertex value to links are equi-joins on the
vertex id, where a hub's key can carry a large share of the rows. They go
through ``skew.split_join``: the few heavy vertices join by a broadcast of
bounded size, all others by a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.pairs import both_ends
from edgeloom.operators.graph import neighbors, simple_pairs
from edgeloom.operators.skew import DEFAULT_MAX_KEYS, heavy_keys, split_join, splittable
from edgeloom.session import materialize, materialize_observing, release

BROADCAST_LINKS = 2_000_000  # with fewer links, Spark may well send all out-lists to every task


def link_degrees(pairs: DataFrame) -> DataFrame:
    """``id, degree`` over the simple links ``pairs`` (``src < dst``)."""
    return (
        pairs.select(F.inline(both_ends()))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def oriented_links(pairs: DataFrame, max_heavy: int = DEFAULT_MAX_KEYS) -> DataFrame:
    """Each link as ``u -> v`` with ``(degree(u), u) < (degree(v), v)``."""
    deg = link_degrees(pairs)
    return _orient(pairs, deg, heavy_keys(deg, "id", "degree", max_heavy)).select("u", "v")


def _orient(pairs: DataFrame, deg: DataFrame, heavy: DataFrame) -> DataFrame:
    """``u, v, d_v``, and ``m`` if given: each link from its lower to its upper end, with the upper end's degree."""
    others = [c for c in pairs.columns if c == "m"]
    p = split_join(
        pairs,
        deg.select(F.col("id").alias("src"), F.col("degree").alias("d_src")),
        "src",
        heavy.select(F.col("id").alias("src")),
    )
    p = split_join(
        p,
        deg.select(F.col("id").alias("dst"), F.col("degree").alias("d_dst")),
        "dst",
        heavy.select(F.col("id").alias("dst")),
    )
    src_first = (F.col("d_src") < F.col("d_dst")) | (
        (F.col("d_src") == F.col("d_dst")) & (F.col("src") < F.col("dst"))
    )
    return p.select(
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.greatest("d_src", "d_dst").alias("d_v"),
        *others,
    )


def enumerate_triangles(pairs: DataFrame, max_heavy: int = DEFAULT_MAX_KEYS) -> DataFrame:
    """Every triangle of the simple links ``pairs`` once, as ``u, v, w``; see ``triangle_stages``."""
    return triangle_stages(pairs, max_heavy)[0]


def triangle_stages(
    pairs: DataFrame, max_heavy: int = DEFAULT_MAX_KEYS, with_rows: bool = False
) -> tuple[DataFrame, list[DataFrame]]:
    """Every triangle of the simple links ``pairs`` once, as ``u, v, w``.

    ``with_rows`` adds how many rows each of its links stands for (column ``m`` of ``pairs``), as ``m_uv, m_uw, m_vw``.
    The out-lists then come with the counts above 1.

    Returns the triangles and the materialized stages they read, which the
    caller may ``release`` once it has materialized what it needs.

    ``u`` has the smallest and ``w`` the largest ``(degree, id)``. The heavy
    vertices (degree at least 2m / ``max_heavy``) and the oriented links are
    materialized first, so each later join reads a plain scan. The out-list
    of a link's upper end ``v`` is attached by ``split_join``: a heavy vertex
    only points to other heavy vertices, so the broadcast part holds at most
    ``max_heavy`` lists of at most ``max_heavy`` ids each, while the lists of
    all other vertices take a shuffle join.

    The third vertex comes after ``v`` in the order, so a link only carries the part of
    its lower end's out-list that follows ``v``: half of the ids on average, and no row at all for
    the last one. The shuffle join holds the lists of ``v`` in memory, about as many ids per task as
    there are links in it. So the links with their lists, by far the larger side, are never sorted or spilled.
    """
    deg = link_degrees(pairs)
    heavy = materialize(heavy_keys(deg, "id", "degree", max_heavy), "heavy")
    oriented, size = materialize_observing(_orient(pairs, deg, heavy), {"links": F.count("*")}, "oriented")
    ordered = F.sort_array(F.collect_list(F.struct("d_v", "v"))).getField("v")
    again = [F.map_from_entries(F.collect_list(F.when(F.col("m") > 1, F.struct("v", "m")))).alias("again_u")] if with_rows else []
    linked = oriented.where("u is not null")  # a join asks for this on one side only; said here, both sides share a shuffle
    out = linked.groupBy("u").agg(ordered.alias("out_u"), *again)
    again_u, again_v = (["again_u"], [F.col("again_u").alias("again_v")]) if with_rows else ([], [])
    later = F.slice("out_u", F.col("at") + 2, F.size("out_u"))
    wedges = out.select("u", "out_u", *again_u, F.posexplode("out_u").alias("at", "v")).where("at + 1 < size(out_u)")
    lists = out.select(F.col("u").alias("v"), F.col("out_u").alias("out_v"), *again_v)
    joined = split_join(
        wedges.select("u", "v", later.alias("later"), *again_u),
        lists.hint("shuffle_hash") if size["links"] > BROADCAST_LINKS else lists,
        "v",
        heavy.select(F.col("id").alias("v")),
    )
    triangles = joined.select(
        "u", "v", F.explode(F.array_intersect("later", "out_v")).alias("w"), *again_u, *(["again_v"] if with_rows else [])
    )
    if with_rows:
        rows = lambda end, other: F.coalesce(F.try_element_at(f"again_{end}", F.col(other)), F.lit(1)).cast("int").alias(f"m_{end}{other}")
        triangles = triangles.select("u", "v", "w", rows("u", "v"), rows("u", "w"), rows("v", "w"))
    return triangles, [heavy, oriented]


def _triangle_links(tri: DataFrame, with_third: bool = False) -> DataFrame:
    """Credit each triangle to its three links as ``src < dst`` (and ``third``)."""

    def link(x: str, y: str, z: str):
        fields = [F.least(x, y).alias("src"), F.greatest(x, y).alias("dst")]
        if with_third:
            fields.append(F.col(z).alias("third"))
        return F.struct(*fields)

    return tri.select(
        F.inline(F.array(link("u", "v", "w"), link("u", "w", "v"), link("v", "w", "u")))
    )


def link_support(pairs: DataFrame) -> DataFrame:
    """``src, dst, support`` for every simple link, zero included.

    The result is materialized, and the intermediate stages are deleted.
    """
    pairs = materialize(pairs, "links")
    triangles, stages = triangle_stages(pairs)
    counts = (
        _triangle_links(triangles)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    support = materialize(
        pairs.join(counts, ["src", "dst"], "left").select(
            "src", "dst", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
        ),
        "support",
    )
    for stage in [*stages, pairs]:
        release(stage)
    return support


def _keep(result: DataFrame, stages: list[DataFrame], name: str) -> DataFrame:
    """Materialize ``result``, then delete the stages it was computed from."""
    kept = materialize(result, name)
    for stage in stages:
        release(stage)
    return kept


def _distinct_rows(edges: DataFrame) -> DataFrame:
    """Distinct oriented rows without loops, with their canonical pair key."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
        .withColumn("_a", F.least("src", "dst"))
        .withColumn("_b", F.greatest("src", "dst"))
    )


def _by_pair(per_pair: DataFrame) -> DataFrame:
    return per_pair.withColumnRenamed("src", "_a").withColumnRenamed("dst", "_b")


def edge_triangle_count(edges: DataFrame) -> DataFrame:
    """Triangles through each distinct row ``(src, dst)``, ``src != dst``, zero included."""
    rows = materialize(_distinct_rows(edges), "distinct-rows")  # stored, so that the input is computed once
    support = link_support(rows.select(F.col("_a").alias("src"), F.col("_b").alias("dst")).distinct())
    result = rows.join(_by_pair(support), ["_a", "_b"]).select("src", "dst", F.col("support").alias("triangles"))
    return _keep(result, [rows, support], "triangle-counts")


def triangle_support_filter(counts: DataFrame, k: int = 10, column: str = "triangles") -> DataFrame:
    """Rows of a triangle-count table with ``column >= k`` (one pass, no recount)."""
    return counts.where(F.col(column) >= k)


def common_neighbors(edges: DataFrame) -> DataFrame:
    """Per distinct row ``(src, dst)``, ``src != dst``: the sorted common neighbours."""
    pairs = materialize(simple_pairs(edges), "links")
    triangles, stages = triangle_stages(pairs)
    thirds = (
        _triangle_links(triangles, with_third=True)
        .groupBy("src", "dst")
        .agg(F.sort_array(F.collect_list("third")).alias("common"))
    )
    result = _distinct_rows(edges).join(_by_pair(thirds), ["_a", "_b"], "left").select(
        "src",
        "dst",
        F.coalesce("common", F.array().cast("array<bigint>")).alias("common"),
    )
    return _keep(result, [*stages, pairs], "common")


def counted_pairs(edges: DataFrame) -> DataFrame:
    """Each link once as ``src < dst``: its number of rows ``m``, and whether rows go ``forth`` (as ``src, dst``) and ``back``."""
    forth = F.col("src") < F.col("dst")
    ends = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    rows = edges.where("src != dst").select(*ends, forth.alias("forth")).groupBy("src", "dst")
    return rows.agg(F.count("*").cast("int").alias("m"), F.bool_or("forth").alias("forth"), F.bool_or(~F.col("forth")).alias("back"))


def common_neighbors_bag(edges: DataFrame) -> DataFrame:
    """Common neighbours with the multiplicities of the raw adjacency bag.

    Each row ``(a, b)`` adds ``b`` to the bag of ``a`` and ``a`` to the bag of
    ``b``. For a distinct row ``(s, d)`` the result lists every element of
    bag(s), as often as it occurs there, that also occurs in bag(d). Loop rows
    ``(s, s)`` get all of bag(s).

    Built without copying adjacency lists onto edges: for ``s != d`` the
    elements are the simple common neighbours ``w`` (from triangle
    enumeration), plus ``s`` itself when ``s`` has a loop and ``d`` when ``d``
    has one; each repeats as often as it occurs in bag(s). The triangles carry how
    often their links occur, and both orientations of a link are built from one list.
    """
    pairs = materialize(counted_pairs(edges), "links")
    loops = edges.where("src = dst").groupBy(F.col("src").alias("v")).agg((2 * F.count("*")).cast("int").alias("loop_m"))
    loops = materialize(loops, "loops")
    triangles, stages = triangle_stages(pairs, with_rows=True)

    # A link's common element w, and how often it occurs in the bags of src and dst.
    def item(x: str, y: str, z: str, m_x: str, m_y: str):
        in_order = F.col(x) < F.col(y)
        low, high = F.when(in_order, F.col(m_x)).otherwise(F.col(m_y)), F.when(in_order, F.col(m_y)).otherwise(F.col(m_x))
        return F.struct(
            F.least(x, y).alias("src"), F.greatest(x, y).alias("dst"), F.col(z).alias("w"), low.alias("m_src"), high.alias("m_dst")
        )

    thirds = triangles.select(
        F.inline(
            F.array(
                item("u", "v", "w", "m_uw", "m_vw"), item("u", "w", "v", "m_uv", "m_vw"), item("v", "w", "u", "m_uv", "m_uw")
            )
        )
    )
    looped = lambda end: pairs.join(loops.withColumnRenamed("v", end), end)
    src_items = looped("src").select("src", "dst", F.col("src").alias("w"), F.col("loop_m").alias("m_src"), F.col("m").alias("m_dst"))
    dst_items = looped("dst").select("src", "dst", F.col("dst").alias("w"), F.col("m").alias("m_src"), F.col("loop_m").alias("m_dst"))
    items = thirds.unionByName(src_items).unionByName(dst_items)
    per_pair = items.groupBy("src", "dst").agg(F.sort_array(F.collect_list(F.struct("w", "m_src", "m_dst"))).alias("items"))

    def bag(count: str):
        repeated = F.flatten(F.transform("items", lambda x: F.array_repeat(x["w"], x[count])))
        return F.coalesce(repeated, F.array().cast("array<bigint>"))

    row = lambda a, b, there, count: F.when(
        F.col(there), F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), bag(count).alias("common"))
    )
    both = F.array_compact(F.array(row("src", "dst", "forth", "m_src"), row("dst", "src", "back", "m_dst")))
    pair_rows = pairs.join(per_pair, ["src", "dst"], "left").select(F.inline(both))

    other = lambda a, b: looped(a).select(F.col(a).alias("v"), F.col(b).alias("w"), "m")
    own = loops.select("v", F.col("v").alias("w"), F.col("loop_m").alias("m"))
    bags = other("src", "dst").unionByName(other("dst", "src")).unionByName(own).groupBy("v").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat("w", F.col("m"))))).alias("common")
    )
    loop_rows = bags.select(F.col("v").alias("src"), F.col("v").alias("dst"), "common")
    return _keep(pair_rows.unionByName(loop_rows), [*stages, pairs, loops], "common-bag")


def edge_neighborhoods(edges: DataFrame) -> DataFrame:
    """Both endpoints' sorted neighbour sets attached to each distinct row ``src != dst``.

    The output itself repeats a hub's list on every one of its links, so its
    size is the sum of squared degrees; prefer ``common_neighbors`` or
    ``edge_triangle_count`` when only the intersection is needed.
    """
    lists = neighbors(edges, simple=True)
    rows = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    for end in ("src", "dst"):
        own = lists.select(F.col("id").alias(end), F.col("neighbors").alias(f"{end}_neighbors"))
        rows = rows.join(splittable(own, end), end)  # a hub's rows are divided over tasks
    return rows.select("src", "dst", "src_neighbors", "dst_neighbors")


def global_triangle_count(edges: DataFrame) -> DataFrame:
    """One row: ``triangles`` and ``pairs`` (links) of the simple graph."""
    pairs = materialize(simple_pairs(edges), "links")
    triangles, stages = triangle_stages(pairs)
    tri = triangles.agg(F.count(F.lit(1)).alias("triangles"))
    links = pairs.agg(F.count(F.lit(1)).alias("pairs"))
    result = tri.crossJoin(links).select(
        F.col("triangles").cast("bigint"), F.col("pairs").cast("bigint")
    )
    return _keep(result, [*stages, pairs], "triangle-total")


def vertex_triangle_count(edges: DataFrame) -> DataFrame:
    """Per vertex: ``degree``, ``triangles`` through it and local ``clustering``."""
    from edgeloom.operators.graph import simple_degree

    pairs = materialize(simple_pairs(edges), "links")
    triangles, stages = triangle_stages(pairs)
    per_vertex = (
        triangles
        .select(F.explode(F.array("u", "v", "w")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    deg = simple_degree(edges)
    joined = deg.join(per_vertex, "id", "left").select(
        "id", "degree", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
    result = joined.withColumn(
        "clustering",
        F.when(
            F.col("degree") >= 2,
            2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)),
        ),
    )
    return _keep(result, [*stages, pairs], "vertex-triangles")


def support_distribution(edges: DataFrame) -> DataFrame:
    """Links per support value, and links with at least that support."""
    dist = link_support(simple_pairs(edges)).groupBy("support").agg(
        F.count(F.lit(1)).alias("links")
    )
    # One row per distinct support value: at most the largest degree.
    w = Window.orderBy(F.col("support").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return dist.withColumn("links_at_least", F.sum("links").over(w).cast("bigint"))


def top_supported_links(edges: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` links by support, ties by smaller then larger id."""
    order = [F.col("support").desc(), F.col("src"), F.col("dst")]
    best = link_support(simple_pairs(edges)).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "src",
        "dst",
        "support",
    )


def k_truss(edges: DataFrame, s: int = 10) -> DataFrame:
    """The largest link set in which every link lies on at least ``s`` triangles within it.

    Iterates support counting and pruning until no link is dropped; each
    round's surviving links are checkpointed, so plans stay one round deep.
    Links below ``s`` in the whole graph can never qualify, which makes the
    first round the one-pass filter.
    """
    current = link_support(simple_pairs(edges))
    size = current.count()
    while True:
        kept = materialize(current.where(F.col("support") >= s).select("src", "dst"))
        kept_size = kept.count()
        release(current)
        current = link_support(kept)
        release(kept)
        if kept_size == size:
            return current
        size = kept_size


def _sampled_supports(pairs: DataFrame, degrees: DataFrame, share: float, seed: int) -> DataFrame:
    """One row: number ``n`` of triangles on a sample of links, and the sum of their squares per link, ``squares``."""
    buckets = 1 << 30
    drawn = F.pmod(F.xxhash64("src", "dst", F.lit(seed)), F.lit(buckets)) < F.lit(round(share * buckets))
    end = lambda name, d: degrees.select(F.col("id").alias(name), F.col("degree").alias(d))
    links = pairs.where(drawn).join(end("src", "d1"), "src").join(end("dst", "d2"), "dst")
    low_src = (F.col("d1") < F.col("d2")) | ((F.col("d1") == F.col("d2")) & (F.col("src") < F.col("dst")))
    links = links.select(
        F.when(low_src, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(low_src, F.col("dst")).otherwise(F.col("src")).alias("b"),
    )
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("w")), F.struct(F.col("dst").alias("a"), F.col("src").alias("w")))
    adjacent = pairs.select(F.inline(ends))
    wedges = links.join(adjacent, "a").where("w != b")
    closed = wedges.join(adjacent.withColumnRenamed("a", "b"), ["b", "w"], "left_semi")
    supports = closed.groupBy("a", "b").agg(F.count("*").cast("double").alias("t"))
    return supports.agg(F.coalesce(F.sum("t"), F.lit(0.0)).alias("n"), F.coalesce(F.sum(F.col("t") * F.col("t")), F.lit(0.0)).alias("squares"))


def approx_triangle_count(edges: DataFrame, error: float = 0.1, seed: int = 17) -> DataFrame:
    """Estimate of the total triangle count within ``error`` (relative), from a sample of links.

    One rule holds at every size: the sample, drawn by a hash of the link and ``seed``, starts with 1 link in 16 and grows
    fourfold until its standard error is at most a quarter of ``error``, or all links are in it and the count is exact. For
    each sampled link the exact number of common neighbours is counted through its lower-degree endpoint.
    """
    pairs = materialize(simple_pairs(edges), "links")
    degrees = materialize(link_degrees(pairs), "degrees")
    for share in (1 / 16, 1 / 4, 1.0):
        seen = _sampled_supports(pairs, degrees, share, seed).head()
        estimate = seen["n"] / (3 * share)
        deviation = ((1 - share) * seen["squares"]) ** 0.5 / (3 * share)
        if estimate and deviation <= estimate * error / 4:
            break
    release(pairs)
    release(degrees)
    return edges.sparkSession.createDataFrame([(float(estimate),)], "triangles_estimate double")
