"""Triangle operators on the small graphs and against brute force."""

import itertools
import random

import pytest

from edgeloom.operators import triangles as t

from helpers import complete, rows_and_plan_with_tiny_partitions


def plain(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


DIRTY = [(1, 2), (2, 1), (1, 3), (1, 3), (2, 3), (3, 3)]


def test_common_neighbors_dirty(spark):
    got = {(r.src, r.dst): list(r.common) for r in t.common_neighbors(plain(spark, DIRTY)).collect()}
    assert got == {(1, 2): [3], (2, 1): [3], (1, 3): [2], (2, 3): [1]}


def test_common_neighbors_bag_dirty(spark):
    got = {(r.src, r.dst): list(r.common) for r in t.common_neighbors_bag(plain(spark, DIRTY)).collect()}
    assert got == {
        (1, 2): [3, 3],
        (2, 1): [3],
        (1, 3): [2, 2, 3, 3],
        (2, 3): [1, 1, 3],
        (3, 3): [1, 1, 2, 3, 3],
    }


def test_diamond_counts_and_filter(spark):
    diamond = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5)]
    counts = {(r.src, r.dst): r.triangles for r in t.edge_triangle_count(plain(spark, diamond)).collect()}
    assert counts == {(1, 2): 1, (1, 3): 1, (2, 3): 2, (2, 4): 1, (3, 4): 1, (4, 5): 0}
    kept = t.triangle_support_filter(t.edge_triangle_count(plain(spark, diamond)), 2).collect()
    assert [(r.src, r.dst) for r in kept] == [(2, 3)]
    assert t.k_truss(plain(spark, diamond), s=2).count() == 0


def test_star_keeps_zero_counts(spark):
    star = [(0, i) for i in range(1, 6)]
    counts = t.edge_triangle_count(plain(spark, star)).collect()
    assert len(counts) == 5 and all(r.triangles == 0 for r in counts)


def test_cliques_threshold_is_inclusive(spark):
    cliques = complete(range(1, 13)) + [(12, 13)] + complete(range(13, 24))
    counts = t.edge_triangle_count(plain(spark, cliques))
    assert t.triangle_support_filter(counts, 10).count() == 66


def brute_support(pairs):
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    links = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    return adj, {(a, b): len(adj[a] & adj[b]) for a, b in links}


def brute_truss(pairs, s):
    links = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    while True:
        _, sup = brute_support(list(links))
        keep = {e for e in links if sup[e] >= s}
        if keep == links:
            return {e: sup[e] for e in links}
        links = keep


def random_graph(seed, n=40, p=0.3, hubs=2):
    rng = random.Random(seed)
    pairs = [(a, b) for a, b in itertools.combinations(range(n), 2) if rng.random() < p]
    pairs += [(h, v) for h in range(hubs) for v in range(n) if rng.random() < 0.9]
    pairs += [(b, a) for a, b in pairs[:10]] + pairs[:5] + [(3, 3), (7, 7)]
    return pairs


def test_bags_match_brute_force_and_triangles_know_their_row_counts(spark):
    pairs = random_graph(8)
    bags = {}
    for a, b in pairs:
        bags.setdefault(a, []).append(b)
        bags.setdefault(b, []).append(a)
    rows = plain(spark, pairs)
    found = t.common_neighbors_bag(rows)
    got = [(r.src, r.dst, r.common) for r in found.collect()]
    assert sorted(got) == sorted((a, b, sorted(w for w in bags[a] if w in bags[b])) for a, b in set(pairs))
    triangles, _ = t.triangle_stages(t.counted_pairs(rows), with_rows=True)
    count = lambda a, b: pairs.count((a, b)) + pairs.count((b, a))
    for r in triangles.collect():
        assert (r.m_uv, r.m_uw, r.m_vw) == (count(r.u, r.v), count(r.u, r.w), count(r.v, r.w))


def test_counts_match_brute_force(spark):
    pairs = random_graph(1)
    adj, sup = brute_support(pairs)
    got = {(r.src, r.dst): r.support for r in t.link_support(t.simple_pairs(plain(spark, pairs))).collect()}
    assert got == sup
    total = sum(sup.values()) // 3
    assert t.global_triangle_count(plain(spark, pairs)).collect()[0].triangles == total
    per_vertex = {r.id: r.triangles for r in t.vertex_triangle_count(plain(spark, pairs)).collect()}
    assert sum(per_vertex.values()) == 3 * total


def test_links_with_their_lists_are_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(t, "BROADCAST_LINKS", 0)
    pairs = random_graph(6)
    triangles, _ = t.triangle_stages(t.simple_pairs(plain(spark, pairs)))
    rows, plan = rows_and_plan_with_tiny_partitions(triangles)
    adj, sup = brute_support(pairs)
    assert len(rows) == len({frozenset(r) for r in rows}) == sum(sup.values()) // 3
    assert all(r.v in adj[r.u] and r.w in adj[r.u] & adj[r.v] for r in rows)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan.split("Initial Plan")[0]


def test_k_truss_matches_brute_force(spark):
    pairs = random_graph(2, n=30, p=0.45)
    expected = brute_truss(pairs, 5)
    got = {(r.src, r.dst): r.support for r in t.k_truss(plain(spark, pairs), s=5).collect()}
    assert got == expected and got


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_approx_triangle_count_within_ten_percent(spark, seed):
    pairs = random_graph(seed, n=90, p=0.3)
    _, sup = brute_support(pairs)
    exact = sum(sup.values()) / 3
    estimate = lambda **options: t.approx_triangle_count(plain(spark, pairs), **options).collect()[0].triangles_estimate
    assert abs(estimate() - exact) <= 0.1 * exact
    assert estimate(error=0) == pytest.approx(exact)


@pytest.mark.parametrize("pairs,exact", [([(1, 2), (2, 3), (3, 1)], 1), ([(1, 2), (2, 3)], 0), ([(1, 1)], 0)])
def test_approx_triangle_count_of_tiny_graphs_is_exact(spark, pairs, exact):
    assert t.approx_triangle_count(plain(spark, pairs)).collect()[0].triangles_estimate == exact


def test_a_hubs_neighborhood_is_joined_in_several_tasks(spark):
    edges = spark.range(12_000).selectExpr("if(id < 3000, 0, id) AS src", "id + 20000 AS dst")
    sizes = t.edge_neighborhoods(edges).selectExpr("sum(size(src_neighbors))", "sum(size(dst_neighbors))")
    rows, plan = rows_and_plan_with_tiny_partitions(sizes)
    assert "SortMergeJoin(skew=true)" in plan and tuple(rows[0]) == (3000 * 3000 + 9000, 12_000)
