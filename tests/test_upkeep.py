"""PageRank, link suggestions and community upkeep on small graphs, against plain versions. All graphs are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest

from edgeloom.operators import influence, mix, suggestions, upkeep
from edgeloom.operators.positions import with_position

from helpers import edge_df


def labels(spark, of: dict):
    return spark.createDataFrame(list(of.items()), "id long, community long")


def hub_graph(seed: int, n: int) -> list[tuple[int, int]]:
    """Random links, and three hubs that most vertices are linked to."""
    r = random.Random(seed)
    hubs = [(h, v) for h in (0, 1, 2) for v in range(3, n) if r.random() < 0.6]
    return hubs + [(r.randrange(n), r.randrange(n)) for _ in range(2 * n)]


def test_pagerank_equals_a_direct_solution(spark):
    r = random.Random(1)
    rows = [(a, b, r.randint(1, 50)) for a, b in hub_graph(1, 200)] + [(900, 900, 5), (901, 902, 7), (902, 901, 1)]
    weight = defaultdict(int)
    for a, b, w in rows:
        if a != b:
            weight[a, b] += w
            weight[b, a] += w
    ids = sorted({a for a, _ in weight})
    place = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids),) * 2)
    for (a, b), w in weight.items():
        m[place[b], place[a]] = w
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m / m.sum(0), np.full(len(ids), 0.15 / len(ids)))
    got = dict(influence.pagerank(spark.createDataFrame(rows, "src long, dst long, weight long")).collect())
    assert set(got) == set(ids)
    assert max(abs(got[v] / exact[place[v]] - 1) for v in ids) < 5e-5
    assert sum(got.values()) == pytest.approx(1, abs=5e-5)
    assert influence.pagerank(edge_df(spark, [(1, 1)])).count() == 0


def plain_suggestions(pairs, of, top):
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    out = []
    for v in of:
        found = [(-len(near[v] & near[u]), u) for u in of if u != v and of[u] == of[v] and u not in near[v] and near[v] & near[u]]
        out += [(v, rank, u, -common) for rank, (common, u) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("crowd", [1, 4, 30, 256])
def test_suggestions_equal_a_full_comparison(spark, crowd):
    pairs = hub_graph(2, 120)
    of = {v: v % 2 if v % 9 else 7 for v in range(115)}
    got = suggestions.suggest_links(edge_df(spark, pairs), labels(spark, of), 4, crowd)
    assert sorted(map(tuple, got.collect())) == plain_suggestions(pairs, of, 4)


def test_positions_are_dense_over_partitions(spark):
    rows = spark.range(1000).selectExpr("id * 7 % 1000 AS id").repartition(7)
    got = with_position(rows, "id").collect()
    assert all(r["id"] == r["position"] for r in got) and len(got) == 1000


def test_matching_ties_go_to_the_smallest_label(spark):
    old = labels(spark, {1: 10, 2: 10, 3: 20, 4: 20, 5: 30})
    new = labels(spark, {1: 5, 2: 6, 3: 6, 4: 7, 9: 8})
    got = {(r[0], r[1]): (r["shared"], r["overlap"], r["continues"]) for r in upkeep.match_communities(old, new).collect()}
    assert got == {
        (10, 5): (1, 1 / 2, True),
        (10, 6): (1, 1 / 3, False),
        (20, 6): (1, 1 / 3, False),
        (20, 7): (1, 1 / 2, True),
    }
    old, new = labels(spark, {1: 1, 2: 2, 3: 1, 4: 2}), labels(spark, {1: 1, 2: 1, 3: 2, 4: 2})
    assert [tuple(r[:2]) for r in upkeep.match_communities(old, new).where("continues").collect()] == [(1, 1)]


def test_late_rows_count_in_their_own_month(spark):
    rows = [(1, 2, 3, "2026-02-10"), (2, 1, 1, "2026-01-31"), (1, 1, 2, "2026-02-01"), (2, 3, 4, "2026-02-28")]
    edges = spark.createDataFrame(rows, "src long, dst long, weight long, t string").selectExpr("src", "dst", "weight", "CAST(t AS timestamp) AS seen_at")
    got = {str(r["month"]): tuple(r)[1:] for r in upkeep.drift_by_month(edges, labels(spark, {1: 3, 2: 3})).collect()}
    assert got["2026-01-01"] == (2, 0, 1, 1, 1, 1, 0.0)
    assert got["2026-02-01"] == (3, 1, 2, 1, 9, 5, pytest.approx(5 / 9 - (14 / 18) ** 2 - (4 / 18) ** 2))


def test_kinds_are_taken_as_of_the_day(spark):
    records = spark.createDataFrame(
        [("1", "Bot ", "2026-01-10"), ("1", "person", "10/03/2026"), ("1", "org", "2026-03-10T23:59:59Z"), ("1", "", "2026-05-01"),
         ("2", "unknown", "2026-01-01"), ("2", "hub", "2026-01-01"), ("3", "hub", "2026-02-30"), ("x", "hub", "2026-01-01")],
        "node_id string, kind string, joined string",
    ).selectExpr("*", "'' AS name", "'' AS group_code", "'' AS note")
    rows = [(1, 2, "2026-01-09"), (2, 1, "2026-01-10"), (1, 3, "2026-03-09"), (1, 1, "2026-03-10"), (1, 2, "2026-05-01")]
    edges = spark.createDataFrame(rows, "src long, dst long, t string").selectExpr("src", "dst", "2L AS weight", "CAST(t AS timestamp) AS seen_at")
    got = sorted((str(r[0]), *tuple(r)[1:]) for r in mix.interaction_mix(edges, records).collect())
    assert got == [
        ("2026-01-01", "bot", "hub", 1, 2), ("2026-01-01", "hub", "unknown", 1, 2), ("2026-03-01", "bot", "unknown", 1, 2),
        ("2026-03-01", "org", "org", 1, 2), ("2026-05-01", "hub", "unknown", 1, 2),
    ]
