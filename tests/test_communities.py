"""Assignment operators on the small weighted graphs."""

from edgeloom.operators import communities as c

from helpers import complete, edge_df, rows_and_plan_with_tiny_partitions


def labels(spark, mapping):
    return spark.createDataFrame(sorted(mapping.items()), "id long, community long")


WEIGHTED = {(1, 2): 3, (3, 4): 3, (2, 3): 1, (1, 4): 1}


def test_weighted_modularity_and_contraction(spark):
    edges = edge_df(spark, list(WEIGHTED), WEIGHTED)
    lab = labels(spark, {1: 1, 2: 1, 3: 3, 4: 3})
    q = c.modularity(edges, lab).collect()[0]
    assert abs(q.q_standard - 0.25) < 1e-12 and q.communities == 2
    contracted = [tuple(r) for r in c.contract_edges(edges, lab).collect()]
    assert contracted == [(1, 3, 2)]
    verts = {r.id: (r.internal_weight, r.degree, r.members) for r in c.contract_vertices(edges, lab).collect()}
    assert verts == {1: (6, 2, 2), 3: (6, 2, 2)}


def test_islands_keep_edgeless_communities(spark):
    edges = edge_df(spark, complete([1, 2, 3]) + complete([4, 5, 6]))
    lab = labels(spark, {v: (1 if v <= 3 else 4) for v in range(1, 7)})
    assert abs(c.modularity(edges, lab).collect()[0].q_standard - 0.5) < 1e-12
    assert c.contract_edges(edges, lab).count() == 0
    verts = sorted(tuple(r) for r in c.contract_vertices(edges, lab).collect())
    assert verts == [(1, 6, 0, 3), (4, 6, 0, 3)]


def test_loops_count_twice(spark):
    edges = edge_df(spark, [(1, 1), (1, 2)])
    deg = {r.id: r.degree for r in c.singleton_communities(edges).collect()}
    assert deg == {1: 3, 2: 1}
    links = {(r.id, r.candidate): r.link for r in c.community_links(edges, labels(spark, {1: 1, 2: 2})).collect()}
    assert links == {(1, 1): 2, (1, 2): 1, (2, 1): 1}


def test_pair_proposals(spark):
    edges = edge_df(spark, [(1, 2)])
    best = {r.id: (r.proposal, r.score) for r in c.best_community(edges, labels(spark, {1: 1, 2: 2})).collect()}
    # Score is exactly 0 at resolution 2, so both stay.
    assert best == {1: (1, 0), 2: (2, 0)}


def test_empty_graph_modularity(spark):
    edges = spark.createDataFrame([], "src long, dst long, weight long")
    q = c.modularity(edges, spark.createDataFrame([], "id long, community long")).collect()[0]
    assert (q.q_standard, q.q_clamped, q.communities) == (0.0, 0.0, 0)


def test_community_members_two_levels(spark):
    l1 = labels(spark, {1: 10, 2: 10, 3: 30, 4: 40})
    l2 = labels(spark, {10: 30, 99: 1})
    got = {r.community: list(r.members) for r in c.community_members(l1, l2).collect()}
    assert got == {30: [1, 2, 3], 40: [4]}


def test_smallest_id_can_be_proposed(spark):
    low = -(2**63)
    edges = edge_df(spark, [(low, 1), (1, 2), (low, 2)])
    labels = spark.createDataFrame([(i, i) for i in (low, 1, 2)], "id long, community long")
    rows = c.best_community(edges, labels, resolution=1.0).collect()
    assert {r.id: r.proposal for r in rows} == {1: low, 2: low, low: 1}
    assert dict(c.best_community(edges, labels).dtypes)["score"] == "bigint"


def test_a_dominant_community_is_split_over_tasks(spark):
    edges = spark.range(40_000).selectExpr("id AS src", "id + 1 AS dst", "1L AS weight")
    lab = spark.range(40_001).selectExpr("id", "if(id % 10 < 8, 0, id) AS community")
    rows, plan = rows_and_plan_with_tiny_partitions(c.community_totals(edges, lab))
    assert "SortMergeJoin(skew=true)" in plan
    expected = sum(2 - (i in (0, 40_000)) for i in range(40_001) if i % 10 < 8)
    assert len(rows) == 40_001 and {r.total for r in rows if r.community == 0} == {expected}


def test_a_dominant_list_is_joined_in_several_tasks(spark):
    labels = spark.range(20_000).selectExpr("id", "if(id < 4000, 0, id) AS community")
    sizes = c.community_peers(labels).selectExpr("sum(size(peers))", "count(*)")
    rows, plan = rows_and_plan_with_tiny_partitions(sizes)
    assert "SortMergeJoin(skew=true)" in plan and tuple(rows[0]) == (4000 * 4000 + 16_000, 20_000)
