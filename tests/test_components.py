"""Connected components against union-find."""

import random
from collections import Counter

from edgeloom.operators.components import component_sizes, connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_matches_union_find(spark):
    rng = random.Random(5)
    # a long path (deep in rounds), a few random trees, repeats, loops and a loop-only vertex
    pairs = [(i + 1, i) for i in range(0, 60)]
    pairs += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    pairs += [(500, 500), (7, 8), (8, 7)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.id: r.component for r in connected_components(df).collect()}
    assert got == union_find(pairs)
    sizes = component_sizes(df).collect()
    assert sum(r.vertices for r in sizes) == len(got)
    assert {r.component for r in sizes} == set(got.values())
    links = Counter(got[a] for a, _ in {(min(p), max(p)) for p in pairs if p[0] != p[1]})
    assert {r.component: r.links for r in sizes} == {c: links[c] for c in got.values()}


def test_empty_graph(spark):
    df = spark.createDataFrame([], "src long, dst long")
    assert connected_components(df).count() == 0
