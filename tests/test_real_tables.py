"""Operators on the small tables against plain Python computations."""

import math
import os

import duckdb

from edgeloom.plans import graph_reports


def edge_rows(tables_dir):
    path = os.path.join(tables_dir, "edges.parquet")
    return duckdb.sql(f"SELECT src, dst FROM read_parquet('{path}')").fetchall()


def test_degree_quantiles_within_rank_tolerance(spark, small_tables):
    rows = edge_rows(small_tables)
    nbrs = {}
    for a, b in rows:
        nbrs.setdefault(a, set())
        nbrs.setdefault(b, set())
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    degrees = sorted(len(s) for s in nbrs.values())
    n = len(degrees)
    got = {r.quantile: r.degree for r in graph_reports.approx_degree_quantiles(spark, small_tables).collect()}
    for q, d in got.items():
        target = math.ceil(q * n)
        allowed = {degrees[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n}
        assert d in allowed


def test_vertex_estimate_within_five_percent(spark, small_tables):
    rows = edge_rows(small_tables)
    exact = len({v for r in rows for v in r})
    est = graph_reports.approx_vertex_count(spark, small_tables).collect()[0].vertices_estimate
    assert abs(est - exact) <= 0.05 * exact
