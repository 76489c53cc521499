"""File jobs on a small graph with a known answer: two groups of twelve vertices, all linked, and a bridge."""

import os

import pytest

from edgeloom.plans import jobs
from edgeloom.session import scratch_path

from helpers import complete, edge_df, local

ONE, TWO = complete(range(12)), complete(range(100, 112))
BRIDGE = [(11, 100)]


@pytest.fixture(scope="module")
def edge_files(spark):
    """Made-up edge-list files with one bad line."""
    folder = local(scratch_path(spark, "edge-files"))
    os.makedirs(folder)
    for name, pairs in {"a.txt": ONE + BRIDGE, "b.txt": TWO}.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("# links\r\n" + "".join(f"{a} {b}\r\n" for a, b in pairs))
    with open(f"{folder}/c.txt", "w") as file:
        file.write("\nonly-one\n")
    return folder


def lines(spark, path):
    return sorted(r[0] for r in spark.read.text(path).collect())


def text(pairs):
    return sorted(f"{a} {b}" for a, b in pairs)


def bad_lines(spark, out):
    rows = spark.read.parquet(f"{out}/quarantine").collect()
    return [(os.path.basename(r["file_name"]), r["line_no"], r["line"], r["reason"]) for r in rows]


def test_triangle_prune_drops_the_bridge_and_reruns_cleanly(spark, edge_files):
    out = scratch_path(spark, "prune")
    for _ in range(2):
        kept = jobs.triangle_prune_files(spark, edge_files, out)
        assert {r["triangles"] for r in kept.collect()} == {10}
        assert lines(spark, f"{out}/edges") == text(ONE + TWO)
        assert bad_lines(spark, out) == [("c.txt", 2, "only-one", "too_few_tokens")]


def test_edge_list_job_writes_four_graphs(spark, edge_files):
    out = scratch_path(spark, "four")
    rows = {r["output"]: r["rows"] for r in jobs.edge_list_files(spark, edge_files, out).collect()}
    assert lines(spark, f"{out}/all_edges") == text(ONE + TWO + BRIDGE)
    assert lines(spark, f"{out}/pruned_edges") == text(ONE + TWO)
    assert rows == {"all_edges": 133, "pruned_edges": 132, "all_after_louvain": 1, "pruned_after_louvain": 0}
    low, high, weight = map(int, lines(spark, f"{out}/all_after_louvain")[0].split())
    assert low in range(12) and high in range(100, 112) and weight == 1  # the bridge between two communities
    assert bad_lines(spark, out) == [("c.txt", 2, "only-one", "too_few_tokens")]


def test_compare_graphs(spark):
    full, pruned = jobs.compare_graphs(edge_df(spark, ONE + TWO + BRIDGE)).collect()
    assert tuple(full)[:5] == ("full", 24, 133, 1, 2) and full["modularity"] == pytest.approx(132 / 133 - 1 / 2)
    assert tuple(pruned) == ("pruned", 24, 132, 0, 2, pytest.approx(1 / 2))


def test_community_detection_job_with_the_smallest_id(spark):
    least = -(1 << 63)
    pairs = [(least if a == 0 else a, b) for a, b in ONE] + TWO + BRIDGE
    out = scratch_path(spark, "communities")
    members = {r["community"]: r["members"] for r in jobs.community_detection_job(edge_df(spark, pairs), out).collect()}
    assert members == {least: [least, *range(1, 12)], 100: list(range(100, 112))}
    assert lines(spark, f"{out}/graph") == [f"{least} 100 1.0"]
