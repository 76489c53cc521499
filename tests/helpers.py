"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["edges", "weighted_edges", "edge_lines", "node_records", "memberships"]


def normalise(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def same_rows(got, expected) -> bool:
    a, b = normalise(got), normalise(expected)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if not math.isclose(float(u), float(w), rel_tol=1e-6, abs_tol=1e-9):
                    return False
            elif u != w:
                return False
    return True


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def rows_and_plan_with_tiny_partitions(df):
    """Rows and final plan of ``df`` when a few kilobytes already count as a large partition."""
    conf = df.sparkSession.conf
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # else so few rows come from one task, which can't be split
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: conf.get(key, None) for key in low}
    for key, value in low.items():
        conf.set(key, value)
    try:
        df = df.select("*")  # planned anew, under these settings
        return df.collect(), df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def edge_df(spark, pairs, weight=1):
    rows = [(a, b, weight if not isinstance(weight, dict) else weight[(a, b)]) for a, b in pairs]
    return spark.createDataFrame(rows, "src long, dst long, weight long")


def complete(ids):
    ids = list(ids)
    return [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]]


def local(path: str) -> str:
    """A ``file:`` URI as a plain local path, for writing test files directly."""
    return path[len("file:"):] if path.startswith("file:") else path
