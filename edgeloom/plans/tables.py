"""Loading the graph tables a job works on.

A tables folder holds one Parquet dataset per table, ``<name>.parquet``:

- ``edges``           ``src, dst``: the undirected graph as raw rows
- ``weighted_edges``  ``src, dst, weight, seen_at``: interaction rows
- ``edge_lines``      ``file_name, line_no, line``: raw edge-list text
- ``node_records``    text vertex attributes as read from a header CSV
- ``memberships``     ``vertex_id, community, run, level``: stored clusterings
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.session import read_table


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst`` rows of the main graph."""
    return read_table(spark, tables_dir, "edges").select("src", "dst")


def unit_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the main graph with weight 1 (repeats and loops kept)."""
    return edges(spark, tables_dir).withColumn("weight", F.lit(1).cast("bigint"))


def weighted_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, weight`` interaction rows (``seen_at`` dropped)."""
    return read_table(spark, tables_dir, "weighted_edges").select("src", "dst", "weight")


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, weight, seen_at`` interaction rows."""
    return read_table(spark, tables_dir, "weighted_edges").select("src", "dst", "weight", "seen_at")


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, line`` rows of edge-list text."""
    return read_table(spark, tables_dir, "edge_lines").select("file_name", "line_no", "line")


def node_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node records with every column as text."""
    return read_table(spark, tables_dir, "node_records")


def assignment(spark: SparkSession, tables_dir: str, run: int = 1, level: int = 1) -> DataFrame:
    """``id, community`` of one stored clustering run and level."""
    m = read_table(spark, tables_dir, "memberships")
    return m.where((F.col("run") == run) & (F.col("level") == level)).select(
        F.col("vertex_id").alias("id"), "community"
    )
