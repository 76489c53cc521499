"""Reports on the raw edge tables: projections, degrees and data quality.

Each function takes the session and a tables folder and returns a
DataFrame; the SQL constants beside them state the same results for a SQL
engine with the tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.pairs import both_ends
from edgeloom.operators import graph as g
from edgeloom.plans import tables


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vertex ids of the main graph."""
    return g.graph_vertices(tables.edges(spark, tables_dir))


GRAPH_VERTICES_SQL = """
SELECT src AS id FROM edges UNION SELECT dst FROM edges
"""


def symmetric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge row in both directions."""
    return g.symmetric_edges(tables.edges(spark, tables_dir))


SYMMETRIC_EDGES_SQL = """
SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges
"""


def neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted neighbour set and degree of every vertex with a neighbour."""
    return g.neighbors(tables.edges(spark, tables_dir), simple=True)


NEIGHBORS_SQL = """
WITH adj AS (
  SELECT src AS id, dst AS nbr FROM edges WHERE src <> dst
  UNION SELECT dst, src FROM edges WHERE src <> dst)
SELECT id, list_sort(list(nbr)) AS neighbors, count(*)::BIGINT AS degree
FROM adj GROUP BY id
"""


def neighbors_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists with multiplicity, as raw rows build them."""
    return g.neighbors(tables.edges(spark, tables_dir), simple=False)


NEIGHBORS_BAG_SQL = """
WITH adj AS (
  SELECT src AS id, dst AS nbr FROM edges UNION ALL SELECT dst, src FROM edges)
SELECT id, list_sort(list(nbr)) AS neighbors, count(*)::BIGINT AS size
FROM adj GROUP BY id
"""


def merge_parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed weight and row count per oriented pair of the interaction graph."""
    return g.merge_parallel_edges(tables.weighted_edges(spark, tables_dir))


MERGE_PARALLEL_EDGES_SQL = """
SELECT src, dst, sum(weight)::BIGINT AS weight, count(*)::BIGINT AS rows
FROM weighted_edges GROUP BY src, dst
"""


def weighted_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of every vertex of the interaction graph."""
    return g.weighted_degree(tables.weighted_edges(spark, tables_dir))


WEIGHTED_DEGREE_SQL = """
SELECT id, sum(w)::BIGINT AS degree FROM (
  SELECT src AS id, weight AS w FROM weighted_edges
  UNION ALL SELECT dst, weight FROM weighted_edges) GROUP BY id
"""


def total_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total edge weight, total strength and row count of the interaction graph."""
    return g.total_weight(tables.weighted_edges(spark, tables_dir))


TOTAL_WEIGHT_SQL = """
SELECT coalesce(sum(weight), 0)::BIGINT AS edge_weight,
       (2 * coalesce(sum(weight), 0))::BIGINT AS strength_total,
       count(*)::BIGINT AS rows
FROM weighted_edges
"""


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple undirected graph with each link's row multiplicity."""
    return g.canonical_edges(tables.edges(spark, tables_dir))


CANONICAL_EDGES_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*)::BIGINT AS rows
FROM edges WHERE src <> dst GROUP BY 1, 2
"""


def unit_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct oriented rows without loops, weight 1."""
    return g.unit_weights(tables.edges(spark, tables_dir))


UNIT_WEIGHTS_SQL = """
SELECT DISTINCT src, dst, 1::BIGINT AS weight FROM edges WHERE src <> dst
"""


def double_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction rows with double weights."""
    return g.double_weights(tables.weighted_edges(spark, tables_dir))


DOUBLE_WEIGHTS_SQL = """
SELECT src, dst, weight::DOUBLE AS weight FROM weighted_edges
"""


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the raw edge table."""
    return g.edge_quality_report(tables.edges(spark, tables_dir))


EDGE_QUALITY_REPORT_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) a, greatest(src, dst) b, src < dst AS fwd
           FROM edges WHERE src <> dst),
pp AS (SELECT a, b, count(*) AS o FROM p GROUP BY a, b)
SELECT (SELECT count(*) FROM edges)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges))::BIGINT AS distinct_rows,
       (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS loop_rows,
       (SELECT count(*) FROM pp)::BIGINT AS pairs,
       (SELECT count(*) FROM pp WHERE o = 2)::BIGINT AS reciprocal_pairs,
       (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges))::BIGINT AS vertices
"""


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per simple-graph degree."""
    return g.degree_distribution(tables.edges(spark, tables_dir))


_SIMPLE_DEGREE_SQL = """
WITH v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
adj AS (SELECT src AS id, dst AS nbr FROM edges WHERE src <> dst
        UNION SELECT dst, src FROM edges WHERE src <> dst),
deg AS (SELECT v.id, count(adj.nbr)::BIGINT AS degree FROM v LEFT JOIN adj ON adj.id = v.id GROUP BY v.id)
"""

DEGREE_DISTRIBUTION_SQL = _SIMPLE_DEGREE_SQL + """
SELECT degree, count(*)::BIGINT AS vertices FROM deg GROUP BY degree
"""


def hub_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vertices with the most distinct neighbours."""
    return g.hub_report(tables.edges(spark, tables_dir), top=20)


HUB_REPORT_SQL = _SIMPLE_DEGREE_SQL + """
, r AS (SELECT id, count(*)::BIGINT AS rows FROM (
          SELECT src AS id, src AS a, dst AS b FROM edges
          UNION ALL SELECT dst, src, dst FROM edges WHERE src <> dst) GROUP BY id)
SELECT (row_number() OVER (ORDER BY degree DESC, deg.id))::INTEGER AS rank, deg.id, degree, rows
FROM deg JOIN r ON r.id = deg.id
ORDER BY degree DESC, deg.id LIMIT 20
"""


def approx_vertex_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct vertices (1% relative error)."""
    e = tables.edges(spark, tables_dir)
    return e.select(F.inline(both_ends())).agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("vertices_estimate")
    )


QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate degree quantiles (rank error at most 1/10,000 of the vertices)."""
    deg = g.simple_degree(tables.edges(spark, tables_dir))
    values = deg.agg(F.percentile_approx("degree", QUANTILES, 10_000).alias("d"))
    return values.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"),
                F.col("d").alias("degree"),
            )
        )
    ).select(F.col("quantile").cast("double"), F.col("degree").cast("bigint"))
