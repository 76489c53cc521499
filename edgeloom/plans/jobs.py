"""File-to-file jobs: edge-list text in; edge lists, tables and quarantines out.

Each job function takes DataFrames and an output folder, writes its outputs
with overwrite semantics (a rerun after a failure replaces everything, so
nothing is duplicated) and returns a DataFrame over what it wrote. The
``*_from_tables`` functions run a job on a tables folder, writing into a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import graph as g
from edgeloom.operators import triangles as t
from edgeloom.operators.communities import contract_edges, modularity
from edgeloom.operators.louvain import louvain
from edgeloom.operators.merge_louvain import merge_louvain
from edgeloom.plans import tables
from edgeloom.session import materialize, scratch_path
from edgeloom.sources import edge_lists as el
from edgeloom.sources import nodes as nd
from edgeloom.sources import writers as wr

PRUNE_AT = 10


def pruned_unit_graph(edges: DataFrame, k: int = PRUNE_AT) -> DataFrame:
    """Distinct rows on at least ``k`` triangles of the whole graph, weight 1."""
    kept = t.triangle_support_filter(t.edge_triangle_count(edges), k)
    return kept.select("src", "dst", F.lit(1).cast("bigint").alias("weight"))


def compare_graphs(edges: DataFrame, k: int = PRUNE_AT, **louvain_options) -> DataFrame:
    """Louvain on the full unit graph and on the graph pruned at ``k`` triangles.

    One row per graph: input vertices and edges, edges of the contracted
    result, communities found and their standard modularity.
    """
    spark = edges.sparkSession
    rows = []
    full = materialize(g.unit_weights(edges))
    pruned = materialize(pruned_unit_graph(edges, k))
    for name, graph in (("full", full), ("pruned", pruned)):
        result = louvain(graph, **louvain_options)
        accepted = result.trace.where("accepted").orderBy(F.col("level").desc()).limit(1).collect()
        q = accepted[0]["q_standard"] if accepted else modularity(graph, result.membership).first()["q_standard"]
        rows.append(
            (
                name,
                g.graph_vertices(graph).count(),
                graph.count(),
                result.graph.edges.count(),
                result.membership.select("community").distinct().count(),
                float(q or 0.0),
            )
        )
    return spark.createDataFrame(
        rows,
        "graph string, vertices bigint, edges bigint, result_edges bigint, "
        "communities bigint, modularity double",
    )


def triangle_prune_job(lines: DataFrame, out_dir: str, k: int = PRUNE_AT) -> DataFrame:
    """Parse edge-list lines, keep rows on at least ``k`` triangles, write them.

    Writes ``out_dir/edges`` (``src dst`` text lines) and
    ``out_dir/quarantine`` (bad lines with location and reason, Parquet).
    Returns the kept rows with their triangle counts.
    """
    el.quarantine_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    edges = el.parse_edge_lines(lines)
    kept = materialize(t.triangle_support_filter(t.edge_triangle_count(edges), k), "pruned")
    wr.write_edge_list(kept, f"{out_dir}/edges")
    return kept


def edge_list_job(lines: DataFrame, out_dir: str, k: int = PRUNE_AT, **louvain_options) -> DataFrame:
    """The full batch job: four edge-list folders from one set of edge-list lines.

    ``all_edges`` and ``pruned_edges`` hold the unit-weight graph before and
    after pruning at ``k`` triangles; ``all_after_louvain`` and
    ``pruned_after_louvain`` the contracted graphs Louvain returns for each,
    as ``src dst weight`` lines. Bad lines go to ``quarantine``. Returns one
    row per output folder with its row count.
    """
    spark = lines.sparkSession
    el.quarantine_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    edges = materialize(el.parse_edge_lines(lines), "parsed")
    counts = materialize(t.edge_triangle_count(edges), "triangles")
    full = counts.select("src", "dst", F.lit(1).cast("bigint").alias("weight"))
    pruned = t.triangle_support_filter(counts, k).select(
        "src", "dst", F.lit(1).cast("bigint").alias("weight")
    )
    outputs = {
        "all_edges": full,
        "pruned_edges": pruned,
        "all_after_louvain": louvain(full, **louvain_options).graph.edges,
        "pruned_after_louvain": louvain(pruned, **louvain_options).graph.edges,
    }
    rows = []
    for name, df in outputs.items():
        path = f"{out_dir}/{name}"
        wr.write_edge_list(df, path, weights=name.endswith("louvain"))
        rows.append((name, path, spark.read.text(path).count()))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def triangle_prune_files(spark: SparkSession, path: str, out_dir: str, k: int = PRUNE_AT) -> DataFrame:
    """``triangle_prune_job`` on the edge-list text files under ``path``."""
    return triangle_prune_job(el.read_numbered_lines(spark, path), out_dir, k)


def edge_list_files(spark: SparkSession, path: str, out_dir: str, k: int = PRUNE_AT, **louvain_options) -> DataFrame:
    """``edge_list_job`` on the edge-list text files under ``path``."""
    return edge_list_job(el.read_numbered_lines(spark, path), out_dir, k, **louvain_options)


def community_detection_job(edges: DataFrame, out_dir: str, **options) -> DataFrame:
    """Merging Louvain on weighted edges; writes the community graph and members.

    ``out_dir/graph`` holds the contracted graph as ``src dst weight`` lines
    with double weights, ``out_dir/members`` (Parquet) each final community
    with its sorted original vertices. Returns the members table.
    """
    result = merge_louvain(edges, **options)
    wr.write_community_graph(result.graph.edges, f"{out_dir}/graph")
    members = result.membership.groupBy("community").agg(
        F.sort_array(F.collect_list("id")).alias("members")
    ).withColumn("size", F.size("members").cast("bigint"))
    members.write.mode("overwrite").parquet(f"{out_dir}/members")
    return edges.sparkSession.read.parquet(f"{out_dir}/members")


def canonical_line_counts(lines: DataFrame) -> DataFrame:
    """``src <= dst`` pairs named by valid lines, with the number of lines naming each."""
    return (
        el.canonical_edge_lines(lines)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def edge_ingest_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Batch ingest: canonical edge table ``out_dir/edges`` and ``out_dir/quarantine``.

    Both are Parquet and replaced on every run. Returns the edge table.
    """
    el.quarantine_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    canonical_line_counts(lines).write.mode("overwrite").parquet(f"{out_dir}/edges")
    return lines.sparkSession.read.parquet(f"{out_dir}/edges")


def edge_list_with_quarantine(lines: DataFrame, out_dir: str) -> DataFrame:
    """The valid edges of ``lines``; ``out_dir/quarantine`` gets the bad lines, replacing those of an earlier run."""
    el.quarantine_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return el.parse_edge_lines(lines)


def node_table_job(records: DataFrame, out_dir: str) -> DataFrame:
    """Typed node table ``out_dir/nodes`` and the records without a usable id."""
    nd.quarantined_records(records).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    nd.load_node_table(records).write.mode("overwrite").parquet(f"{out_dir}/nodes")
    return records.sparkSession.read.parquet(f"{out_dir}/nodes")


# Runs over a tables folder.


def triangle_prune_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prune the edge-list lines table at 10 triangles into a fresh folder."""
    return triangle_prune_job(tables.edge_lines(spark, tables_dir), scratch_path(spark, "triangle-prune"))


def edge_list_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four-output edge-list job on the edge-list lines table."""
    return edge_list_job(tables.edge_lines(spark, tables_dir), scratch_path(spark, "edge-list-job"))


def community_detection_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merging Louvain on the interaction table, outputs in a fresh folder."""
    return community_detection_job(
        tables.weighted_edges(spark, tables_dir), scratch_path(spark, "community-detection")
    )


def edge_ingest_job_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the edge-list lines table into a canonical edge table."""
    return edge_ingest_job(tables.edge_lines(spark, tables_dir), scratch_path(spark, "edge-ingest"))


EDGE_INGEST_JOB_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f\\x0B]+'), lambda x: x <> '') AS tok
           FROM edge_lines),
v AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS a, TRY_CAST(tok[2] AS BIGINT) AS b FROM t
      WHERE len(tok) >= 2 AND NOT starts_with(tok[1], '#')
        AND regexp_full_match(tok[1], '-?[0-9]+') AND regexp_full_match(tok[2], '-?[0-9]+'))
SELECT least(a, b) AS src, greatest(a, b) AS dst, count(*)::BIGINT AS lines
FROM v WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
"""


def node_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vertex attribute table from the node records."""
    return node_table_job(tables.node_records(spark, tables_dir), scratch_path(spark, "node-table"))


def read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges of the edge-list lines table, as written; bad lines go to a quarantine folder."""
    return edge_list_with_quarantine(tables.edge_lines(spark, tables_dir), scratch_path(spark, "edge-list-read"))


READ_EDGE_LIST_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f\\x0B]+'), lambda x: x <> '') AS tok
           FROM edge_lines),
v AS (SELECT TRY_CAST(tok[1] AS BIGINT) AS a, TRY_CAST(tok[2] AS BIGINT) AS b FROM t
      WHERE len(tok) >= 2 AND NOT starts_with(tok[1], '#')
        AND regexp_full_match(tok[1], '-?[0-9]+') AND regexp_full_match(tok[2], '-?[0-9]+'))
SELECT a AS src, b AS dst, 1::BIGINT AS weight FROM v WHERE a IS NOT NULL AND b IS NOT NULL
"""


def read_canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid edges of the edge-list lines table, smaller id first."""
    return el.canonical_edge_lines(tables.edge_lines(spark, tables_dir))


READ_CANONICAL_EDGES_SQL = READ_EDGE_LIST_SQL.replace(
    "SELECT a AS src, b AS dst,", "SELECT least(a, b) AS src, greatest(a, b) AS dst,"
)


def edge_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad line of the edge-list lines table with its reason."""
    return el.quarantine_lines(tables.edge_lines(spark, tables_dir))


EDGE_LINE_QUARANTINE_SQL = """
WITH t AS (SELECT file_name, line_no, line,
                  list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f\\x0B]+'), lambda x: x <> '') AS tok
           FROM edge_lines),
r AS (SELECT *, CASE
        WHEN len(tok) = 0 OR starts_with(tok[1], '#') THEN NULL
        WHEN len(tok) < 2 THEN 'too_few_tokens'
        WHEN NOT (regexp_full_match(tok[1], '-?[0-9]+') AND regexp_full_match(tok[2], '-?[0-9]+'))
             OR TRY_CAST(tok[1] AS BIGINT) IS NULL OR TRY_CAST(tok[2] AS BIGINT) IS NULL THEN 'bad_id'
      END AS reason FROM t)
SELECT file_name, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""


def write_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the main graph as an edge list (twice, to show replacement) and read it back."""
    path = scratch_path(spark, "edge-list")
    edges = tables.edges(spark, tables_dir)
    wr.write_edge_list(edges.limit(0), path)
    wr.write_edge_list(edges, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


WRITE_EDGE_LIST_SQL = """
SELECT src::VARCHAR || ' ' || dst::VARCHAR AS line FROM edges
"""


def write_weighted_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the interaction graph as ``src dst weight`` lines and read them back."""
    path = scratch_path(spark, "weighted-edge-list")
    edges = tables.weighted_edges(spark, tables_dir)
    wr.write_weighted_edge_list(edges.limit(0), path)
    wr.write_weighted_edge_list(edges, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


WRITE_WEIGHTED_EDGE_LIST_SQL = """
SELECT src::VARCHAR || ' ' || dst::VARCHAR || ' ' || weight::VARCHAR AS line FROM weighted_edges
"""


def write_community_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract the interaction graph by the stored assignment, write it, read it back."""
    path = scratch_path(spark, "community-graph")
    edges = tables.weighted_edges(spark, tables_dir)
    contracted = contract_edges(edges, tables.assignment(spark, tables_dir))
    wr.write_community_graph(contracted, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


WRITE_COMMUNITY_GRAPH_SQL = """
WITH a AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 1),
r AS (SELECT coalesce(x.community, src) AS c1, coalesce(y.community, dst) AS c2, weight
      FROM weighted_edges LEFT JOIN a x ON x.id = src LEFT JOIN a y ON y.id = dst),
e AS (SELECT least(c1, c2) AS s, greatest(c1, c2) AS d, sum(weight) AS w FROM r WHERE c1 <> c2 GROUP BY 1, 2)
SELECT s::VARCHAR || ' ' || d::VARCHAR || ' ' ||
       CASE WHEN w < 10000000 THEN w::VARCHAR || '.0'
            ELSE (w / pow(10, floor(log10(w))))::DOUBLE::VARCHAR || 'E' || floor(log10(w))::BIGINT::VARCHAR
       END AS line
FROM e
"""
