"""Reports on stored community assignments over the interaction graph.

The assignment is run 1, level 1 of the ``memberships`` table unless stated
otherwise; graph vertices without a row are their own community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import communities as c
from edgeloom.operators.graph import graph_vertices
from edgeloom.plans import tables
from edgeloom.sources.nodes import group_assignment


def _graph_and_labels(spark: SparkSession, tables_dir: str):
    edges = tables.weighted_edges(spark, tables_dir)
    labels = c.vertex_labels(edges, tables.assignment(spark, tables_dir))
    return edges, labels


# Graph vertices with their label and strength, for the SQL statements below.
_LABELLED_SQL = """
WITH a AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 1),
ends AS (SELECT src AS id, weight AS w FROM weighted_edges UNION ALL SELECT dst, weight FROM weighted_edges),
deg AS (SELECT id, sum(w)::BIGINT AS degree FROM ends GROUP BY id),
lab AS (SELECT deg.id, coalesce(a.community, deg.id) AS community, degree FROM deg LEFT JOIN a ON a.id = deg.id),
tot AS (SELECT community, sum(degree)::BIGINT AS total FROM lab GROUP BY community),
dir AS (SELECT src AS id, dst AS nbr, weight AS w FROM weighted_edges
        UNION ALL SELECT dst, src, weight FROM weighted_edges),
links AS (SELECT dir.id, l.community AS candidate, sum(w)::BIGINT AS link
          FROM dir JOIN lab l ON l.id = dir.nbr GROUP BY dir.id, l.community),
mm AS (SELECT sum(degree)::BIGINT AS m FROM lab)
"""


def singleton_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial Louvain state of the interaction graph."""
    return c.singleton_communities(tables.weighted_edges(spark, tables_dir))


SINGLETON_COMMUNITIES_SQL = _LABELLED_SQL + """
SELECT id, id AS community, degree, 0::BIGINT AS internal_weight FROM deg
"""


def relabel_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 1's labels updated with run 2's where it has one."""
    return c.relabel_communities(
        tables.assignment(spark, tables_dir, 1, 1), tables.assignment(spark, tables_dir, 2, 1)
    )


RELABEL_COMMUNITIES_SQL = """
SELECT o.vertex_id AS id, coalesce(n.community, o.community) AS community
FROM memberships o LEFT JOIN memberships n
  ON n.vertex_id = o.vertex_id AND n.run = 2 AND n.level = 1
WHERE o.run = 1 AND o.level = 1
"""


def community_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with its community's total strength."""
    edges = tables.weighted_edges(spark, tables_dir)
    return c.community_totals(edges, tables.assignment(spark, tables_dir))


COMMUNITY_TOTALS_SQL = _LABELLED_SQL + """
SELECT id, lab.community, degree, total FROM lab JOIN tot ON tot.community = lab.community
"""


def community_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex and neighbouring community: link weight and community total."""
    edges, labels = _graph_and_labels(spark, tables_dir)
    return c.community_links(edges, labels)


COMMUNITY_LINKS_SQL = _LABELLED_SQL + """
SELECT links.id, candidate, link, total FROM links JOIN tot ON tot.community = links.candidate
"""


def modularity_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternating-variant score of every candidate move."""
    edges, labels = _graph_and_labels(spark, tables_dir)
    return c.modularity_gain(edges, labels)


MODULARITY_GAIN_SQL = _LABELLED_SQL + """
SELECT links.id, candidate,
  (CASE WHEN candidate = lab.community THEN
        CASE WHEN tot.total = lab.degree THEN 0
             ELSE link::HUGEINT * m - lab.degree::HUGEINT * (tot.total - lab.degree) END
   ELSE link::HUGEINT * m - lab.degree::HUGEINT * tot.total END)::BIGINT AS score
FROM links JOIN lab ON lab.id = links.id JOIN tot ON tot.community = links.candidate, mm
"""


def best_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merging-variant proposal of every vertex at resolution 2."""
    edges, labels = _graph_and_labels(spark, tables_dir)
    return c.best_community(edges, labels, resolution=2.0)


BEST_COMMUNITY_SQL = _LABELLED_SQL + """
, sc AS (
  SELECT links.id, candidate, lab.community AS current,
    (link::HUGEINT * m - 2 * lab.degree::HUGEINT *
       (CASE WHEN candidate = lab.community THEN tot.total - lab.degree ELSE tot.total END)) AS score
  FROM links JOIN lab ON lab.id = links.id JOIN tot ON tot.community = links.candidate, mm),
best AS (
  SELECT id, arg_max(candidate, (score, candidate = current, -candidate)) AS candidate,
         max(score) AS score
  FROM sc WHERE score > 0 GROUP BY id)
SELECT lab.id, lab.community AS current, coalesce(best.candidate, lab.community) AS proposal,
       coalesce(best.score, 0)::BIGINT AS score
FROM lab LEFT JOIN best ON best.id = lab.id
"""


def modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard and clamped modularity of the stored assignment."""
    edges, labels = _graph_and_labels(spark, tables_dir)
    return c.modularity(edges, labels)


MODULARITY_SQL = _LABELLED_SQL + """
, q AS (
  SELECT lab.id, lab.degree,
     (coalesce(own.link, 0)::HUGEINT * m - tot.total::HUGEINT * lab.degree) AS num
  FROM lab JOIN tot ON tot.community = lab.community
  LEFT JOIN links own ON own.id = lab.id AND own.candidate = lab.community, mm)
SELECT coalesce(sum(num)::DOUBLE / (max(m)::DOUBLE * max(m)), 0) AS q_standard,
       coalesce(sum(CASE WHEN degree > 0 AND num > 0 THEN num ELSE 0 END)::DOUBLE
                / (max(m)::DOUBLE * max(m)), 0) AS q_clamped,
       (SELECT count(DISTINCT community) FROM lab)::BIGINT AS communities
FROM q, mm
"""


def moved_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices compared and moved between runs 1 and 2."""
    return c.moved_vertices(
        tables.assignment(spark, tables_dir, 1, 1), tables.assignment(spark, tables_dir, 2, 1)
    )


MOVED_VERTICES_SQL = """
SELECT count(*)::BIGINT AS compared, count(*) FILTER (WHERE a.community <> b.community)::BIGINT AS moved
FROM memberships a JOIN memberships b ON a.vertex_id = b.vertex_id
WHERE a.run = 1 AND a.level = 1 AND b.run = 2 AND b.level = 1
"""


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices whose label differs between runs 1 and 2."""
    return c.membership_changes(
        tables.assignment(spark, tables_dir, 1, 1), tables.assignment(spark, tables_dir, 2, 1)
    )


MEMBERSHIP_CHANGES_SQL = """
SELECT a.vertex_id AS id, a.community AS old_community, b.community AS new_community
FROM memberships a JOIN memberships b ON a.vertex_id = b.vertex_id
WHERE a.run = 1 AND a.level = 1 AND b.run = 2 AND b.level = 1 AND a.community <> b.community
"""


def contract_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the interaction graph contracted by the stored assignment."""
    edges, labels = _graph_and_labels(spark, tables_dir)
    return c.contract_edges(edges, labels)


_ROW_LABELS_SQL = """
WITH a AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 1),
r AS (SELECT coalesce(x.community, src) AS c1, coalesce(y.community, dst) AS c2, weight
      FROM weighted_edges LEFT JOIN a x ON x.id = src LEFT JOIN a y ON y.id = dst)
"""

CONTRACT_EDGES_SQL = _ROW_LABELS_SQL + """
SELECT least(c1, c2) AS src, greatest(c1, c2) AS dst, sum(weight)::BIGINT AS weight
FROM r WHERE c1 <> c2 GROUP BY 1, 2
"""


def contract_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Super-vertices of the interaction graph contracted by the stored assignment."""
    edges, labels = _graph_and_labels(spark, tables_dir)
    return c.contract_vertices(edges, labels)


CONTRACT_VERTICES_SQL = _ROW_LABELS_SQL + """
, v AS (SELECT src AS id FROM weighted_edges UNION SELECT dst FROM weighted_edges),
lab AS (SELECT v.id, coalesce(a.community, v.id) AS community FROM v LEFT JOIN a ON a.id = v.id),
mem AS (SELECT community AS id, count(*)::BIGINT AS members FROM lab GROUP BY community),
ins AS (SELECT c1 AS id, 2 * sum(weight) AS w FROM r WHERE c1 = c2 GROUP BY c1),
crs AS (SELECT id, sum(weight) AS w FROM (SELECT c1 AS id, weight FROM r WHERE c1 <> c2
                                          UNION ALL SELECT c2, weight FROM r WHERE c1 <> c2) GROUP BY id)
SELECT mem.id, coalesce(ins.w, 0)::BIGINT AS internal_weight, coalesce(crs.w, 0)::BIGINT AS degree, members
FROM mem LEFT JOIN ins ON ins.id = mem.id LEFT JOIN crs ON crs.id = mem.id
"""


def community_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with all members of its stored community."""
    return c.community_peers(tables.assignment(spark, tables_dir))


COMMUNITY_PEERS_SQL = """
WITH a AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 1),
l AS (SELECT community, list_sort(list(DISTINCT id)) AS peers FROM a GROUP BY community)
SELECT a.id, a.community, l.peers FROM a JOIN l ON l.community = a.community
"""


def community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original vertices of every final community of run 1's two levels."""
    return c.community_members(
        tables.assignment(spark, tables_dir, 1, 1), tables.assignment(spark, tables_dir, 1, 2)
    )


COMMUNITY_MEMBERS_SQL = """
WITH l1 AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 1),
l2 AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 2),
f AS (SELECT l1.id, coalesce(l2.community, l1.community) AS community FROM l1 LEFT JOIN l2 ON l2.id = l1.community)
SELECT community, list_sort(list(DISTINCT id)) AS members, count(DISTINCT id)::BIGINT AS size
FROM f GROUP BY community
"""


def community_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, active members, internal and cut weight of every stored community."""
    edges = tables.weighted_edges(spark, tables_dir)
    return c.community_report(edges, tables.assignment(spark, tables_dir))


COMMUNITY_REPORT_SQL = """
WITH a AS (SELECT vertex_id AS id, community FROM memberships WHERE run = 1 AND level = 1),
v AS (SELECT src AS id FROM weighted_edges UNION SELECT dst FROM weighted_edges),
r AS (SELECT x.community AS c1, y.community AS c2, weight
      FROM weighted_edges LEFT JOIN a x ON x.id = src LEFT JOIN a y ON y.id = dst),
ins AS (SELECT c1 AS community, sum(weight) AS w FROM r WHERE c1 = c2 GROUP BY c1),
crs AS (SELECT community, sum(weight) AS w FROM (
          SELECT c1 AS community, weight FROM r WHERE c1 IS DISTINCT FROM c2
          UNION ALL SELECT c2, weight FROM r WHERE c1 IS DISTINCT FROM c2)
        WHERE community IS NOT NULL GROUP BY community),
mem AS (SELECT community, count(*)::BIGINT AS members,
               count(*) FILTER (WHERE a.id IN (SELECT id FROM v))::BIGINT AS active
        FROM a GROUP BY community)
SELECT mem.community, members, active, coalesce(ins.w, 0)::BIGINT AS internal_weight,
       coalesce(crs.w, 0)::BIGINT AS cut_weight
FROM mem LEFT JOIN ins ON ins.community = mem.community LEFT JOIN crs ON crs.community = mem.community
"""


def group_code_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modularity of the node records' group codes on the unit-weight main graph."""
    edges = tables.unit_edges(spark, tables_dir)
    groups = group_assignment(tables.node_records(spark, tables_dir))
    vertices = graph_vertices(edges)
    labelled = vertices.join(groups, "id", "left").select(
        "id",
        F.coalesce(F.concat(F.lit("="), "community"), F.concat(F.lit("#"), F.col("id").cast("string"))).alias(
            "community"
        ),
        F.col("community").isNotNull().alias("grouped"),
    )
    q = c.modularity(edges, labelled.select("id", "community"))
    grouped = labelled.agg(F.count_if("grouped").alias("grouped_vertices"))
    return q.crossJoin(grouped).select(
        "q_standard", F.col("communities").alias("groups"), F.col("grouped_vertices").cast("bigint")
    ).withColumnRenamed("q_standard", "q")


GROUP_CODE_MODULARITY_SQL = """
WITH rec AS (
  SELECT regexp_replace(node_id, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS nid,
         lower(regexp_replace(group_code, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS code
  FROM node_records),
g AS (SELECT TRY_CAST(nid AS BIGINT) AS id, min(code) AS code FROM rec
      WHERE regexp_full_match(nid, '[0-9]+') AND TRY_CAST(nid AS BIGINT) IS NOT NULL AND code <> ''
      GROUP BY 1),
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
lab AS (SELECT v.id, coalesce('=' || g.code, '#' || v.id::VARCHAR) AS community, g.code IS NOT NULL AS grouped
        FROM v LEFT JOIN g ON g.id = v.id),
ends AS (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges),
deg AS (SELECT id, count(*) AS degree FROM ends GROUP BY id),
tot AS (SELECT community, sum(degree) AS total FROM lab JOIN deg USING (id) GROUP BY community),
mm AS (SELECT sum(degree) AS m FROM deg),
own AS (SELECT d.id, count(*) AS link FROM (
          SELECT src AS id, dst AS nbr FROM edges UNION ALL SELECT dst, src FROM edges) d
        JOIN lab ln ON ln.id = d.nbr JOIN lab lv ON lv.id = d.id
        WHERE ln.community = lv.community GROUP BY d.id)
SELECT sum((coalesce(own.link, 0)::HUGEINT * m - tot.total::HUGEINT * deg.degree))::DOUBLE
         / (max(m)::DOUBLE * max(m)) AS q,
       (SELECT count(DISTINCT community) FROM lab)::BIGINT AS groups,
       (SELECT count(*) FILTER (WHERE grouped) FROM lab)::BIGINT AS grouped_vertices
FROM lab JOIN deg USING (id) JOIN tot USING (community) LEFT JOIN own USING (id), mm
"""
