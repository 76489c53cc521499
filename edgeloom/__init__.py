"""edgeloom: graph analytics on Spark DataFrames.

Edge lists in, triangle support, pruning, connected components and two
multi-level Louvain community detection variants out. Every operator is a
plain function over DataFrames built from Spark SQL expressions, so Catalyst
and adaptive query execution plan the work and it scales with the cluster.

Layout:

- ``sources``   readers and writers of edge-list text, header CSV and node tables
- ``functions`` column expressions shared by the readers and operators
- ``operators`` graph, triangle, community, component and Louvain operators
- ``plans``     table-level reports and file-to-file jobs built from operators
- ``streaming`` Structured Streaming ingest and incremental aggregates
"""

from edgeloom.session import build_session, ensure_checkpoint_dir, scratch_path

__all__ = ["build_session", "ensure_checkpoint_dir", "scratch_path"]
