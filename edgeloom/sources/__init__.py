"""Sources and sinks: edge-list text, header CSV tables, node records."""

from edgeloom.sources.csv_tables import read_csv_table, read_csv_tables, table_name_for
from edgeloom.sources.nodes import load_node_table, quarantined_records

__all__ = [
    "load_node_table",
    "quarantined_records",
    "read_csv_table",
    "read_csv_tables",
    "table_name_for",
]
