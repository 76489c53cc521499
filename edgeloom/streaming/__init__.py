"""Structured Streaming jobs: edge-list ingest and incremental interaction tables."""

from edgeloom.streaming.bursts import bursts, start_bursts
from edgeloom.streaming.ingest import (
    daily_strength_table,
    edge_table,
    quarantine_table,
    run_to_completion,
    start_daily_strength,
    start_edge_ingest,
    start_weight_merge,
    weight_table,
)

__all__ = [
    "bursts",
    "daily_strength_table",
    "edge_table",
    "quarantine_table",
    "run_to_completion",
    "start_bursts",
    "start_daily_strength",
    "start_edge_ingest",
    "start_weight_merge",
    "weight_table",
]
