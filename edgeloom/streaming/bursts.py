"""Bursts of interaction: spells in which two vertices keep interacting without a long break.

Spark's session windows hold the open and closed bursts in the stream's own state, so a late row can
still extend a burst or join two, however old it is. Each micro-batch replaces the table
of all bursts, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeloom.streaming.ingest import WEIGHTED_EDGE_SCHEMA

BREAK_DAYS = 30
BURST_SCHEMA = "a bigint, b bigint, started timestamp, ended timestamp, rows bigint, weight bigint"


def bursts(interactions: DataFrame, break_days: int = BREAK_DAYS) -> DataFrame:
    """One row per burst of an unordered pair; works on streams and on tables.

    A row less than ``break_days`` days after the pair's row before belongs to the same burst.
    """
    # Two sessions that touch are joined, so the gap is a microsecond short of the break.
    gap = f"{break_days * 86_400_000_000 - 1} microseconds"
    pairs = interactions.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight", "seen_at")
    return pairs.groupBy("a", "b", F.session_window("seen_at", gap)).agg(
        F.min("seen_at").alias("started"), F.max("seen_at").alias("ended"), F.count("*").alias("rows"), F.sum("weight").alias("weight")
    ).drop("session_window")


def start_bursts(
    spark: SparkSession, source: str, table: str, progress: str, files_per_batch: int = 100, break_days: int = BREAK_DAYS
) -> StreamingQuery:
    """Read the interaction files that have arrived in ``source`` and keep the bursts in the folder ``table``.

    ``progress`` is the query's checkpoint folder: started again with it, the stream goes on where it stopped.
    """
    spark.createDataFrame([], BURST_SCHEMA).write.mode("ignore").parquet(table)
    stream = spark.readStream.schema(WEIGHTED_EDGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def replace(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = bursts(stream, break_days).writeStream.outputMode("complete").foreachBatch(replace)
    return writer.option("checkpointLocation", progress).trigger(availableNow=True).start()
