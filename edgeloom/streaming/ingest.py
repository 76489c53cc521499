"""Tables that grow with a stream: edge-list files and interaction rows.

Spark keeps the running totals of every key in the stream's state. Each micro-batch
appends the new totals of the keys it touched to a Parquet folder, with the batch's
number, and readers take the latest totals of each key. A batch that is replayed after a
failure appends the same totals once more, so nothing is lost or counted twice.

With very many keys, keep the state on the executors' disks: see the state store setting in
``edgeloom.session.RECOMMENDED_CONF``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeloom.plans.jobs import canonical_line_counts
from edgeloom.sources.edge_lists import number_lines, quarantine_lines, without_return

WEIGHTED_EDGE_SCHEMA = "src bigint, dst bigint, weight bigint, seen_at timestamp"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


@dataclass(frozen=True)
class TotalsTable:
    """Columns of a table of running totals, as lists of names and types."""

    keys: str
    values: str

    @property
    def schema(self) -> str:
        return f"{self.keys}, {self.values}, batch bigint"

    def latest(self, spark: SparkSession, folder: str) -> DataFrame:
        """One row per key: the totals after the last batch that touched it."""
        keys, values = ([column.split()[0] for column in part.split(", ")] for part in (self.keys, self.values))
        rows = spark.read.schema(self.schema).parquet(folder)
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*keys, "last.*")


EDGES = TotalsTable("src bigint, dst bigint", "lines bigint")
WEIGHTS = TotalsTable(
    "a bigint, b bigint", "total_weight bigint, row_count bigint, first_seen timestamp, last_seen timestamp"
)
DAILY_STRENGTH = TotalsTable("vertex_id bigint, day date", "strength bigint, rows bigint")


def _start(rows: DataFrame, write, progress: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", progress)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _keep_totals(totals: DataFrame, table: TotalsTable, folder: str, progress: str, available_now: bool) -> StreamingQuery:
    """Append each batch's changed ``totals`` to ``folder``."""
    totals.sparkSession.createDataFrame([], table.schema).write.mode("ignore").parquet(folder)

    def append(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("bigint")).write.mode("append").parquet(folder)

    return _start(totals, append, progress, available_now)


# Edge-list files arriving in a folder.


def _arriving_lines(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    files = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(source_dir)
    return files.select("value", F.col("_metadata").alias("meta"))


def start_edge_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Stream edge-list text files from ``source_dir`` into a canonical edge table.

    Valid lines add to ``lines`` of their ``src <= dst`` pair. A second query over the same
    files lists the bad lines with file name, line number and reason.
    """
    lines = _arriving_lines(spark, source_dir, files_per_batch)
    counts = canonical_line_counts(lines.select(without_return(F.col("value")).alias("line")))
    counting = _keep_totals(counts, EDGES, f"{table_dir}/edges", f"{checkpoint_dir}/edges", available_now)

    bad = f"{table_dir}/quarantine"
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("ignore").parquet(bad)

    def quarantine(batch: DataFrame, _: int) -> None:
        quarantine_lines(number_lines(batch)).write.mode("append").parquet(bad)

    return [counting, _start(lines, quarantine, f"{checkpoint_dir}/quarantine", available_now)]


def edge_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The canonical edge table: ``src, dst, lines``."""
    return EDGES.latest(spark, f"{table_dir}/edges")


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bad lines seen by the edge ingest stream, each once even if its batch was replayed."""
    rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{table_dir}/quarantine")
    return rows.dropDuplicates(["file_name", "line_no"])


# Interaction rows arriving as Parquet files.


def _arriving_interactions(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(WEIGHTED_EDGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_weight_merge(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert interaction rows into a table keyed by unordered pair ``a <= b``.

    Accumulates total weight, row count and first and last sighting; late
    rows count like any other.
    """
    rows = _arriving_interactions(spark, source_dir, files_per_batch)
    totals = rows.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.sum("weight").alias("total_weight"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    return _keep_totals(totals, WEIGHTS, table_dir, checkpoint_dir, available_now)


def weight_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pair-keyed interaction table."""
    return WEIGHTS.latest(spark, table_dir)


def start_daily_strength(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-vertex interaction strength per UTC day, late rows included.

    A row counts toward the day of its own ``seen_at`` however late it
    arrives, so no watermark drops anything; a loop counts twice toward its
    vertex's strength and once toward its row count.
    """
    # Whole UTC days since the epoch, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("seen_at") / F.lit(86_400_000_000)).cast("int"))
    end = lambda vertex, weight: F.struct(F.col(vertex).alias("vertex_id"), weight.alias("w"))
    weight = F.col("weight")
    ends = F.when(F.col("src") == F.col("dst"), F.array(end("src", weight * 2))).otherwise(
        F.array(end("src", weight), end("dst", weight))
    )
    totals = (
        _arriving_interactions(spark, source_dir, files_per_batch)
        .select(day.alias("day"), F.inline(ends))
        .groupBy("vertex_id", "day")
        .agg(F.sum("w").alias("strength"), F.count(F.lit(1)).alias("rows"))
    )
    return _keep_totals(totals, DAILY_STRENGTH, table_dir, checkpoint_dir, available_now)


def daily_strength_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """``vertex_id, day, strength, rows`` after all batches so far."""
    return DAILY_STRENGTH.latest(spark, table_dir)


def run_to_completion(queries: StreamingQuery | list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait for available-now queries to finish and surface the failure of any."""
    for query in queries if isinstance(queries, list) else [queries]:
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(f"stream failed: {exc}")
