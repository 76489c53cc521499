"""Which kinds of vertices interact, by the kind each had at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.upkeep import utc_day
from edgeloom.session import materialize
from edgeloom.sources.nodes import normalized_records

UNKNOWN = "unknown"


def kind_history(records: DataFrame) -> DataFrame:
    """``id, kind, since, until``: the kind a vertex had from one dated record to the next (``until`` excluded, null for the last).

    Of records of the same day the smallest known kind counts. Records without a usable id or date are left out.
    """
    known = normalized_records(records).where("node_id is not null and joined_on is not null")
    kind = F.min(F.nullif("kind", F.lit(UNKNOWN))).alias("kind")
    daily = known.groupBy(F.col("node_id").alias("id"), F.col("joined_on").alias("since")).agg(kind)
    return daily.withColumn("until", F.lead("since").over(Window.partitionBy("id").orderBy("since")))


def interaction_mix(interactions: DataFrame, records: DataFrame) -> DataFrame:
    """Rows and weight per UTC month and unordered pair of kinds.

    Each end is joined with its latest record of that day or before: the records become periods that don't overlap, so the join finds
    at most one per row. Ends without one are 'unknown'. The periods are stored first, so that Spark can
    split the rows of a hub.
    """
    history = materialize(kind_history(records), "kind-history")
    rows = interactions.withColumn("day", utc_day(interactions, "seen_at"))
    for end in ("src", "dst"):
        period = history.select(F.col("id").alias(end), F.col("kind").alias(f"{end}_kind"), "since", "until").alias("p")
        then = (F.col(f"r.{end}") == F.col(f"p.{end}")) & (F.col("day") >= F.col("since")) & (
            F.col("until").isNull() | (F.col("day") < F.col("until"))
        )
        rows = rows.alias("r").join(period, then, "left").select("r.*", F.coalesce(f"{end}_kind", F.lit(UNKNOWN)).alias(f"{end}_kind"))
    return rows.groupBy(
        F.trunc("day", "month").alias("month"),
        F.least("src_kind", "dst_kind").alias("kind_a"),
        F.greatest("src_kind", "dst_kind").alias("kind_b"),
    ).agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
