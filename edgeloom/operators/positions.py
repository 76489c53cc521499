"""Positions in a global order, without passing all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.session import materialize

ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in its low 33 bits


def with_position(rows: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """``rows`` with their position (from 0) in the order of the columns ``order``.

    The rows are spread by range and sorted per partition; only one count per partition is needed to
    number them through. Equal rows get neighbouring positions in any order.
    """
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(spread.withColumn("_row", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_row", ROW_BITS)
    counts = numbered.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(*rows.columns, place.alias(name))
