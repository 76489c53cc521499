"""Equi-joins that stay balanced when a few keys carry a large share of the rows.

Graph tables are skewed: one hub vertex can be an endpoint of a tenth or a
third of all edges, and one community can hold a third of all vertices. A
plain shuffle join sends every row of such a key to one task.

The joins here attach per-key values (one row per key) to many rows. The
keys are split by weight. A key is *heavy* when its weight is at least
``1 / max_keys`` of the total weight, so at most ``max_keys`` keys are heavy,
whatever the size of the data. Rows with a heavy key join against a
broadcast of just the heavy keys' values, a table with a proven size bound,
without moving the rows; all other rows take a shuffle join in which no key
holds more than ``1 / max_keys`` of the weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_KEYS = 1024


def heavy_keys(weights: DataFrame, key: str, weight: str, max_keys: int = DEFAULT_MAX_KEYS) -> DataFrame:
    """Keys of ``weights`` whose ``weight`` is at least 1/``max_keys`` of the total.

    At most ``max_keys`` rows by construction (weights are non-negative). The
    total is a one-row aggregate joined to every key, computed inside the
    query, so no value goes through the driver.
    """
    total = weights.agg(F.sum(weight).alias("_total"))
    return (
        weights.crossJoin(total)
        .where(F.col(weight) * F.lit(max_keys) >= F.col("_total"))
        .select(key)
    )


def split_join(
    rows: DataFrame,
    values: DataFrame,
    key: str,
    heavy: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """``rows.join(values, key, how)`` with heavy keys joined by broadcast.

    ``values`` holds one row per key; ``heavy`` (a single column ``key``)
    holds at most a bounded number of keys, and the values of those keys must
    themselves be small (one row each). ``how`` is ``inner`` or ``left``.
    """
    hot_keys = F.broadcast(heavy.select(key).distinct())
    hot_values = F.broadcast(values.join(hot_keys, key, "left_semi"))
    hot = rows.join(hot_keys, key, "left_semi").join(hot_values, key, how)
    cold = rows.join(hot_keys, key, "left_anti").join(values, key, how)
    return hot.unionByName(cold)


def splittable(values: DataFrame, key: str) -> DataFrame:
    """Aggregated ``values``, laid out so that a join on ``key`` can be split at run time.

    An aggregate by ``key`` leaves its rows where the join needs them. The join
    then has no shuffle of its own on that side, and adaptive execution can't
    divide a partition with a hot key. Another layout in between gives it one,
    at the price of moving one row per key.
    """
    columns = [c for c in values.columns if c != key]
    moved = values.withColumnsRenamed({c: f"_{c}" for c in columns}).repartition(key, *[f"_{c}" for c in columns])
    return moved.select(key, *[F.col(f"_{c}").alias(c) for c in columns])
