"""Divide documents into shards of equal size, keeping equal texts together.

Equal texts form an indivisible group. Groups are packed by best-fit
decreasing: the largest first, each into the bin with the least room that still
holds it. The bins' capacity is the smallest that needs no more than the wanted
number of shards.

Only a bounded number of items is packed, whatever the size of the corpus:
groups above 1/``BUNDLES`` of a shard are items of their own (there are at most
``BUNDLES`` per shard), and smaller groups are first gathered by hash into
``BUNDLES`` bundles per shard.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.session import materialize

BUNDLES = 64
ROWS_PER_BLOCK = 50_000


class _Node:
    __slots__ = ("key", "order", "left", "right")

    def __init__(self, key, order):
        self.key, self.order, self.left, self.right = key, order, None, None


class RoomTree:
    """Bins ordered by the room they have left, in a randomly balanced search tree."""

    def __init__(self):
        self._root = None
        self._random = random.Random(7)

    def add(self, room: int, bin_no: int) -> None:
        low, high = self._split(self._root, (room, bin_no))
        self._root = self._merge(self._merge(low, _Node((room, bin_no), self._random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room that holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first.left is not None:
            first = first.left
        _, rest = self._split(high, (first.key[0], first.key[1] + 1))
        self._root = self._merge(low, rest)
        return first.key

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low.order > high.order:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high


def best_fit_decreasing(sizes: dict, capacity: int) -> dict:
    """Pack named sizes into as few bins of ``capacity`` as best fit finds; returns name to bin."""
    tree, placed, bins = RoomTree(), {}, 0
    for name, size in sorted(sizes.items(), key=lambda item: (-item[1], str(item[0]))):
        if size > capacity:
            raise ValueError(f"{name} has size {size}, above the capacity {capacity}")
        found = tree.take_tightest(size)
        if found is None:
            found, bins = (capacity, bins), bins + 1
        placed[name] = found[1]
        tree.add(found[0] - size, found[1])
    return placed


def pack_into(sizes: dict, shards: int) -> dict:
    """Best-fit packing at the smallest capacity (to 0.001%) that needs at most ``shards`` bins."""
    if not sizes:
        return {}
    total = sum(sizes.values())
    low = max(-(-total // shards), max(sizes.values()))
    high = low + max(sizes.values())
    best = best_fit_decreasing(sizes, high)
    while max(best.values()) >= shards:
        high *= 2
        best = best_fit_decreasing(sizes, high)
    while high - low > total // 100_000:
        middle = (low + high) // 2
        packed = best_fit_decreasing(sizes, middle)
        if max(packed.values()) < shards:
            best, high = packed, middle
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    A row's size is its text's UTF-8 bytes plus 1 (null: 1). Equal texts share a
    shard; a null text counts as empty. Slots number the rows of a shard from 0
    without gaps. Repeated rows each get a slot. An empty table gives an empty
    result, and other columns are ignored.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(key).alias("id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body).alias("crc"),
            F.md5(body).alias("digest"),
        ),
        "shard-rows",
    )
    n_bundles = BUNDLES * shards
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundle = F.pmod(F.xxhash64("digest"), F.lit(n_bundles)).cast("string")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    is_large = F.col("size") * n_bundles > F.lit(total)
    items = groups.groupBy(F.when(is_large, F.col("digest")).otherwise(bundle).alias("item")).agg(
        F.sum("size").alias("size")
    )
    sizes = {r["item"]: r["size"] for r in items.collect()}  # at most 2 * BUNDLES * shards
    placed = pack_into(sizes, shards)
    large = [(name, placed[name]) for name in placed if len(name) == 32]
    of_bundle = [placed.get(str(i), 0) for i in range(n_bundles)]

    blocks = max(BUNDLES, count // ROWS_PER_BLOCK)
    own = spark.createDataFrame(large, "digest string, own int")
    placed_rows = (
        rows.join(F.broadcast(own), "digest", "left")
        .withColumn("shard", F.coalesce("own", F.element_at(F.lit(of_bundle), bundle.cast("int") + 1)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id", "digest"), F.lit(blocks)))
    )
    placed_rows = materialize(placed_rows.drop("own"), "shard-placed")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed_rows.groupBy("shard", "block")
        .agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    in_block = Window.partitionBy("shard", "block").orderBy("id", "digest")
    return (
        placed_rows.withColumn("rank", F.row_number().over(in_block) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            F.col("id").alias(key),
            "size",
            F.col("crc").alias("text_crc32"),
            "shard",
            (F.col("offset") + F.col("rank")).cast("long").alias("slot"),
        )
    )
