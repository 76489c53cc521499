"""Hard negatives for contrastive training: wrong vectors that score almost as high as right ones.

For every anchor the best vectors of its own label are its positives. For each
positive, the best vectors of other labels that don't score above it, but nearly as
high, are the hard negatives.

Scores are exact inner products of whole numbers. Several candidates are packed into
one wide number (Kronecker substitution): each has a field wide enough for its score,
and all but the highest field are biased so that they never fall below zero and borrow
from the next. One multiplication per component of the anchor then serves all
candidates of the pack. The wide numbers are doubles, whose 53 bits are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.session import materialize

ROWS_PER_BLOCK = 16384
LEAST_BLOCKS = 16
ANCHORS_AT_ONCE = 256
CANDIDATES_AT_ONCE = 3072
EXACT = 1 << 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices.

    A score is at most the product of the two greatest lengths, which sets the width of the fields
    and so how many candidates share a number. Beyond 53 bits Python's own integers are used.
    """
    length = lambda rows: int(np.sqrt((rows.astype(float) ** 2).sum(1)).max(initial=0) * (1 + 1e-9)) + 1
    bound = length(anchors) * length(candidates)
    if bound >= EXACT:
        return anchors.astype(object) @ candidates.astype(object).T
    bits = (2 * bound).bit_length()
    fields = 1
    while (bound + 1) << (bits * fields) < EXACT:
        fields += 1
    n = len(candidates)
    padded = np.zeros((-(-n // fields) * fields, candidates.shape[1] + 1))
    padded[:n, :-1] = candidates
    padded = padded.reshape(fields, -1, padded.shape[1])
    padded[:-1, :, -1] = 1 << (bits - 1)  # the bias is one more component, which every anchor has once
    weights = 2.0 ** (bits * np.arange(fields))
    wide = np.tensordot(weights, padded, 1)
    total = (np.hstack([anchors, np.ones((len(anchors), 1))]) @ wide.T).astype(np.int64)
    low = [((total >> (bits * f)) & ((1 << bits) - 1)) - (1 << (bits - 1)) for f in range(fields - 1)]
    return np.hstack([*low, total >> (bits * (fields - 1))])[:, :n]


def _first(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` entries with the highest scores of every row, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], ids[keep], scores[keep]


def _best_of_block(asks: dict, gives: dict, same_label: bool, least_percent: int, k: int) -> list[tuple]:
    """Anchor ids, places of their ceilings, ids and scores of the best candidates under each ceiling."""
    out = []
    order = np.argsort(gives["id"], kind="stable")
    ids, labels, vectors = (gives[c][order] for c in ("id", "label", "vector"))
    for at in range(0, len(asks["id"]), ANCHORS_AT_ONCE):
        own = {c: v[at : at + ANCHORS_AT_ONCE] for c, v in asks.items()}
        ceilings = own["ceilings"]
        best = [(np.zeros(0, np.int64),) * 3 for _ in ceilings[0]]
        # A later candidate has a greater id, so it must beat the k-th best score, not just reach it.
        beat = [np.full(len(ceilings), np.iinfo(np.int64).min) if same_label else -(-c * least_percent // 100) - 1 for c in ceilings.T]
        for start in range(0, len(ids), CANDIDATES_AT_ONCE):
            part = slice(start, start + CANDIDATES_AT_ONCE)
            scores = packed_products(own["vector"], vectors[part])
            fits = (own["label"][:, None] == labels[part]) == same_label
            fits &= own["id"][:, None] != ids[part]
            for place, ceiling in enumerate(ceilings.T):
                row, column = np.nonzero(fits & (scores > beat[place][:, None]) & (scores <= ceiling[:, None]))
                if len(row):
                    new = (row, ids[part][column], scores[row, column].astype(np.int64))
                    best[place] = _first(*[np.concatenate(x) for x in zip(best[place], new)], k)
                    rows, counts = np.unique(best[place][0], return_counts=True)
                    last = np.cumsum(counts) - 1
                    beat[place][rows[counts == k]] = best[place][2][last[counts == k]]
        out += [(own["id"][r], np.full(len(r), p), i, s) for p, (r, i, s) in enumerate(best)]
    return out


def _search(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], same_label: bool, least_percent: int, k: int):
    """anchor_id, place, id, score and rank of the best ``k`` candidates under every ceiling of every anchor.

    Anchors and candidates are dealt to blocks by a hash of the id, and every pair of blocks is one unit of work.
    """
    a_blocks, c_blocks = blocks
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    width = F.size("vector").alias("width")
    asked = anchors.select("vec_id", "label", "vector", "ceilings", width, deal(a_blocks).alias("ab"), every(c_blocks).alias("cb"))
    none = F.lit(None).cast("array<long>").alias("ceilings")
    given = candidates.select("vec_id", "label", "vector", none, width, every(a_blocks).alias("ab"), deal(c_blocks).alias("cb"))

    def run(table: pa.Table) -> pa.Table:
        matrix = lambda x: np.asarray(x.combine_chunks().flatten()).reshape(len(x), -1)

        def side(rows: pa.Table) -> dict:
            return {"id": np.asarray(rows["vec_id"]), "label": np.asarray(rows["label"]), "vector": matrix(rows["vector"])}

        is_anchor = table["ceilings"].is_valid()
        asks, gives = table.filter(is_anchor), table.filter(pa.compute.invert(is_anchor))
        found = []
        if len(asks) and len(gives):
            found = _best_of_block(side(asks) | {"ceilings": matrix(asks["ceilings"])}, side(gives), same_label, least_percent, k)
        columns = [np.concatenate(x).astype("int64") for x in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(columns, ["anchor_id", "place", "id", "score"])

    found = asked.unionByName(given).groupBy("width", "ab", "cb").applyInArrow(
        run, "anchor_id long, place long, id long, score long"
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Hard negatives for every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` (both whole numbers) and ``vector`` (whole numbers, or null); rows with a null in
    any of them, or with an empty vector, take no part. Of rows with the same id the one with the least label and
    vector counts. Vectors only meet vectors of their own length. An anchor's positives are the
    ``positives`` other rows of its label with the highest inner product; for each, the ``negatives`` rows of other labels with the highest
    score that is at most the positive's and at least ``least_percent`` percent of it are returned. Ties go to the
    smaller id; there may be fewer rows, or none.
    """
    rows = vectors.where("vec_id is not null and label is not null and size(vector) > 0")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", is_anchor.alias("asks"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("vec_id", "r.*")
    rows = materialize(rows, "vectors-to-mine")
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asks")).head()
    blocks = (-(-size["asks"] // ROWS_PER_BLOCK) or 1, max(LEAST_BLOCKS, -(-size["all"] // ROWS_PER_BLOCK)))
    anchors = rows.where("asks").drop("asks")
    top = F.array(F.lit((1 << 63) - 1)).alias("ceilings")
    right = materialize(_search(anchors.select("*", top), rows, blocks, True, 0, positives), "positives")
    per_anchor = right.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("scores")
    )
    ceilings = F.concat("scores", F.array_repeat(F.element_at("scores", -1), F.lit(positives) - F.size("scores")))
    limited = anchors.join(per_anchor, "vec_id").select("vec_id", "label", "vector", ceilings.alias("ceilings"))
    wrong = _search(limited, rows, blocks, False, least_percent, negatives)
    kept = right.select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return wrong.join(kept, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
