"""Exact search for the vectors with the highest inner product.

Queries and candidates meet block by block. Within a block the vectors are laid
out by dimension, and partial products are added up one group of dimensions at a
time. After each group a candidate stays only while its partial product plus
the largest product that the remaining dimensions allow (the product of the
remaining norms) reaches the k-th best score already certain for that query.
That score comes from a bounded set of candidates which every query meets first,
so all blocks leave out what cannot be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 8192
FIRST_CANDIDATES = 4096
LEAST_BLOCKS = 32
DIMENSIONS_AT_ONCE = 16
QUERIES_AT_ONCE = 64


def quantised(vector: Column, steps: int = 256) -> Column:
    """floor(steps * x) for every component; null for a vector that is null, or holds a null or non-finite one."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    return F.when(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))), scaled)


def _matrix(rows: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = [np.asarray(x.values) for x in rows]
    out = np.zeros((len(lists), max(map(len, lists), default=0)))
    for i, x in enumerate(lists):
        out[i, : len(x)] = x
    return out


def _equally_wide(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def certain_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score among these candidates; minus infinity with fewer than k."""
    queries, vectors = _equally_wide(queries, vectors)
    found = np.full(len(queries), -np.inf)
    for at in range(0, len(queries) if len(ids) >= k else 0, QUERIES_AT_ONCE):
        part = slice(at, at + QUERIES_AT_ONCE)
        scores = queries[part] @ vectors.T
        scores[query_ids[part, None] == ids[None, :]] = -np.inf
        found[part] = np.partition(scores, len(ids) - k, axis=1)[:, -k]
    return found


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of the k best candidates per query that reach its ``least`` score.

    Ties go to the smaller id.
    """
    queries, vectors = _equally_wide(queries, vectors)
    width = queries.shape[1]
    order = np.argsort(-np.abs(queries).sum(0), kind="stable")  # the heaviest dimensions first
    queries, columns = queries[:, order], np.ascontiguousarray(vectors[:, order].T)
    parts = [slice(a, a + DIMENSIONS_AT_ONCE) for a in range(0, max(width, 1), DIMENSIONS_AT_ONCE)]
    rest_q = [np.sqrt((queries[:, p.stop :] ** 2).sum(1)) for p in parts]
    rest_c = [np.sqrt((columns[p.stop :] ** 2).sum(0)) for p in parts]
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        own, own_ids = queries[at : at + QUERIES_AT_ONCE], query_ids[at : at + QUERIES_AT_ONCE]
        certain = least[at : at + QUERIES_AT_ONCE]
        partial = own[:, parts[0]] @ columns[parts[0]]
        reach = partial + rest_q[0][at : at + len(own), None] * rest_c[0][None, :]
        q, c = np.nonzero((reach >= certain[:, None] - 0.5) & (own_ids[:, None] != ids[None, :]))
        score = partial[q, c]
        for part, rq, rc in zip(parts[1:], rest_q[1:], rest_c[1:]):
            score = score + np.einsum("ij,ji->i", own[q, part], columns[part, c])
            keep = score + rq[at + q] * rc[c] >= certain[q] - 0.5
            q, c, score = q[keep], c[keep], score[keep]
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((own_ids[q[rank < k]], ids[c[rank < k]], score[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0),) * 3


def _with_certain_scores(queries: DataFrame, first: pa.Table, k: int) -> DataFrame:
    """Add ``least``: the k-th best score among the ``first`` candidates."""
    vectors, ids = _matrix(first["vector"].combine_chunks()), np.asarray(first["vec_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = certain_scores(_matrix(batch["vector"]), np.asarray(batch["vec_id"]), vectors, ids, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], [*batch.schema.names, "least"])

    return queries.mapInArrow(run, "vec_id long, vector array<long>, least double")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers); rows where either is null take no
    part, and a vector's missing last components count as 0. A query never finds
    its own id. Of a repeated query id one row (the least vector) asks; repeated
    candidates count each. Returns query_id, rank, vec_id and score.
    """
    columns = F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    queries, candidates = (x.where("vec_id is not null and vector is not null").select(*columns) for x in (queries, candidates))
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_candidates = candidates.count()
    first = candidates.sample(min(1.0, FIRST_CANDIDATES / max(1, n_candidates)), seed=1).toArrow()
    n_blocks = max(LEAST_BLOCKS, n_candidates // CANDIDATES_PER_BLOCK)
    n_query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = _with_certain_scores(queries, first, k).select(
        "*", F.lit(True).alias("asks"), block(n_query_blocks).alias("qb"), every(n_blocks).alias("cb")
    )
    given = candidates.select(
        "*",
        F.lit(None).cast("double").alias("least"),
        F.lit(False).alias("asks"),
        every(n_query_blocks).alias("qb"),
        block(n_blocks).alias("cb"),
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = np.asarray(table["asks"])
        ids, rows = np.asarray(table["vec_id"]), table["vector"].combine_chunks()
        pick = lambda mask: (_matrix(rows.filter(pa.array(mask))), ids[mask])
        (q, q_ids), (c, c_ids) = pick(asks), pick(~asks)
        least = np.asarray(table["least"])[asks]
        found = best_in_block(q, q_ids, least, c, c_ids, k) if len(q) and len(c) else (np.zeros(0),) * 3
        return pa.table([pa.array(x.astype("int64")) for x in found], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.unionByName(given)
        .groupBy("qb", "cb")
        .applyInArrow(run, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
