"""Find test items that training texts contain, exactly or edited.

Three-word sequences lead from texts to items. First their frequency is counted
over all texts, for those that occur in the items. Of every few neighbouring
sequences of an item the rarest then becomes a seed, so that each stretch of
an item has one, and common phrases have none unless nothing rarer is near. The
surroundings of each seed found in a text are aligned with the item (Smith-Waterman
over words), which tolerates replaced, missing and added words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.words import WordHasher, hash_filter, passes, shingles
from edgeloom.session import materialize, release

SEED_WORDS = 3
SEEDS_FROM = 4
LEAST_SCORE = 0.6


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment's matches less its edits, as a share of the item's words."""
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, int), 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words of the passage left out cost 1 each
        best = max(best, int(row.max()))
    return best / max(1, len(item))


def _item_words(items: DataFrame, key: str, text: str) -> DataFrame:
    """id and hashed words of every item that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            words = [hasher.words(body.as_py()).tobytes() for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["item", "words"])

    found = items.select(F.col(key).cast("long"), text).mapInArrow(run, "item long, words binary")
    return found.where(F.octet_length("words") > 0).distinct()


def _item_sequences(words: DataFrame) -> DataFrame:
    """id, place and hash of every sequence of every item; an item shorter than a sequence is one itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in zip(batch.column(0), batch.column(1)):
                grams = shingles(np.frombuffer(own.as_py(), np.uint64), SEED_WORDS).view(np.int64)
                columns = [pa.array(np.full(len(grams), i.as_py(), np.int64)), pa.array(np.arange(len(grams), dtype=np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(grams)], ["item", "place", "gram"])

    return words.where("item is not null").mapInArrow(run, "item long, place int, gram long")


def _known_sequences(words: np.ndarray, lengths: list[int], bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the text's sequences of these lengths that pass the filter, by place."""
    grams, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n in lengths:
        if n <= len(words):
            own = shingles(words, n)
            places.append(np.flatnonzero(passes(own, bits)))
            grams.append(own[places[-1]])
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(grams)[order], np.concatenate(places)[order]


def _count_grams(docs: DataFrame, text: str, lengths: list[int], bits: np.ndarray) -> DataFrame:
    """In how many texts each sequence that passes the filter occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = WordHasher(), Counter()
        for batch in batches:
            for body in batch.column(0):
                grams, _ = _known_sequences(hasher.words(body.as_py()), lengths, bits)
                total.update(set(grams.view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["gram", "texts"]
            )
            total.clear()

    return docs.select(text).mapInArrow(run, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))


def _passages(docs: DataFrame, key: str, text: str, lengths: list[int], bits: np.ndarray, margin: int) -> DataFrame:
    """The stretches of each text around its seeds: id, first word, words, and the seeds in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = []
            for i, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hasher.words(body.as_py())
                grams, places = _known_sequences(words, lengths, bits)
                if not len(places):
                    continue
                for near in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > margin) + 1):
                    for part in np.split(near, np.arange(4 * margin, len(near), 4 * margin)):
                        start = max(0, int(places[part[0]]) - margin)
                        own = words[start : places[part[-1]] + SEED_WORDS + margin].astype("<u4").tobytes()
                        rows.append((i, start, own, np.unique(grams[part]).view(np.int64).tolist()))
            kinds = {"id": pa.int64(), "start": pa.int32(), "words": pa.binary(), "grams": pa.list_(pa.int64())}
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        run, "id long, start int, words binary, grams array<long>"
    )


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_key: str = "item_id",
    least_words: int = 1,
) -> DataFrame:
    """``key``, ``item_key`` and ``score`` (0.6 to 1) for every text and every test item it contains.

    Ids are whole numbers; rows without one take no part. Texts and items that are null or have no words match
    nothing. Repeated rows count as one. Both inputs name their text alike. Items of one or two words are found
    wherever a text has these very words; ``least_words`` leaves out items with fewer.
    """
    n_words = (F.octet_length("words") / 8).cast("int")
    own = _item_words(items, item_key, text).where(F.col("item").isNotNull() & (n_words >= least_words))
    whole = materialize(own, "items")
    sizes = whole.agg(F.max(n_words), F.collect_set(F.least(n_words, F.lit(SEED_WORDS)))).first()
    longest, lengths = sizes[0] or 0, sorted(sizes[1])
    sequences = materialize(_item_sequences(whole), "item-sequences")
    counts = _count_grams(docs, text, lengths, hash_filter(sequences, "gram"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, SEEDS_FROM - 1)
    rarity = F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "gram")
    chosen = sequences.join(counts, "gram", "left").select("item", F.min(rarity).over(ahead).alias("seed"))
    seeds = materialize(chosen.select("item", F.col("seed.gram").alias("gram")).distinct(), "seeds")
    margin = int(longest * 1.25) + SEED_WORDS
    found = _passages(docs.where(F.col(key).isNotNull()), key, text, lengths, hash_filter(seeds, "gram"), margin)
    passages = materialize(found, "passages")
    hits = passages.select("id", "start", F.explode("grams").alias("gram")).join(
        seeds.select("gram", "item"), "gram"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                alignment_score(np.frombuffer(x.as_py(), np.uint64).astype("<u4"), np.frombuffer(y.as_py(), "<u4"))
                for x, y in zip(batch.column(2), batch.column(3))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], ["id", "item", "score"])

    pairs = materialize(hits.select("id", "start", "item").distinct(), "passage-items")
    aligned = (
        pairs.join(passages.select("id", "start", "words"), ["id", "start"])
        .join(whole.select("item", F.col("words").alias("item_words")), "item")
        .select("id", "item", "item_words", "words")
        .mapInArrow(align, "id long, item long, score double")
        .where(F.col("score") >= LEAST_SCORE)
    )
    best = aligned.groupBy("id", "item").agg(F.max("score").alias("score"))
    out = materialize(best.select(F.col("id").alias(key), F.col("item").alias(item_key), "score"), "overlaps")
    for old in (sequences, seeds, passages, pairs, whole):
        release(old)
    return out
