"""Identify the language of texts by their character n-grams.

The kernel between two texts is the number of character n-grams (one to three
long, hashed) that both hold, over the root of the numbers each holds. A bounded
sample of labelled texts is described by its kernel values with a few of them, the
landmarks (the Nystrom method), and ridge regression learns one score per language
against the rest. Landmarks and weights multiply into one matrix, so a batch of
texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BITS = 15
LONGEST = 3
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-2
TEXTS_AT_ONCE = 64


def ngram_codes(text: str) -> np.ndarray:
    """Hashed n-grams of the lower-case text, with repeats."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes, out = np.zeros(len(chars), np.uint32), []
    for n in range(1, LONGEST + 1):
        codes = codes[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1 :] + np.uint32(n)
        out.append((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(out)


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which hashed n-grams it holds, scaled to length 1."""
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for row, text in zip(out, texts):
        row[ngram_codes(text)] = 1
        row *= 1 / max(1.0, np.sqrt(row.sum()))
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram by language

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        known = [i for i, t in enumerate(texts) if t and self.languages and any(map(str.isalpha, t))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        for at in range(0, len(known), TEXTS_AT_ONCE):
            part = known[at : at + TEXTS_AT_ONCE]
            values = presence([texts[i] for i in part]) @ self.weights
            for i, best, score in zip(part, values.argmax(1), values.max(1)):
                names[i], scores[i] = self.languages[best], float(np.clip(score, 0, 1))
        return names, scores


def fit(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Learn from about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by hash.

    A text that occurs very often is learnt from once. Rows without a label or a text are left out. With no rows at all every later
    prediction is ``und``.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(label).alias("l")).where("l is not null and t is not null")
    counts = {r["l"]: r["count"] for r in rows.groupBy("l").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, TEXTS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("t", "l"), F.lit(1_000_000)) / 1_000_000

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                held = [np.packbits(row > 0).tobytes() for row in presence(part.column(0).to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), part.column(1)], ["held", "l"])

    sample = rows.where(draw < share[F.col("l")]).mapInArrow(bits, "held binary, l string").distinct().collect()
    sample.sort(key=lambda r: (r["l"], bytes(r["held"])))
    held = np.unpackbits(np.frombuffer(b"".join(bytes(r["held"]) for r in sample), np.uint8).reshape(len(sample), -1), axis=1)
    held = held.astype(np.float32)
    held /= np.maximum(1, np.sqrt(held.sum(1, keepdims=True)))
    names = np.array([r["l"] for r in sample])
    chosen = []
    for language in languages:
        own = np.flatnonzero(names == language)
        chosen.extend(own[:: max(1, -(-len(own) // LANDMARKS_PER_LANGUAGE))])
    landmarks = held[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    described = (held @ landmarks.T) @ root
    is_own = (names[:, None] == np.array(languages)[None, :]).astype(float)
    balance = (1 / is_own.sum(0).clip(1))[is_own.argmax(1)][:, None]  # every language counts the same
    square = described.T @ (described * balance) + RIDGE * np.eye(len(chosen)) / len(chosen)
    weights = np.linalg.solve(square, described.T @ (is_own * balance))
    return LanguageModel(languages, (landmarks.T @ (root @ weights)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1); ``und`` and 0 for a text that is null or has no letter.

    Columns of those names are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    at = [f.name for f in kept].index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, f"{columns}, lang_pred string, score double")
