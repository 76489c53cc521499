"""Score texts for toxicity by words that resemble insults.

Two words are compared by a subsequence kernel: the three- and four-character
subsequences they share, those that skip a character counting less. So an insult
with a letter dropped, swapped or inserted (``id.iot``) stays close to its plain form.

A support vector machine over the kernel values with some landmark words (the
Nystrom method) separates insults from other words. Labels belong to whole texts, so
training looks for the words that make a toxic text toxic: it starts with the
subsequences that toxic texts have and others don't, then in turn picks each toxic
text's most telling words and trains again. Landmarks and weights multiply into
one table over subsequences. A text's score comes from its most toxic words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 18
GAP = 0.5
PATTERNS = [
    ((0, 1, 2), 1.0), ((0, 2, 3), GAP), ((0, 1, 3), GAP),
    ((0, 1, 2, 3), 1.0), ((0, 2, 3, 4), GAP), ((0, 1, 3, 4), GAP), ((0, 1, 2, 4), GAP),
]
TEXTS_PER_LABEL = 2000
LANDMARKS = 256
USUAL_WORDS = 5000
HARD_WORDS = 2000
PASSES = 4
BOUND = 3.0
TELLING_WORDS = 3
MORE_OFTEN = 10.0
REMEMBERED_WORDS = 400_000
EDGES = "".join(c for c in map(chr, range(33, 192)) if not c.isalnum())


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words without the marks around them."""
    found = {w.strip(EDGES) for w in set((text or "").lower().split())}
    found.discard("")
    return found


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, hashed subsequence and weight of every subsequence; a word's length in the kernel is 1."""
    text = "".join(f"\x02{w}\x03" for w in words)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, codes, weights = [], [], []
    for places, weight in PATTERNS:
        n = len(chars) - places[-1]
        if n <= 0:
            continue
        inside = owner[:n] == owner[places[-1] :]
        code = np.full(n, len(places), np.uint32)
        for p in places:
            code = (code ^ chars[p : p + n]) * np.uint32(0x01000193)
            code ^= code >> np.uint32(15)
        owners.append(owner[:n][inside])
        codes.append((code[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        weights.append(np.full(int(inside.sum()), weight))
    if not owners:
        return np.zeros(0, int), np.zeros(0, np.uint32), np.zeros(0)
    owner, code, weight = map(np.concatenate, (owners, codes, weights))
    length = np.sqrt(np.bincount(owner, weight**2, len(words)))
    return owner, code, weight / length[owner]


def _kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words (rows) with landmarks (columns)."""
    l_owner, l_code, l_weight = subsequences(landmarks)
    used, place = np.unique(l_code, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)))
    np.add.at(table, (place, l_owner), l_weight)
    out = np.zeros((len(words), len(landmarks)))
    for at in range(0, len(words), 256):
        owner, code, weight = subsequences(words[at : at + 256])
        row = np.searchsorted(used, code).clip(0, len(used) - 1)
        hit = np.flatnonzero(used[row] == code)
        hit = hit[np.argsort(owner[hit], kind="stable")]
        if len(hit):
            owners, starts = np.unique(owner[hit], return_index=True)
            out[at + owners] = np.add.reduceat(table[row[hit]] * weight[hit, None], starts, axis=0)
    return out


def _support_vectors(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss and a constant, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, sign = np.zeros(x.shape[1]), np.where(label, 1.0, -1.0)
    for _ in range(20):
        active = sign * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + BOUND * np.eye(x.shape[1]), a.T @ sign[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a lightly bound logistic regression with a constant, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (label - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


@dataclass(frozen=True)
class ToxicityModel:
    table: np.ndarray  # weight of each hashed subsequence
    constant: float
    calibration: np.ndarray  # of the two highest word scores, and a constant

    def word_scores(self, words: list[str]) -> np.ndarray:
        owner, code, weight = subsequences(words)
        return np.bincount(owner, self.table[code] * weight, len(words)) + self.constant

    def highest(self, texts: list[set[str]], known: dict[str, float]) -> np.ndarray:
        """The two highest word scores of each text; -2 where it has fewer words."""
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = list(set().union(*texts).difference(known)) if texts else []
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            known.update(zip(part, self.word_scores(part).tolist()))
        out = np.full((len(texts), 2), -2.0)
        for row, words in zip(out, texts):
            best = sorted(map(known.__getitem__, words), reverse=True)[:2] if words else []
            row[: len(best)] = best
        return np.clip(out, -2, 2)

    def score(self, texts: list[set[str]], known: dict[str, float]) -> np.ndarray:
        x = self.highest(texts, known) @ self.calibration[:2] + self.calibration[2]
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _share_holding(texts: list[set[str]]) -> np.ndarray:
    """For each hashed subsequence, the share of the texts that hold it."""
    out = np.zeros(1 << BITS)
    for words in texts:
        out[np.unique(subsequences(list(words))[1])] += 1
    return out / len(texts)


def _much_more_often(toxic: int, toxic_texts: int, clean: int, clean_texts: int) -> bool:
    """Whether toxic texts hold a word far more often than clean ones, beyond chance; a few wrong labels don't matter."""
    return not clean or (toxic - toxic**0.5) / toxic_texts > MORE_OFTEN * clean / clean_texts


def train(texts: list[set[str]], labels: list[int]) -> ToxicityModel:
    """Learn from the word sets of labelled texts; one label alone gives that label's score to every text."""
    toxic = [t for t, y in zip(texts, labels) if y and t]
    clean = [t for t, y in zip(texts, labels) if not y and t]
    if not toxic or not clean:
        return ToxicityModel(np.zeros(1 << BITS), 0.0, np.array([0, 0, 5.0 if toxic else -5.0]))
    in_clean, in_toxic = (Counter(w for t in group for w in t) for group in (clean, toxic))
    suspicious = {w for w, n in in_toxic.items() if _much_more_often(n, len(toxic), in_clean[w], len(clean))}
    suspects = [sorted(t & suspicious) for t in toxic]

    share_toxic, share_clean = (_share_holding(group) for group in (toxic, clean))
    surprise = np.maximum(0, share_toxic - share_clean) / np.sqrt(share_clean + 5 / len(clean))
    first = ToxicityModel(surprise, 0.0, np.zeros(3))

    rng = np.random.default_rng(5)
    harmless = sorted(w for w in in_clean if w not in suspicious)
    usual = [harmless[i] for i in rng.permutation(len(harmless))[:USUAL_WORDS]]
    model, hard = first, []
    for _ in range(PASSES):
        telling = Counter()
        for words in suspects:
            if words:
                scores = model.word_scores(words)
                best = np.argsort(-scores, kind="stable")[:TELLING_WORDS]
                telling.update(words[i] for n, i in enumerate(best) if n == 0 or scores[i] > 0.5 * scores[best[0]] > 0)
        insults = [w for w, _ in sorted(telling.items(), key=lambda x: (-x[1], x[0]))]
        others = usual + hard
        landmarks = insults[: LANDMARKS * 3 // 4] + others[-LANDMARKS // 4 :]
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        x = _kernel(insults + others, landmarks) @ root
        label = np.arange(len(x)) < len(insults)
        weight = np.concatenate([[telling[w] for w in insults], np.ones(len(others))])
        weight[label] *= len(others) / weight[label].sum() / 4
        found = _support_vectors(x, label, weight)
        owner, code, value = subsequences(landmarks)
        table = np.bincount(code, value * (root @ found[:-1])[owner], 1 << BITS)
        model = ToxicityModel(table, float(found[-1]), np.zeros(3))
        scores = model.word_scores(harmless)
        hard = [harmless[i] for i in np.argsort(-scores, kind="stable")[:HARD_WORDS]]  # what is mistaken for insults
    top = model.highest(toxic + clean, {})
    calibration = _logistic(top, np.arange(len(top)) < len(toxic))
    return ToxicityModel(model.table, model.constant, calibration)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id") -> ToxicityModel:
    """Learn from the labelled texts among ``docs``.

    ``labels`` has ``key`` and ``label`` (1 or 0; others are left out). At most ``TEXTS_PER_LABEL`` rows of each label are
    chosen by a hash of the id, from the labels alone; only those texts are read.
    """
    known = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("y")).where("y in (0, 1) and id is not null")
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    # Twice the wanted share is drawn first, so that few ids are ranked, however many labels there are.
    drawn = [min(1.0, 2 * TEXTS_PER_LABEL / counts.get(y, 1)) for y in (0, 1)]
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)
    some = known.where(draw < F.when(F.col("y") == 1, drawn[1]).otherwise(drawn[0]))
    order = Window.partitionBy("y").orderBy(draw, "id")
    chosen = some.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TEXTS_PER_LABEL).select("id", "y")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["\n".join(sorted(words_of(t.as_py()))) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), batch.column(1)], ["words", "y"])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("t")).join(F.broadcast(chosen), "id").select("t", "y")
    found = sorted(tuple(r) for r in texts.mapInArrow(split, "words string, y int").distinct().collect())
    return train([set(w.split("\n")) - {""} for w, _ in found], [y for _, y in found])


def rate(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1; a text without words gets the lowest score the model gives. ``score`` is replaced."""
    kept = [f for f in docs.schema.fields if f.name != "score"]
    at = [f.name for f in kept].index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                scores = model.score([words_of(t.as_py()) for t in part.column(at)], known)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, f"{columns}, score double")
