"""Whitening, hard negatives and chat examples against plain versions. All rows are made up for the tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeloom.llm import chat_format, hard_negatives, reports, whitening

VECTORS = "vec_id long, label int, vector array<long>"
CHATS = "conv_id long, turn long, role string, text string"


def matrix_with(values: list[float], seed: int = 1) -> np.ndarray:
    """A symmetric matrix with the given eigenvalues."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [[9, 7, 5, 3, 1], [5, 5, 5, 2, 1, 0], [1e6, 1 + 1e-9, 1, 1e-3, 0, 0], [2.0], [3, 3], [4, 4 - 1e-13, 1], [1e-7, 9e-8, 0]],
)
def test_leading_eigenpairs(values):
    matrix = matrix_with(values)
    got, vectors = whitening.leading_eigenpairs(matrix, 4)
    expected = [v for v in values if v > 1e-12 * max(values)][:4]
    assert len(got) == len(expected) and np.allclose(got, expected, atol=1e-12 * max(values), rtol=1e-9)
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * got, atol=1e-9 * max(values))


def test_eigenvalue_counts():
    diagonal, beside = whitening.tridiagonal(matrix_with([4, 3, 2, -1]))
    assert whitening.count_above(diagonal, beside, np.array([-2, 0, 2.5, 3.5, 5])).tolist() == [4, 3, 2, 1, 0]


def test_whitening_equals_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    x = np.floor(64 * rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0]).astype(int) + 1_000_000
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000 + i, 0, x[0].tolist()) for i in range(300)]  # copies of one vector count once
    rows += [(2000, 0, None), (2001, 0, []), (2002, 0, [1, 2])]
    df = spark.createDataFrame(rows, VECTORS)
    model = whitening.fit(df, 4)
    distinct = np.unique(x, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert model.n == len(distinct) and model.sums == distinct.sum(0).tolist()
    assert np.allclose(model.explained, values[::-1][:4] / np.trace(covariance))
    assert model.identity_error < 1e-9
    got = {r["vec_id"]: r for r in whitening.whiten(df, model).withColumn("d", model.deviation(F.col("vector"))).collect()}
    assert set(got) == set(range(400)) | set(range(1000, 1300))
    expected = (x - distinct.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i]["whitened"] for i in range(400)]), np.abs(expected), atol=1e-8)
    assert got[5]["d"] == sum((model.n * int(a) - s) ** 2 for a, s in zip(x[5], model.sums))


def test_whitening_without_variance(spark):
    for rows in ([], [(1, 0, [5, 6]), (2, 0, [5, 6])]):
        df = spark.createDataFrame(rows, VECTORS)
        model = whitening.fit(df)
        assert model.explained == []
        assert [r["whitened"] for r in whitening.whiten(df, model).collect()] == [[]] * len(rows)


@pytest.mark.parametrize("size", [3, 300, 1 << 22, 1 << 31])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, (7, 9)), rng.integers(-size, size, (50, 9))
    b[3] = 0
    assert (hard_negatives.packed_products(a, b) == a.astype(object) @ b.astype(object).T).all()


def plain_negatives(rows, anchors, k, percent):
    out = []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for a, label, v in rows:
        if a not in anchors:
            continue
        ranked = sorted((-dot(v, w), i, other) for i, other, w in rows if i != a)
        for s, positive, _ in [x for x in ranked if x[2] == label][:k]:
            hard = [(n, i) for n, i, other in ranked if other != label and percent * -s <= 100 * -n <= 100 * -s]
            out += [(a, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(hard[:k], 1)]
    return sorted(out)


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    rows = [(i, i % 3, np.floor(40 * (centres[i % 4] + 0.4 * rng.normal(size=8))).astype(int).tolist()) for i in range(260)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(120)]  # a vector that a third of the rows share
    odd = [(5000, None, rows[1][2]), (5001, 1, None), (5002, 1, []), (5003, 1, [1, 2]), (None, 1, rows[1][2])]
    df = spark.createDataFrame(rows + odd, VECTORS)
    got = hard_negatives.mine(df, F.col("vec_id") % 20 == 0, 3, 4, 70)
    expected = plain_negatives(rows, {r[0] for r in rows if r[0] % 20 == 0}, 3, 70)
    full = [tuple(r) for r in got.collect()]
    assert sorted(r for r in full if r[2] <= 3) == expected
    assert {r[2] for r in full} == {1, 2, 3, 4}
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


TALK = [
    (1, 0, "system", "be\nkind"), (1, 1, "user", "a </s> <s> [INST] b"), (1, 2, "assistant", "<\\s>[/INST] \\"),
    (1, 3, "user", ""), (1, 4, "assistant", ""), (1, 5, "tool ] \n x", "é\U0001f600"),
    (2, 0, "user", "no reply"), (3, 1, "assistant", " spaced "), (3, 0, None, None), (4, None, "assistant", "x" * 50000 + "<"),
]


def test_chat_examples_hold_all_turns_up_to_the_reply(spark):
    examples = chat_format.reply_examples(spark.createDataFrame(TALK, CHATS))
    masked = chat_format.trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    got = examples.select("conv_id", "example", "text", masked.alias("said"), chat_format.read_turns(F.col("text")).alias("turns"))
    rows = {(r["conv_id"], r["example"]): r for r in got.collect()}
    assert set(rows) == {(1, 3), (1, 5), (1, 6), (2, 1), (3, 2), (4, 1)}
    for (conv, n), r in rows.items():
        turns = sorted(((t, role or "", text or "") for c, t, role, text in TALK if c == conv), key=lambda x: x[0] or 0)[:n]
        assert [tuple(t) for t in r["turns"]] == [t[1:] for t in turns]
        assert r["said"] == (turns[-1][2] if turns[-1][1] == "assistant" else "")
    assert rows[3, 2]["text"] == "<s>[INST ]  [/INST]  spaced </s>"


def test_chat_digests(spark):
    rows = {r["conv_id"]: r for r in reports.formatted_chats(spark.createDataFrame(TALK, CHATS)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    own = [r for r in TALK if r[0] == 1]
    assert rows[1]["n_turns"] == 6 and rows[1]["turns_sha256"] == digest("".join(f"{r[2]}\n{r[3]}\n" for r in own))
    said = "".join(r[3] for r in own if r[2] == "assistant")
    assert (rows[1]["loss_chars"], rows[1]["loss_sha256"]) == (len(said), digest(said))
    assert rows[2]["loss_chars"] == 0
    assert reports.formatted_chats(spark.createDataFrame([], CHATS)).count() == 0
