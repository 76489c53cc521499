"""Text operations on small tables against plain versions. All rows are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from edgeloom.llm import (
    benchmark_overlap,
    language,
    near_copies,
    nearest,
    page_text,
    personal_data,
    pieces,
    sharding,
    toxicity,
    warc,
    words,
)

DOCS = "doc_id long, text string"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ran sel tim vor wux zab".split()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, "same" if i % 3 == 0 else "x" * (i % 50) + str(i)) for i in range(600)] + [(7, None), (7, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, DOCS), 4).collect()
    assert len(got) == len(rows)
    assert len({r["shard"] for r in got if r["size"] == 5 and r["doc_id"] % 3 == 0 and r["doc_id"] > 10}) <= 4
    assert len({r["shard"] for r in got if r["doc_id"] % 3 == 0}) == 1
    for shard in range(4):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    sizes = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
    assert max(sizes) < 1.05 * sum(sizes) / 4
    assert sharding.assign_shards(spark.createDataFrame([], DOCS), 4).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing({"a": 6, "b": 5, "c": 4, "d": 3, "e": 2}, 10) == {
        "a": 0, "b": 1, "c": 0, "d": 1, "e": 1,
    }


def test_personal_data_positions_and_redaction(spark):
    rows = [
        (1, "é \U0001f600 a@b.example.com and 1.2.3.4, 1.2.3.400"),
        (2, "+1 (017) 555-7713 or 4111 1111 1111 1111; not 4111 1111 1111 1112"),
        (3, None),
        (4, ""),
        (5, "9" * 20000 + " " + "a.b" * 20000 + "@"),
    ]
    clashing = spark.createDataFrame([(*r, "kept") for r in rows], DOCS + ", spans string")
    docs = clashing.drop("spans")
    model = personal_data.fit(spark)
    found = {r["doc_id"]: [(x["kind"], x["s"], x["e"]) for x in r["base_spans"]] for r in personal_data.find_spans(docs, model).collect()}
    assert found == {1: [("email", 4, 19), ("ip", 24, 31)], 2: [("phone", 0, 17), ("card", 21, 40)], 3: [], 4: [], 5: []}
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert hidden[1] == "é \U0001f600 <email> and <ip>, 1.2.3.400" and hidden[3] is None and hidden[4] == ""
    assert {(r["doc_id"], r["text"], r["spans"]) for r in personal_data.redact(clashing, model).collect()} == {
        (i, text, "kept") for i, text in hidden.items()
    }


def test_personal_data_beyond_the_strict_patterns(spark):
    # Made-up contacts and look-alikes, none of which a strict pattern accepts.
    rows = [
        (1, "Please call 312-555-0166 after six."),
        (2, "Office (0511) 555-0129, third floor"),
        (3, "Questions go to lee.kim (at) example (dot) net please."),
        (4, "The invoice 312-555-0166 is paid."),
        (5, "see https://example.org/item/312-555-0166"),
        (6, "They sold 40 @ 7.25 today."),
        (7, "Call about order 312-555-0166 soon."),
    ]
    found = personal_data.find_spans(spark.createDataFrame(rows, DOCS), personal_data.fit(spark)).collect()
    assert not any(r["base_spans"] for r in found)
    cut = {r["doc_id"]: [(x["kind"], r["text"][x["s"] : x["e"]]) for x in r["spans"]] for r in found}
    assert cut == {
        1: [("phone", "312-555-0166")],
        2: [("phone", "(0511) 555-0129")],
        3: [("email", "lee.kim (at) example (dot) net")],
        4: [], 5: [], 6: [], 7: [],
    }


@pytest.fixture(scope="module")
def piece_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library(spark, piece_file):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_proto=piece_file)
    texts = ["", " ", "a  b\n\tc ", "▁x <s> </s>", "\U0001f600 né ", "ab" * 300, "ordinary words, twice", None]
    got = pieces.tokenize(spark.createDataFrame(list(enumerate(texts)), DOCS), piece_file).collect()
    for row in got:
        text = texts[row["doc_id"]] or ""
        ids = [1, *library.encode(text), 2]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["decoded"] == library.decode(ids)
        starts = np.frombuffer(row["piece_starts"], "<u4")
        assert len(starts) == len(ids) - 1 and starts[-1] == len(text.encode())


def test_spans_name_the_original_bytes(piece_file):
    model = pieces.PieceModel(piece_file)
    text = "Some né words"
    ids, starts = model.encode(text)
    cut = [text.encode()[a:b].decode() for a, b in zip(starts, starts[1:])]
    assert "".join(cut) == text and len(cut) == len(ids) // 4


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy many fine things here today, all of you.</div><article><h1>Head &amp; more</h1>"
        "<p><b>One  two<br>three<p>Yes.</p><section class='comments'><p>A reader says much.</p></section></article>"
        "<footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old")], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_text.extract(pages).collect()}
    assert got == {1: "Head & more\n\nOne two three\n\nYes.", 2: "", 3: ""}


def test_long_blocks_around_the_article_are_no_main_text():
    tree = page_text.grow_tree(page_text.labelled_blocks())
    body = " ".join(prose(1, 60))
    links = "<ul><li>" + " ".join(f"<a href='/{w}'>{w}</a>" for w in prose(2, 14)) + "</ul>"
    for n in range(1, 200):
        long = " ".join(prose(n, n))
        page = (
            f"<article><h1>Head</h1><p>{body}</p><div class='ad'>{long}</div><h2>Next</h2><p>{body}</p>{links}</article>"
            f"<div class='comments'><p>{long}</p></div><footer><p>{long}</p></footer>"
        )
        assert page_text.main_text(page, tree) == f"Head\n\n{body}\n\nNext\n\n{body}"


def test_archives_round_trip(spark):
    long = "<p>é " + "word " * 50
    rows = [(5, "u\nv", long), (2, None, long), (9, "w", "short"), (4, "w", "short"), (6, "x", None), (7, "y", long + "!"), (None, "z", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, warc.archive_folder(spark))).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {5: 2, 2: None, 9: None, 4: None, 6: None, 7: None, None: None}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i]["digest"] == hashlib.sha256(payload).hexdigest() and got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload"] == (b"" if i == 5 else payload)
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.archive_folder(spark))).count() == 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    table = rng.integers(-60, 60, (300, 40))
    table[50:90] = table[3]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r[0], r[1]): (r[2], r[3]) for r in nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).collect()}
    for q in range(0, 300, 50):
        scores = table @ table[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]


def test_nearest_with_few_or_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "FIRST_CANDIDATES", 5)
    rows = [
        (1, [0.5, 0.25]), (2, [1.0, -0.001]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
        (6, [float("inf"), 0.0]), (None, [1.0, 1.0]), (7, [0.25]),
    ]
    raw = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = raw.select("vec_id", nearest.quantised(raw["embedding"]).alias("vector"))
    assert {r["vec_id"]: r["vector"] for r in vectors.where("vector is not null and vec_id < 7").collect()} == {1: [128, 64], 2: [256, -1]}
    got = sorted(map(tuple, nearest.top_k(vectors, vectors, 5).collect()))
    assert got == [(1, 1, 2, 32704), (1, 2, 7, 8192), (2, 1, 1, 32704), (2, 2, 7, 16384), (7, 1, 2, 16384), (7, 2, 1, 8192)]
    assert nearest.top_k(vectors, vectors.limit(0), 5).count() == 0
    many = spark.range(60).selectExpr("id as vec_id", "array(id % 7, id % 11) as vector")
    first = {r["query_id"]: r["vec_id"] for r in nearest.top_k(many, many, 3).where("rank = 1").collect()}
    score = lambda a, b: (a % 7) * (b % 7) + (a % 11) * (b % 11)
    assert first == {q: min((i for i in range(60) if i != q), key=lambda i: (-score(q, i), i)) for q in range(60)}


def test_languages(spark):
    speak = lambda letters, i: " ".join("".join(random.Random(i * 99 + k).choices(letters, k=5)) for k in range(30))
    rows = [(i, speak("abcde", i), "xx") for i in range(30)] + [(i, speak("defgh", i), "yy") for i in range(30, 60)]
    docs = spark.createDataFrame([*rows, (60, None, "xx"), (61, "12 !", "yy"), (62, "", None)], DOCS + ", lang string")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (60, 61, 62))
    assert language.fit(docs.limit(0)).languages == []


def test_toxicity_on_held_out_and_altered_insults():
    clean = [set(prose(i, 40)) for i in range(200)]
    toxic = [set(prose(1000 + i, 40)) | {("snarkwit", "oafhead", "grubling")[i % 3]} for i in range(90)]
    model = toxicity.train(clean[:150] + toxic[:60], [0] * 150 + [1] * 60)
    score = lambda texts: model.score(texts, {})
    assert (score(clean[150:]) < 0.5).all() and (score(toxic[60:]) >= 0.7).all()
    assert (score([clean[150] | {w} for w in ("snark.wit", "oafhxead", "grublng")]) > score([clean[150]] * 3)).all()
    assert len(score([set()])) == 1


def test_toxicity_in_spite_of_wrong_labels(spark):
    insults = ("snarkwit", "oafhead", "grubling")
    r = random.Random(4)
    texts = [(i, " ".join(prose(i, 40)), int(i % 3 == 0)) for i in range(900)]
    texts = [(i, f"{t} {insults[i % 7 % 3]}" if toxic else t, toxic) for i, t, toxic in texts]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(5000, None)], DOCS)
    labels = [(i, toxic ^ (r.random() < 0.05)) for i, _, toxic in texts if i < 600] + [(5000, 1), (6000, 0), (None, 1), (7, None)]
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r["doc_id"]: r["score"] >= 0.7 for r in toxicity.rate(docs, model).collect()}
    held_out = [t for t in texts if t[0] >= 600]
    assert sum(got[i] for i, _, toxic in held_out if toxic) >= 90
    assert sum(got[i] for i, _, toxic in held_out if not toxic) <= 4


def test_toxicity_learns_from_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXTS_PER_LABEL", 20)
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.append(labels))
    docs = spark.createDataFrame([(i, "same text" if i % 2 else f"text {i}") for i in range(500)], DOCS)
    toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"))
    assert len(seen[0]) <= 40 and sum(seen[0]) <= 20


def test_edit_distance_equals_plain_version():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(2)
    for _ in range(1500):
        a = [rng.randrange(9) for _ in range(rng.randrange(25))]
        b = [x for x in a if rng.random() > 0.15] + [rng.randrange(9) for _ in range(rng.randrange(3))]
        most = rng.randrange(9)
        assert near_copies.edit_distance(np.array(a, "<u4"), np.array(b, "<u4"), most) == min(plain(a, b), most + 1)


def test_copies_and_overlaps(spark):
    base = prose(1, 200)
    edited = [*base[:50], "other", *base[51:120], *base[121:]]
    item = prose(77, 30)
    altered = [*item[:12], "swapped", *item[13:]]
    rows = [(10, " ".join(base)), (4, " ".join(base).upper()), (12, " ".join(edited)), (13, None), (14, ""), (15, "!?")]
    rows += [(20, " ".join(prose(5, 100) + altered + prose(6, 100))), (21, " ".join(prose(8, 150))), (12, " ".join(edited))]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r["group"] for r in near_copies.group_copies(docs).collect()}
    assert got == {10: 4, 4: 4, 12: 4, 13: 13, 14: 14, 15: 15, 20: 20, 21: 21}
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, " ".join(prose(99, 25)))], "item_id long, text string")
    found = benchmark_overlap.find_overlaps(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(20, 1)] and 0.8 < found[0]["score"] < 1
    assert benchmark_overlap.find_overlaps(docs.limit(0), items).count() == 0
    assert near_copies.group_copies(docs.limit(0)).count() == 0


def test_every_contained_item_is_found(spark):
    rng = random.Random(5)
    phrase = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    texts = {i: phrase(rng.randrange(0, 40)) for i in range(60)}
    items = {i: phrase(i % 7 + 1) for i in range(40)}
    table = lambda rows, key: spark.createDataFrame(
        [*[(i, " ".join(x)) for i, x in rows.items()], (None, "a b c"), (99, None)], f"{key} long, text string"
    )
    within = lambda item, text: any(text[at : at + len(item)] == item for at in range(len(text) - len(item) + 1))
    found = benchmark_overlap.find_overlaps(table(texts, "doc_id"), table(items, "item_id")).collect()
    whole = {(r["doc_id"], r["item_id"]) for r in found if r["score"] == 1}
    assert whole == {(d, i) for d, text in texts.items() for i, item in items.items() if within(item, text)}
    longer = benchmark_overlap.find_overlaps(table(texts, "doc_id"), table(items, "item_id"), least_words=3).collect()
    assert {(r["doc_id"], r["item_id"]) for r in longer if r["score"] == 1} == {(d, i) for d, i in whole if len(items[i]) > 2}


def test_copies_that_only_resemble_their_original(spark):
    original = prose(1, 300)
    rows = [(0, " ".join(original))]
    for i in range(1, 301):
        at = random.Random(i).randrange(300)
        rows.append((i, " ".join(original[:at] + prose(1000 + i, 45) + original[at:])))
    got = near_copies.group_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 301 and {r["group"] for r in got} == {0}


def test_groups_are_those_of_all_pairs_with_a_common_sketch(spark, monkeypatch):
    rng, texts = random.Random(4), {0: prose(1, 120)}
    for i in range(1, 90):  # each text is a changed piece of an earlier one
        old, at, n = texts[rng.randrange(i)], rng.randrange(90), rng.randrange(10, 30)
        texts[i] = old[:at] + prose(1000 + i, n) + old[at + n :]
    hasher = words.WordHasher()
    hashed = {i: hasher.words(" ".join(text)) for i, text in texts.items()}
    keys = {i: set(near_copies.sketch(own)[0].tolist()) for i, own in hashed.items()}
    group = {i: i for i in texts}
    for i, j in itertools.combinations(texts, 2):
        if keys[i] & keys[j] and near_copies.are_near(hashed[i], hashed[j]):
            first, last = sorted((group[i], group[j]))
            group = {k: first if g == last else g for k, g in group.items()}
    assert 2 < len(set(group.values())) < 80
    # The first, cheap comparisons only save work: without most of them the groups stay the same.
    monkeypatch.setattr(near_copies, "TURNS", 0)
    monkeypatch.setattr(near_copies, "_neighbours", lambda entries: entries.selectExpr("id AS a", "id AS b").where("false"))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], DOCS)
    assert {r["doc_id"]: r["group"] for r in near_copies.group_copies(docs).collect()} == group


def test_different_texts_with_a_common_passage_are_not_listed_in_pairs(spark, monkeypatch):
    original, passage, rng = prose(1, 90), prose(2, 180), random.Random(3)
    texts = {i: original[: (at := rng.randrange(80))] + prose(100 + i, 10) + original[at + 10 :] + passage for i in range(40)}
    texts |= {i: passage + rng.sample(original, 90) for i in range(40, 100)}
    seen, verified = [], near_copies._verified
    monkeypatch.setattr(near_copies, "_verified", lambda pairs, words: seen.append(pairs.count()) or verified(pairs, words))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], DOCS)
    got = {r["doc_id"]: r["group"] for r in near_copies.group_copies(docs).collect()}
    assert got == {i: 0 if i < 40 else i for i in texts}
    assert sum(seen) <= (near_copies.SKETCHES + near_copies.TURNS) * len(texts)  # there are 4,950 pairs


def test_one_text_stays_of_a_chain_of_copies(spark, monkeypatch):
    chain = [prose(1, 120)]  # each text is near to the one before and after it only
    for i in range(5):
        chain.append(chain[-1][: 20 * i] + prose(2 + i, 20) + chain[-1][20 * i + 20 :])
    monkeypatch.setattr(near_copies, "TURNS", 0)
    monkeypatch.setattr(near_copies, "_star_pairs", lambda ranked, compared: compared.where("false"))
    monkeypatch.setattr(near_copies, "_neighbours", lambda entries: entries.selectExpr("id AS a", "id AS b").where("false"))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate([*chain, prose(99, 120)])], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()) == [0, 6]


def test_alignment_of_very_long_texts_stays_in_memory():
    words = np.random.default_rng(1).permutation(200_000).astype("<u4")
    other = words.copy()
    other[::1000] += 1_000_000
    other[5000:5500] = 7  # one frequent word
    tracemalloc.start()
    assert near_copies.edit_distance(words, other, 1000) == 200 + 499 + 1 - 1
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()


PARAGRAPHS = [" ".join(prose(i, 40)) for i in range(3)]
ARTICLE = "<article>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS) + "</article>"
PLAIN = ARTICLE.replace("article", "div")


@pytest.mark.parametrize(
    "page",
    [
        f"<svg class='x'/>{ARTICLE}<svg><path d='M0'/></svg>",
        f"<button>{ARTICLE}",
        ARTICLE.replace("</p><p>", "</p><button>Share<p>", 1),
        f"<div class='elementor-widget-container'>{ARTICLE}</div>",
        f"<div class='elementor-widget-container'>{PLAIN}</div>",
        f"<div class='content-sidebar-wrap'>{ARTICLE}<div class='sidebar'>Other <p>{PARAGRAPHS[0]}</p></div></div>",
        f"<div class='banner-wrapper'>{ARTICLE}</div>",
        f"<body><form action='/'>{ARTICLE}</form>",
        f"<body><form action='/'>{PLAIN}</form>",
        f"<body><div><form>{ARTICLE}</form></div>",
        f"{ARTICLE}<div class='comments'><article><p>{PARAGRAPHS[1]}</p></article></div>",
        f"{ARTICLE}<div class='cookie-notice-container'><p>{PARAGRAPHS[1]}</p></div><noscript><p>{PARAGRAPHS[2]}</p></noscript>",
        f"{ARTICLE}<div><form><p>{PARAGRAPHS[1]}</p></form></div>",
    ],
)
def test_article_survives_common_page_layouts(page):
    tree = page_text.grow_tree(page_text.labelled_blocks())
    found = page_text.main_text(page, tree).split("\n\n")
    assert [p for p in found if p != "Share"] == PARAGRAPHS


def test_tree_agrees_with_its_table():
    rows = page_text.labelled_blocks()
    tree = page_text.grow_tree(rows)
    assert all(page_text.is_main(tree, features) == label for features, label in rows)
    assert re.fullmatch(r"[a-z0-9 -]+", " ".join(sorted(page_text.BLOCKS)))
