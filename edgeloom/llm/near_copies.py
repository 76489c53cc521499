"""Group near copies among texts.

A text is described by Order MinHash: its five-word shingles, numbered when they
repeat, are hashed; a sketch takes the three smallest hashes and keeps them in text
order. Texts that share most of their words in the same order agree in most
sketches. ``SKETCHES`` sketches make it all but certain that two texts with a
shingle similarity of 0.8 agree in one.

Texts with a common sketch are not compared all with all. They are sorted by
two further hashes that near copies tend to share, and each is compared with the
next. The sorting spreads a sketch that very many texts have over many tasks. An
original whose many copies resemble it, but not each other, gets a link to every
neighbour, and shares sketches with more texts than any copy. So each text is then compared with the
best linked, most widely shared texts of its ``TURNS`` most frequent sketches. The compared pairs are verified by
a banded alignment of their words, and the verified links are joined to groups.

These steps join nearly all copies at little cost, but may miss some links. So at last every two texts that share a
sketch and are still in different groups are compared, in blocks of bounded size. A block never lists its pairs: it skips
texts that have come into one group, and aligns only texts whose words, order aside, differ little enough. The groups
are therefore the same as if all texts with a common sketch had been compared.
Equal texts are one text here, and get their group back at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.words import WordHasher, hash_filter, mixed, passes, shingles
from edgeloom.operators.components import connected_components
from edgeloom.session import materialize, release

SHINGLE_WORDS = 5
SKETCHES = 16
MINIMA = 3
SIMILARITY = 0.8
TURNS = 4  # frequent sketches through which each text meets a widely shared one
FREQUENT_WORD = 32
COUNTERS = 4096  # of a text's words, by their hash
SIDE_ROWS = 512  # texts on each side of a block, about
SIDE_WORDS = 1 << 22


def sketch(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Order MinHash sketches of a text's words, and the two hashes to sort by."""
    grams = shingles(words, SHINGLE_WORDS)
    order = np.argsort(grams, kind="stable")
    first = np.concatenate([[True], grams[order][1:] != grams[order][:-1]])
    repeat = np.arange(len(grams)) - np.maximum.accumulate(np.where(first, np.arange(len(grams)), 0))
    numbered = grams.copy()
    numbered[order] = mixed(grams[order] + repeat.astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    seeds = mixed(np.arange(1, SKETCHES + 3, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    hashed = numbered[None, :] * seeds[:, None]
    count = min(MINIMA, len(grams))
    places = np.sort(np.argpartition(hashed[:SKETCHES], count - 1, axis=1)[:, :count], axis=1)
    keys = seeds[:SKETCHES].copy()
    for column in places.T:
        keys = mixed(keys + numbered[column])
    return keys, hashed[SKETCHES:].min(axis=1)


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``, or ``most`` + 1 if more.

    Bit-parallel over the diagonal band of width 2 * ``most`` + 1 (Hyyro 2003).
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most or not len(b):
        return min(len(a), most + 1)
    most = min(most, max(0, len(a) - 1))  # the distance is the longer length at most
    if not most:
        return int(not np.array_equal(a, b))
    width = 2 * most + 2
    every = (1 << width) - 1
    found: dict[int, list[int]] = {}
    for i, word in enumerate(a.tolist()):
        found.setdefault(word, []).append(i)
    # Only frequent words get a bit mask over the whole text, so memory stays in proportion to its length.
    masks = {w: sum(1 << i for i in own) for w, own in found.items() if len(own) > FREQUENT_WORD}
    plus, minus = every & ~((1 << (width - most - 1)) - 1), 0
    top, side = 1 << (width - 1), 1 << (width - 2)
    distance, start = most, most + 1 - width
    for i, word in enumerate(b.tolist()):
        same = masks.get(word)
        if same is None:
            same = 0
            for place in found.get(word, ()):
                if 0 <= place - start < width:
                    same |= 1 << (place - start)
        else:
            same = (same >> start if start >= 0 else same << -start) & every
        level = ((((same & plus) + plus) ^ plus) | same | minus) & every
        up = minus | (every & ~(level | plus))
        down = level & plus
        if i < len(a) - most:
            distance += not level & top
            if distance > 2 * most:
                return most + 1
        else:
            distance += bool(up & side) - bool(down & side)
            side >>= 1
        shifted = level >> 1
        plus = down | (every & ~(shifted | up))
        minus = shifted & up
        start += 1
    return min(distance, most + 1)


def _most_changes(size: int | np.ndarray) -> int | np.ndarray:
    """How many words two near copies may differ in, if the longer one has ``size``."""
    return np.floor((1 - SIMILARITY) * size + 1e-9).astype(int)


def are_near(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether at most a fifth of the longer text's words has to change."""
    most = int(_most_changes(np.int64(max(len(a), len(b)))))
    return edit_distance(a, b, most) <= most


def _sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, digest of the words, sketches and sorting hashes of every text that has words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, digests, keys, sorts = [], [], [], []
            for i, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = hasher.words(body.as_py())
                if len(words):
                    own, sort = sketch(words)
                    ids.append(i)
                    digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                    keys.append(own.view(np.int64))
                    sorts.append(sort.view(np.int64))
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * SKETCHES, pa.int32()), flat)
            one, two = np.array(sorts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(one), pa.array(two)],
                ["id", "digest", "keys", "s1", "s2"],
            )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        run, "id long, digest binary, keys array<long>, s1 long, s2 long"
    )


def _neighbours(entries: DataFrame) -> DataFrame:
    """Pairs of ids next to each other under the same sketch, in the order of the sorting hashes."""
    order = ["key", "s1", "s2", "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            keys, ids = np.asarray(batch.column(0)), np.asarray(batch.column(3))
            if not len(keys):
                continue
            ends = lambda i: [int(np.asarray(batch.column(c))[i]) for c in range(4)]
            first = first or ends(0)
            if last:
                keys, ids = np.concatenate([[last[0]], keys]), np.concatenate([[last[3]], ids])
            same = (keys[1:] == keys[:-1]) & (ids[1:] != ids[:-1])
            last = ends(-1)
            yield pack(ids[:-1][same], ids[1:][same], None)
        if last:  # the next partition may go on with the same sketch
            yield pack(np.array([first[3]]), np.array([last[3]]), [first, last])

    def pack(a: np.ndarray, b: np.ndarray, ends: list | None) -> pa.RecordBatch:
        kind = pa.list_(pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([ends] * len(a), kind)], ["a", "b", "ends"]
        )

    spread = entries.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(spread.select(*order).mapInArrow(run, "a long, b long, ends array<array<long>>"), "neighbours")
    edges = sorted(tuple(r["ends"]) for r in found.where("ends is not null").select("ends").collect())  # one a partition
    across = [(x[1][3], y[0][3]) for x, y in zip(edges, edges[1:]) if x[1][0] == y[0][0] and x[1][3] != y[0][3]]
    pairs = found.where("ends is null").select("a", "b")
    if across:
        pairs = pairs.unionByName(entries.sparkSession.createDataFrame(across, "a long, b long"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _candidate_words(shared: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, words and their number of the texts that share a sketch with another."""
    wanted = hash_filter(shared.select("id"), "id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids = np.asarray(batch.column(0))
            part = batch.filter(pa.array(passes(ids.view(np.uint64), wanted)))
            found = [hasher.words(t.as_py()).astype("<u4") for t in part.column(1)]
            sizes = pa.array([len(words) for words in found], pa.int32())
            words = pa.array([words.tobytes() for words in found], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), words, sizes], ["id", "words", "size"])

    rows = docs.select(F.col(key).cast("long").alias("id"), text).where("id is not null")
    return materialize(rows.mapInArrow(read, "id long, words binary, size int"), "candidate-words")


def _verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs whose texts are near copies."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = lambda x: np.frombuffer(x.as_py(), "<u4")
            near = [are_near(words(x), words(y)) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    side = lambda name: words.select(F.col("id").alias(name), F.col("words").alias(f"w{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "wa", "wb")
    return materialize(joined.mapInArrow(compare, "a long, b long"), "near-pairs")


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _shared_sketches(texts: DataFrame) -> DataFrame:
    """``key, id, n, wide`` for the sketches of several texts: how many have this one, and how many share any with the text."""
    entries = texts.select(F.explode("keys").alias("key"), "id")
    common = materialize(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "common-sketches")
    shared = entries.join(common, "key").groupBy("id").agg(F.collect_list(F.struct("key", "n")).alias("own"))  # 16 at most
    wide = F.aggregate("own", F.lit(0).cast("long"), lambda total, x: total + x["n"])
    out = materialize(shared.select("id", wide.alias("wide"), F.inline("own")), "shared-sketches")
    release(common)
    return out


def _with_links(shared: DataFrame, links: DataFrame) -> DataFrame:
    """``shared`` with the number of ``links`` of each text."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    return materialize(shared.join(degrees, "id", "left").fillna(0, "links"), "linked-sketches")


def _best(*columns: str) -> Column:
    """``columns`` of a group's best linked, then most widely shared text."""
    return F.max_by(F.struct(*columns), F.struct("links", "wide", F.xxhash64("id"), "id"))


def _new_pairs(rows: DataFrame, compared: DataFrame) -> DataFrame:
    """Distinct pairs of ``id`` and ``first.id`` that have not been ``compared``."""
    pairs = rows.select(F.least("id", "first.id").alias("a"), F.greatest("id", "first.id").alias("b")).where("a < b").distinct()
    return materialize(pairs.join(compared, ["a", "b"], "left_anti"), "new-pairs")


def _star_pairs(ranked: DataFrame, compared: DataFrame) -> DataFrame:
    """New pairs of each text and the best texts of its ``TURNS`` most frequent sketches. ``_divided_links`` compares the rest."""
    firsts = materialize(ranked.groupBy("key").agg(_best("id").alias("first")), "best-texts")
    frequent = F.slice(F.sort_array(F.collect_list(F.struct("n", "key")), asc=False), 1, TURNS)
    own = ranked.groupBy("id").agg(frequent.alias("own")).select("id", F.inline("own")).select("id", "key")
    return _new_pairs(own.join(firsts, "key"), compared)


def _word_counts(texts: list[np.ndarray]) -> np.ndarray:
    """A column for each text: how many of its words fall on each of ``COUNTERS`` hashes, 255 at most."""
    counts = np.zeros((COUNTERS, len(texts)), np.uint8)
    for i, words in enumerate(texts):
        counts[:, i] = np.minimum(np.bincount(words % COUNTERS, minlength=COUNTERS), 255)
    return counts


@dataclass
class Side:
    """One side of a block of texts with a common sketch. ``lower`` holds the smaller ones of each text's other sketches.

    ``outside`` tells which texts are not in the sketch's largest group. All rows of a block are outside it.
    """

    ids: np.ndarray
    groups: np.ndarray
    outside: np.ndarray
    lower: list[list[int]]
    texts: list[np.ndarray]


def links_between(rows: Side, columns: Side) -> list[tuple[int, int]]:
    """Links that join all groups with near copies between ``rows`` and ``columns``, but for pairs that share a smaller sketch.

    Changing a word lowers one counter by one at most, and raises one at most. Texts whose counters
    differ by more are no near copies. The likeliest partners come first, and a text that has joined a group meets no more of it.
    """
    names, places = np.unique(np.concatenate([rows.groups, columns.groups]), return_inverse=True)
    own, theirs = places[: len(rows.ids)], places[len(rows.ids) :]
    now = np.arange(len(names))  # the group that each has become part of
    sizes = np.array([len(words) for words in columns.texts])
    counts = _word_counts(columns.texts)
    totals = counts.sum(axis=0, dtype=np.int64)
    having: dict[int, list[int]] = {}
    for j, lower in enumerate(columns.lower):
        for key in lower:
            having.setdefault(key, []).append(j)
    links = []
    for i, words in enumerate(rows.texts):
        most = _most_changes(np.maximum(sizes, len(words)))
        once = ~columns.outside | (columns.ids > rows.ids[i])  # two texts outside meet in both orders
        open_ = (now[theirs] != now[own[i]]) & (np.abs(sizes - len(words)) <= most) & once
        for key in rows.lower[i]:
            open_[having.get(key, [])] = False
        left = np.flatnonzero(open_)
        mine = _word_counts([words])
        used = np.flatnonzero(mine)
        lost = (mine[used] - np.minimum(mine[used], counts[np.ix_(used, left)])).sum(axis=0, dtype=np.int64)
        changes = np.maximum(lost, lost + totals[left] - mine.sum(dtype=np.int64))
        order = np.argsort(changes, kind="stable")
        for j in left[order[(changes <= most[left])[order]]]:
            if now[theirs[j]] != now[own[i]] and are_near(words, columns.texts[j]):
                links.append((int(rows.ids[i]), int(columns.ids[j])))
                now[now == now[theirs[j]]] = now[own[i]]
    return links


def _divided_links(shared: DataFrame, groups: DataFrame, words: DataFrame) -> DataFrame:
    """Links between groups: near copies under the same sketch that are not in one group yet.

    The texts outside a sketch's largest group meet all of its texts. Both sides are dealt to parts, and each two parts make a
    block. So a sketch with one group of many copies costs no more than its rows.
    """
    placed = shared.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("g"))
    placed = materialize(placed.join(words.select("id", "size"), "id"), "placed")
    own = placed.groupBy("key", "g").agg(F.count("*").alias("own"), F.sum("size").alias("words"))
    largest = F.max(F.struct("own", "g", "words"))
    parts = lambda texts, size: F.ceil(F.greatest(texts / SIDE_ROWS, size / SIDE_WORDS)).cast("int")
    sizes = own.groupBy("key").agg(
        largest["g"].alias("main"),
        parts(F.sum("own") - largest["own"], F.sum("words") - largest["words"]).alias("rows"),
        parts(F.sum("own"), F.sum("words")).alias("columns"),
    )
    divided = placed.drop("size").join(sizes.where("rows > 0"), "key")
    divided = materialize(divided.withColumn("outside", F.col("g") != F.col("main")).distinct(), "divided-sketches")
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    sketches = shared.groupBy("id").agg(F.collect_set("key").alias("keys"))
    contents = materialize(words.select("id", "words").join(sketches, "id"), "contents")
    rows = divided.where("outside").select("key", dealt("rows").alias("r"), every("columns").alias("c"), "id", "g", "outside", F.lit(True).alias("row"))
    columns = divided.select("key", every("rows").alias("r"), dealt("columns").alias("c"), "id", "g", "outside", F.lit(False).alias("row"))

    def compare(block: pa.Table) -> pa.Table:
        def side(part: pa.Table) -> Side:
            texts = [np.frombuffer(x.as_py(), "<u4") for x in part["words"]]
            flat = [np.asarray(part[name]) for name in ("id", "g", "outside")]
            return Side(*flat, part["lower"].to_pylist(), texts)

        links = links_between(side(block.filter(block["row"])), side(block.filter(pc.invert(block["row"]))))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    tasks = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work
    lower = F.filter("keys", lambda x: x < F.col("key")).alias("lower")
    blocks = rows.unionByName(columns).join(contents, "id").select("key", "r", "c", "row", "id", "g", "outside", lower, "words")
    blocks = blocks.repartition(tasks, "key", "r", "c").groupBy("key", "r", "c")
    links = materialize(blocks.applyInArrow(compare, "a long, b long"), "links-between-groups")
    release(contents)
    release(placed)
    release(divided)
    return links


def _linked(texts: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The groups (id, component) of the texts that have near copies."""
    shared = _shared_sketches(texts)
    compared = materialize(_neighbours(shared.join(texts.select("id", "s1", "s2"), "id")), "pairs")
    words = _candidate_words(shared, docs, key, text)
    near = _verified(compared, words)
    ranked = _with_links(shared, near)
    more = _star_pairs(ranked, compared)
    starred = _verified(more, words)
    links = near.unionByName(starred)
    groups = _components(links)
    found = _divided_links(shared, groups, words)
    if not found.isEmpty():
        release(groups)
        groups = _components(links.unionByName(found))
    for old in (shared, compared, words, near, ranked, more, starred, found):
        release(old)
    return groups


def group_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``group`` for every row: the smallest id among the text's near copies, itself if it has none.

    Texts whose words are equal are copies. A text that is null or has no words is
    alone. ``key`` is a whole number; rows with the same one count as one document.
    """
    sketched = materialize(_sketched(docs.where(F.col(key).isNotNull()), key, text), "sketches")
    texts = materialize(
        sketched.groupBy("digest").agg(
            F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("s1").alias("s1"), F.first("s2").alias("s2")
        ),
        "distinct-texts",
    )
    groups = _linked(texts, docs, key, text)
    leaders = materialize(
        texts.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("g")),
        "leaders",
    )
    members = sketched.select("id", "digest").join(leaders, "digest").select("id", "g")
    members = materialize(members.groupBy("id").agg(F.min("g").alias("g")), "members")
    own = docs.select(F.col(key).alias("_key"), F.col(key).cast("long").alias("id"))
    out = own.join(members, "id", "left").select(F.col("_key").alias(key), F.coalesce("g", "id").alias("group"))
    for old in (sketched, texts, groups, leaders):
        release(old)
    return out
