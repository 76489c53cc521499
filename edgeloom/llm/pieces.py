"""Encode texts with a SentencePiece BPE model, keeping every piece's place in the original.

The text is first normalised: at each position the longest key of the model's
compiled character map is replaced by its value, spaces become ``\\u2581``, and for
every normalised byte the original byte it came from is kept. Byte-pair merges
then run within words, since no piece of such a model has a space after another
character (models with such pieces are merged as one stretch), and within runs of
letters or of other characters if no piece has both. The pieces'
lengths and the kept alignment give each piece's span in the original bytes.

Words repeat, so each worker remembers the ids of a bounded number of them.
"""

from __future__ import annotations

import heapq
import math
import re
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "\u2581"
LETTERS = "A-Za-z\u00c0-\u024f\u0370-\u052f"  # Latin, Greek and Cyrillic, as in a regular expression
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
REMEMBERED_WORDS = 100_000
SHORT_WORD = 48


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        size = {0: 0, 1: 8, 5: 4}.get(key & 7)
        if size == 0:
            yield key >> 3, varint()
            continue
        size = varint() if size is None else size
        yield key >> 3, data[at : at + size]
        at += size


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie over UTF-8 and its replacement strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.values = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key at ``at`` and its replacement."""
        if not self.units:
            return None
        found = None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = offset(self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[i]:
                break
            unit = self.units[node]
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.values[found[1] : self.values.index(0, found[1])]


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers, worked out when first asked for."""

    def __init__(self, encode_word):
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        ids = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return ids


class PieceModel:
    """A SentencePiece BPE model, read from the bytes of its ``.model`` file."""

    def __init__(self, model: bytes):
        self.pieces, scores, kinds = [], [], []
        prefix, trim, escape, charmap, self.unknown_text = 1, 1, 1, b"", " \u2047 "
        for field, value in _fields(model):
            if field == 1:
                own = dict(_fields(value))
                self.pieces.append(own[1].decode())
                scores.append(struct.unpack("<f", own.get(2, b"\0\0\0\0"))[0])
                kinds.append(own.get(3, NORMAL))
            elif field == 2:
                own = dict(_fields(value))
                if own.get(3, 1) != 2:
                    raise ValueError("only byte-pair models are supported")
                self.unknown_text = own.get(44, self.unknown_text.encode()).decode()
            elif field == 3:
                own = dict(_fields(value))
                charmap, prefix, trim, escape = own.get(2, b""), own.get(3, 1), own.get(4, 1), own.get(5, 1)
        if not escape or USER_DEFINED in kinds or UNUSED in kinds:
            raise ValueError("models with own symbols, unused pieces or unescaped spaces are not supported")
        self.prefix, self.trim, self.charmap = bool(prefix), bool(trim), CharacterMap(charmap)
        self.begin, self.end = self.pieces.index("<s>"), self.pieces.index("</s>")
        self.unknown = kinds.index(UNKNOWN)
        self.ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, kinds)) if k == NORMAL}
        self.cost = {p: -scores[i] for p, i in self.ids.items()}
        byte_ids = [i for i, k in enumerate(kinds) if k == BYTE]
        self.byte_ids = byte_ids if len(byte_ids) == 256 else None
        whole = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        mixes = any(map(re.compile(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]").search, self.ids))
        word = f"[^{SPACE}]+" if mixes else f"(?:[{LETTERS}]+|[^{LETTERS}{SPACE}]+)"
        self.stretch = re.compile("(?s).+" if whole else f"{SPACE}*{word}|{SPACE}+")
        self.surface = [self._surface(p, k, byte_ids, i) for i, (p, k) in enumerate(zip(self.pieces, kinds))]
        self.length = np.array(
            [1 if k == BYTE else len(p.encode()) if k == NORMAL else 0 for p, k in zip(self.pieces, kinds)]
        )
        self.words = _Words(self._encode_word)

    def _surface(self, piece: str, kind: int, byte_ids: list[int], i: int) -> bytes:
        if kind == BYTE:
            return bytes([byte_ids.index(i)])
        if kind == CONTROL:
            return b""
        return self.unknown_text.encode() if kind == UNKNOWN else piece.replace(SPACE, " ").encode()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its UTF-8 bytes (and its end) the original byte offset."""
        data = text.encode()
        if not self.charmap.units and not self.trim:
            if not text:
                return "", np.zeros(1, int)
            original = np.frombuffer(data, np.uint8)
            origin = np.repeat(np.arange(len(data)), np.where(original == 32, 3, 1))
            head = np.zeros(3 * self.prefix, int)
            return SPACE * self.prefix + text.replace(" ", SPACE), np.concatenate([head, origin, [len(data)]])
        out, origin, at = [], [], 0
        while at < len(data):
            found = self.charmap.longest(data, at)
            if found is None:
                first = data[at]
                size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = size, data[at : at + size]
            out.append(found[1])
            origin.append((at, len(found[1])))
            at += found[0]
        body = b"".join(out)
        places = np.repeat([a for a, _ in origin], [n for _, n in origin]).astype(int)
        keep = np.ones(len(body), bool)
        if self.trim:
            blank = np.frombuffer(body, np.uint8) == 32
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            last = np.flatnonzero(~blank)
            keep[last[-1] + 1 if len(last) else 0 :] = False
        body, places = np.frombuffer(body, np.uint8)[keep].tobytes(), places[keep]
        if not body:
            return "", np.array([len(data)])
        places = np.repeat(places, np.where(np.frombuffer(body, np.uint8) == 32, 3, 1))
        head = np.full(3 * self.prefix, places[0])
        return SPACE * self.prefix + body.decode().replace(" ", SPACE), np.concatenate([head, places, [len(data)]])

    def encode(self, text: str) -> tuple[bytes, np.ndarray]:
        """Ids (little-endian unsigned 32-bit) without begin and end, and the pieces' starts and end in original bytes."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        body, origin = self.normalise(text)
        ids = b"".join(map(self.words.__getitem__, self.stretch.findall(body)))
        lengths = self.length[np.frombuffer(ids, "<u4")]
        if self.byte_ids is None and not lengths.all():
            lengths = np.array([len(p.encode()) for p in self._merged(body)])
        return ids, origin[np.concatenate([[0], np.cumsum(lengths)]).astype(int)]

    def _merged(self, body: str) -> list[str]:
        return [p for word in self.stretch.findall(body) for p in self._merge(word)]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD each."""
        out = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        out = out[1:] if self.prefix and out.startswith(b" ") else out
        try:
            return out.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "\ufffd", out.decode(errors="surrogateescape"))

    def _encode_word(self, word: str) -> list[int]:
        pieces = self._merge(word)
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:  # a character outside the vocabulary
            ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in piece.encode())
            else:
                ids.append(self.unknown)
        return ids

    def _merge(self, word: str) -> list[str]:
        """Join the neighbours whose joint piece is best, leftmost first, until none is a piece."""
        parts, cost = list(word), self.cost
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        none = math.inf
        pairs = [cost.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (best := min(pairs)) != none:
            i = pairs.index(best)
            joined = parts[i] + parts[i + 1]
            parts[i : i + 2] = [joined]
            del pairs[i]
            if i:
                pairs[i - 1] = cost.get(parts[i - 1] + joined, none)
            if i < len(pairs):
                pairs[i] = cost.get(joined + parts[i + 1], none)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same with a heap, in n log n steps."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (c := self.cost.get(parts[a] + parts[b])) is not None:
                heapq.heappush(heap, (c, a, b, len(parts[a]) + len(parts[b])))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, a, b, size = heapq.heappop(heap)
            if not parts[a] or not parts[b] or len(parts[a]) + len(parts[b]) != size or after[a] != b:
                continue
            parts[a], parts[b] = parts[a] + parts[b], ""
            after[a] = after[b]
            if after[a] < len(parts):
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [p for p in parts if p]


def _loaded(model: bytes) -> PieceModel:
    """The model of this worker process, which keeps its remembered words from task to task.

    It is kept with the interpreter, because this module's own names reach a worker anew with every task.
    """
    models = vars(sys).setdefault("_piece_models", {})
    if model not in models:
        models.clear()
        models[model] = PieceModel(model)
    return models[model]


def tokenize(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again.

    Returns ``key``; ``ids`` with begin and end ids, as little-endian unsigned
    32-bit integers; ``piece_starts``, the original byte offsets of the pieces
    between them and of the text's end, in the same form; and ``decoded``. A null
    text counts as empty. Other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _loaded(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (own.begin, own.end))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, starts, decoded = [], [], []
                for body in part.column(1):
                    found, places = own.encode(body.as_py() or "")
                    ids.append(begin + found + end)
                    starts.append(places.astype("<u4").tobytes())
                    decoded.append(own.decode(ids[-1]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(starts, pa.binary()), pa.array(decoded, pa.string())],
                    ["key", "ids", "piece_starts", "decoded"],
                )

    rows = docs.select(key, text).mapInArrow(run, f"key {kind}, ids binary, piece_starts binary, decoded string")
    return rows.withColumnRenamed("key", key)
