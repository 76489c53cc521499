"""Extract the main text of web pages.

A page becomes a flat list of text blocks. A decision tree decides for each
block from its own and its neighbours' word counts and link densities, and from
its place: inside the part that the page marks as its article, outside it, or on a
page that marks none. The tree is grown from the small table of labelled blocks
below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FEATURES = ("place", "words", "links", "words_before", "links_before", "words_after", "links_after")

# Labelled blocks: place (1 in the article, -1 outside it, 0 on a page that marks
# none), words and link density of the block, of the one before and of the one
# after, and whether it is main text.
LABELLED = """
 1  60 0.00  12 0.00  45 0.00  yes
 1   1 0.00  60 0.00  30 0.00  yes
 1   2 1.00  40 0.00  40 0.00  yes
 1   9 0.00  20 1.00  70 0.00  yes
 1  25 0.40  30 0.10   3 0.00  yes
 1   4 0.00   0 0.00   0 0.00  yes
 1 150 0.05   1 0.00   8 0.00  yes
 1  30 0.60  40 0.00  40 0.00  yes
 1  10 0.65  25 0.00   6 0.00  yes
 1  20 0.20   3 1.00  40 0.00  yes
 1   9 0.30   3 1.00   8 0.00  yes
 1   8 0.00  40 0.00   0 0.00  yes
 1  16 0.10  12 0.00   1 0.00  yes
 1  12 1.00  60 0.00  14 1.00  no
 1  14 1.00  12 1.00  50 0.00  no
 1  30 0.95  80 0.00   0 0.00  no
 1   8 1.00   9 1.00   7 1.00  no
 1  12 1.00  40 0.00  40 0.00  no
-1   1 1.00   1 1.00   1 1.00  no
-1  12 0.00   1 1.00  15 0.00  no
-1  80 0.00  10 0.00  12 0.00  no
-1  20 0.10  60 0.00   0 0.00  no
-1   6 0.00  90 0.00   0 0.00  no
-1 200 0.00   3 0.00  40 0.00  no
-1  35 0.00   2 1.00  50 0.00  no
-1  24 0.00   3 0.00   0 0.00  no
-1  26 0.00  50 0.00   3 1.00  no
-1  26 0.00   4 0.00   0 0.00  no
-1  60 0.00  12 0.00   0 0.00  no
-1 150 0.00  70 0.00   2 0.00  no
-1  45 0.00   1 1.00   4 0.00  no
-1  30 0.30  20 0.00   3 1.00  no
-1  90 0.05  40 0.00   5 0.00  no
 0  70 0.00  10 0.00  55 0.00  yes
 0  40 0.10  60 0.00  35 0.05  yes
 0  90 0.05   2 1.00  40 0.00  yes
 0  25 0.00  50 0.00   3 1.00  yes
 0  18 0.00  30 0.00  45 0.00  yes
 0   8 0.00  45 0.00  60 0.00  yes
 0  10 0.00   1 1.00  70 0.00  yes
 0  30 0.20  20 0.00  28 0.00  yes
 0  65 0.25   3 0.50   4 0.50  yes
 0  23 0.00  40 0.00   4 1.00  yes
 0  24 0.05   4 0.00   0 0.00  yes
 0  28 0.00  12 0.00  14 0.00  yes
 0  50 0.00  20 0.00   5 0.00  yes
 0  20 0.20   3 1.00  20 0.00  yes
 0  60 0.00  12 1.00  40 0.00  yes
 0  24 0.00   8 1.00   3 0.00  yes
 0  25 0.20  12 1.00   0 0.00  yes
 0   1 1.00   1 1.00   1 1.00  no
 0   2 1.00   1 1.00  70 0.00  no
 0   3 0.00   2 1.00   2 1.00  no
 0   5 0.80  40 0.00   4 1.00  no
 0  12 0.90  10 0.90  15 0.80  no
 0  30 0.70   8 1.00   9 1.00  no
 0  45 0.60   5 0.50   6 1.00  no
 0   7 0.00   6 0.00   3 1.00  no
 0   9 0.10  12 0.90   0 0.00  no
 0   4 0.00   3 0.00   5 0.00  no
 0   6 0.50  55 0.00   0 0.00  no
"""

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title "
    "tr ul".split()
)
CONTAINERS = frozenset("article aside details dialog div footer form header main menu nav section ul ol table".split())
OUTSIDE = frozenset("aside dialog footer menu nav".split())
OUTSIDE_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share "
    "sharing sidebar social sponsor sponsored subscribe teaser toolbar widget".split()
)

WHOLE_PAGE = -2  # a place outside the article, unless an article or main element lies inside
LAYOUT_WORDS = frozenset("content elementor has no with".split())
WRAPPERS = frozenset("container inner wrap wrapper".split())

ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(noscript|template|iframe|object)\b{ATTRIBUTES}(?<!/)>.*?</\2\s*>"
    # An element that was never closed ends at the latest where the next paragraph or part begins.
    rf"|<(svg|math|select|button)\b{ATTRIBUTES}(?<!/)>(?:(?!<(?:p|div|h[1-6]|article|main|section)\b).)*?</\3\s*>"
    rf"|<(?P<closes>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>{ATTRIBUTES})>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _split_point(rows: list[tuple], feature: int) -> Iterator[tuple[float, float]]:
    """Weighted impurity of every split of ``rows`` by a feature, with its threshold."""
    values = sorted({r[0][feature] for r in rows})
    for low, high in zip(values, values[1:]):
        middle = (low + high) / 2
        impurity = 0.0
        for side in ([r[1] for r in rows if r[0][feature] <= middle], [r[1] for r in rows if r[0][feature] > middle]):
            share = sum(side) / len(side)
            impurity += 2 * share * (1 - share) * len(side)
        yield impurity, middle


def grow_tree(rows: list[tuple[tuple[float, ...], bool]]):
    """A decision tree over (features, label) rows: a label, or (feature, threshold, low side, high side)."""
    labels = [label for _, label in rows]
    splits = [(i, f, t) for f in range(len(rows[0][0])) for i, t in _split_point(rows, f)]
    if len(set(labels)) == 1 or not splits:
        return sum(labels) * 2 >= len(labels)
    _, feature, at = min(splits)
    low = [r for r in rows if r[0][feature] <= at]
    high = [r for r in rows if r[0][feature] > at]
    return feature, at, grow_tree(low), grow_tree(high)


def labelled_blocks() -> list[tuple[tuple[float, ...], bool]]:
    lines = [line.split() for line in LABELLED.split("\n") if line.strip()]
    return [(tuple(map(float, line[:-1])), line[-1] == "yes") for line in lines]


def is_main(tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, at, low, high = tree
        tree = low if features[feature] <= at else high
    return tree


def _named_place(attributes: str) -> int:
    """-1 if a class, id or role names a part outside the article, ``WHOLE_PAGE`` if only that part's wrapper, else 0."""
    place = 0
    for names in NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            words = re.split("[_-]+", name)
            found = OUTSIDE_NAMES & set(words)
            if words[0] in LAYOUT_WORDS:  # such as content-sidebar-wrap, which holds both
                found -= {"sidebar", "widget"}
            if found and not WRAPPERS & set(words):
                return -1
            place = WHOLE_PAGE if found else place
    return place


def text_blocks(page: str) -> list[tuple[int, str, float]]:
    """The page's blocks in order: place, text with single spaces, and share of its words in links."""
    blocks, parts, linked = [], [], []
    open_parts: list[tuple[str, int]] = [("", 0)]  # containers with their place
    in_link = False
    marked = False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(text.split())
            in_links = len(html.unescape("".join(linked)).split())
            blocks.append((open_parts[-1][1], text, min(1.0, in_links / words)))
        parts.clear()
        linked.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            parts.append(piece)
            if in_link:
                linked.append(piece)
        at = token.end()
        name, closes = (token["name"] or "").lower(), token["closes"]
        if name == "a":
            in_link = not closes
            linked.append(" ")
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            if name not in CONTAINERS:
                continue
            if closes:
                depth = max((i for i, (n, _) in enumerate(open_parts) if n == name), default=0)
                if depth:
                    del open_parts[depth:]
                continue
            place = open_parts[-1][1]
            named = _named_place(token["attributes"])
            if place == -1 or named == -1 or name in OUTSIDE or (name == "header" and place != 1):
                place = -1
            elif name in ("article", "main"):
                place, marked = 1, True
            elif named or (name == "form" and len(open_parts) > 1):  # a form right in the body may hold the whole page
                place = WHOLE_PAGE
            open_parts.append((name, place))
    parts.append(page[at:])
    close()
    return [(max(place, -1) or -marked, text, links) for place, text, links in blocks]


def main_text(page: str, tree) -> str:
    """The blocks that the tree takes for main text, joined by empty lines."""
    blocks = text_blocks(page)
    size = [(len(text.split()), links) for _, text, links in blocks]
    size = [(0, 0.0), *size, (0, 0.0)]
    return "\n\n".join(
        text
        for i, (place, text, _) in enumerate(blocks)
        if is_main(tree, (place, *size[i + 1], *size[i], *size[i + 2]))
    )


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """Replace the column ``page`` by ``text``, the page's main text (empty if none; a null page counts as empty).

    An existing column ``text`` is replaced.
    """
    tree = grow_tree(labelled_blocks())
    kept = [f for f in pages.schema.fields if f.name not in (page, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "", tree) for x in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"]
            )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return pages.select(*[f"`{f.name}`" for f in kept], page).mapInArrow(run, f"{columns}, text string".lstrip(", "))
