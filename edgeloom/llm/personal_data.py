"""Find personal data in texts with built-in Spark functions only.

Two sources propose spans. Strict patterns find e-mail addresses, IPv4
addresses, payment card numbers (with their check digit) and international phone
numbers; their valid matches are always kept. Looser generators propose further
spans of the same kinds, such as a phone number without its country code or an
address spelt ``name (at) host (dot) org``. Boosted trees score those proposals
by format and context, and a threshold per generator selects the redactions.

The trees learn from the labelled sentences below, whose proposals the strict
patterns miss, since only such proposals need a decision. Other sentences set the thresholds. Features are binned, so
every possible combination is scored once, and a proposal is looked up by its own.

Positions come from splitting a text at the matches: the gaps' and the matches'
lengths, in code points, add up to every match's start.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each starts at the first character that can begin a match, or where the last
# match ended, and never gives back what it has read: long runs take linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# High-recall generators: the kind they propose, and their pattern.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}+"
    r"(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9A-Za-z])\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
}

# Labelled sentences, made up; each holds one proposal, which is personal data or only looks like it.
LABELLED = """
yes  Call us on 555 123 4567 before noon.
yes  Phone: (030) 555-0142, ask for the desk.
yes  My mobile is 0171 555 0199 if you are late.
yes  Tel. 030-555-0178
yes  tel:212-555-0134
yes  Fax 20 555 0110 and letters to the old address.
yes  Telefon 089 555 0156, werktags bis vier.
yes  Rufen Sie 0221-555-0187 an.
yes  Vous pouvez appeler le 014 555 0123 demain.
yes  Llame al 915 555 0165 por la tarde.
yes  "contact": "415-555-0102"
yes  Text me at 4155 550 1234 tonight.
yes  They live in the north, (212) 555-0171, near the lake.
yes  Maria, 646-555-0120, second floor
yes  Reception 303.555.0144 and the back office
yes  He wrote 503 555 0190 on the card.
yes  (017)555-0113 is where she can be reached
yes  Write to jane.roe (at) example (dot) org for a copy.
yes  jroe[at]example[dot]com
yes  Mail: info (at) mail.example.net
yes  Ask sam_lee @ example.com about it.
yes  jan-willem88 (at) example-shop.com answers within a day
yes  "anna [at] example.org"
yes  Contact: team2024 (at) example (dot) co (dot) uk
no   Your order 555-123-4567 has left the store.
no   Order no. (030) 555-0142 was paid.
no   Invoice 212-555-0134 is due in May.
no   Part number 303.555.0144 fits both models.
no   ISBN 978 316 1484 is out of print.
no   Serial 0171 555 0199, made in spring
no   Rechnung 089 555 0156 vom Montag
no   Facture 014 555 0123 du lundi
no   Pedido 915 555 0165 enviado
no   The ticket 415-555-0102 was closed.
no   "id": "646-555-0120"
no   Tracking code 4155 550 1234 shows no change.
no   https://shop.example/p/503-555-0190
no   release-212.555.0134/notes
no   between 10 000 2000 and more units
no   Rows 12 345 6789 of the table are empty.
no   sums of 45 200 1000 were reported
no   We bought 12 @ 3.50 each.
no   Sold 200 @ 14.25 this morning
no   lots of 5 @ 1.999 and less
no   filled 1000 @ 101.375 at noon
no   It runs 8 @ 2.4 on this board.
"""

# More made-up sentences of the same form. The trees never see them: they set the thresholds.
CALIBRATION = """
yes  Please phone 718 555 0143 once it arrives.
yes  Mobil: 0152 555 0168
yes  Ring (0161) 555-0125 and ask for Tom.
yes  tel 305.555.0177
yes  Appelez le 022 555 0139 le matin.
yes  Contact the office, 617-555-0181, on weekdays.
yes  Dr. Hale, (312) 555-0108, first floor
yes  You can text 206 555 0152 as well.
yes  "phone": "702-555-0119"
yes  Peter 069 555 0147
yes  Send it to mia.berg (at) example (dot) com today.
yes  k.olsen[at]example[dot]net
yes  Questions: help @ example.org
yes  Reach tom_b (at) mail.example.com after lunch.
yes  "office [at] example.co.uk"
yes  ute-maria (at) example (dot) de
no   The invoice 718 555 0143 was sent twice.
no   Ticket (0161) 555-0125 is still open.
no   Item 305.555.0177 is sold out.
no   Order 617-555-0181 ships on Monday.
no   Bestellung 069 555 0147 ist da.
no   Commande 022 555 0139 en attente
no   "ref": "702-555-0119"
no   https://example.net/a/206-555-0152
no   https://docs.example.com/page/415-555-0122/print
no   see files/303-555-0166/index for the scans
no   case no. 312 555 0108, second hearing
no   model 152 555 0168 in grey
no   Account 415 555 0190 was closed in June.
no   We sold 30 @ 4.75 in an hour.
no   bought 150 @ 20.10 and kept them
no   The board runs 4 @ 3.2 under load.
no   filled 75 @ 99.125 before the close
no   10 @ 2.50 makes 25
"""

# What the number after such a word is: a way to reach someone, or a name for a thing.
REACH_WORDS = (
    "tel|phone|fon|call|ring|mobile|mobil|cell|handy|fax|text|sms|contact|reach|ruf|anruf|appel|portable|llam|movil|móvil"
)
THING_WORDS = (
    "order|invoice|part|isbn|issn|serial|ticket|track|code|id|ref|item|account|case|model|version|bestell|rechnung|"
    "artikel|konto|commande|facture|article|compte|pedido|factura|cuenta|art[ií]culo"
)
LAST_WORD = rf"(?is)^.*(?<!\p{{L}})(?:({REACH_WORDS})|({THING_WORDS}))"
CONTEXT_LENGTH = 30

FEATURES = ("email", "digits", "separators", "brackets", "quoted", "joined", "reach", "thing")
SCORE_DIGITS = 1000


@dataclass(frozen=True)
class SpanModel:
    """Scores (0 to 1) by feature cell, and the threshold of each kind of proposal."""

    scores: dict[str, float]
    thresholds: dict[str, float]

    def accepted_cells(self, kind: str) -> list[str]:
        mark = "1" if kind == "email" else "0"
        return sorted(c for c, s in self.scores.items() if c.startswith(mark) and s >= self.thresholds[kind])


def _located(text: Column, pattern: str, possible: Column) -> Column:
    """Array of (start, end, match) for the non-overlapping matches of ``pattern``, from the left.

    Texts for which ``possible`` is false are not searched.
    """
    none = F.array().cast("array<struct<s:int,e:int,m:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.transform(found, lambda m, i: F.struct(m.alias("found"), F.get(lengths, i).alias("gap")))
    spans = F.aggregate(
        pairs,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + F.length(p["found"])).alias("at"),
            F.concat(
                acc["spans"],
                F.array(
                    F.struct(
                        (acc["at"] + p["gap"]).alias("s"),
                        (acc["at"] + p["gap"] + F.length(p["found"])).alias("e"),
                        p["found"].alias("m"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )
    return F.when(possible, spans).otherwise(none)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        numbers, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, d * 2).otherwise(d * 2 - 9)
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _checker(kind: str):
    """The test that a located match of ``kind`` has to pass."""
    return lambda x: _valid(kind, x["m"])


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        parts = F.split(match, r"\.")
        small = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(parts, lambda p: (F.length(small(p)) <= 3) & (small(p).cast("int") <= 255))
    if kind == "card":
        n = F.length(_digits(match))
        return F.when(n.between(14, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _strict(text: Column, kind: str) -> Column:
    """Array of valid strict matches as (s, e, m)."""
    possible = F.contains(text, F.lit("@")) if kind == "email" else F.col("_numeric")
    return F.filter(_located(text, STRICT[kind], possible), _checker(kind))


def _proposals(text: Column) -> Column:
    """Array of (kind, s, e, cell) from the generators; the cell names the binned features."""
    signs = [F.contains(text, F.lit(sign)) for sign in ("@", "(at)", "[at]")]
    possible = {"email": signs[0] | signs[1] | signs[2], "phone": F.col("_numeric")}
    return F.concat(
        *[F.transform(_located(text, p, possible[kind]), _describer(kind, text)) for kind, p in LOOSE.items()]
    )


def _describer(kind: str, text: Column):
    """Turns a located match into a proposal with its format and context features."""

    def described(x: Column) -> Column:
        match, n = x["m"], F.length(_digits(x["m"]))
        marks = F.length(F.regexp_replace(match, r"[^\x20.-]", ""))
        before = F.when(x["s"] > 0, F.substring(text, x["s"], F.lit(1))).otherwise(F.lit(" "))
        after = F.substring(text, x["e"] + 1, F.lit(1))
        start = F.greatest(x["s"] - CONTEXT_LENGTH, F.lit(0))
        context = F.substring(text, start + 1, x["s"] - start)
        flag = lambda c: F.when(c, "1").otherwise("0")
        cell = F.concat_ws(
            ",",
            F.lit("1" if kind == "email" else "0"),
            F.least(n, F.lit(12)).cast("string"),
            F.least(marks, F.lit(4)).cast("string"),
            flag(match.rlike(r"[(\[]")),
            flag(before.isin('"', "'", "=") | after.isin('"', "'")),
            flag(before.rlike(r"[.,:/-]") | after.rlike(r"[:/-]")),
            *[flag(F.regexp_extract(context, LAST_WORD, group) != "") for group in (1, 2)],
        )
        return F.struct(F.lit(kind).alias("kind"), x["s"].alias("s"), x["e"].alias("e"), cell.alias("cell"))

    return described


def _overlaps(proposal: Column, spans: Column) -> Column:
    return F.exists(spans, lambda x: (x["s"] < proposal["e"]) & (proposal["s"] < x["e"]))


def _scan(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_body``, one array per kind, and the proposals with whether they meet a strict match."""
    out = docs.withColumn("_body", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumn("_numeric", F.col("_body").rlike("[0-9]"))  # most texts have no digit, which is quick to tell
    out = out.withColumns({f"_{kind}": _strict(F.col("_body"), kind) for kind in KINDS})
    strict = F.concat(*[F.col(f"_{k}") for k in KINDS])
    return out.withColumn(
        "_proposed", F.transform(_proposals(F.col("_body")), lambda p: p.withField("known", _overlaps(p, strict)))
    )


def _every_cell() -> list[str]:
    """The names of all combinations of binned features."""
    flags, context = ("0", "1"), ("0,0", "1,0", "0,1")
    phone, email = (("0",), range(9, 12)), (("1",), range(13))
    return [
        ",".join(map(str, cell))
        for kind, digits in (phone, email)
        for cell in itertools.product(kind, digits, range(5), flags, flags, flags, context)
    ]


def fit(spark: SparkSession, precision: float = 0.9, trees: int = 5) -> SpanModel:
    """Learn which proposals are personal data from the labelled sentences.

    A kind's threshold is the lowest score at which the proposals above it reach
    ``precision`` in the sentences kept for calibration.
    """
    lines = [
        (learn, float(line.startswith("yes")), line.split(maxsplit=1)[1])
        for learn, block in ((True, LABELLED), (False, CALIBRATION))
        for line in block.strip().split("\n")
    ]
    sentences = spark.createDataFrame(lines, "learn boolean, label double, text string").coalesce(1)
    found = _scan(sentences, "text").select("learn", "label", F.explode("_proposed.cell").alias("cell")).collect()
    names = [f"f_{x}" for x in FEATURES]
    assemble = VectorAssembler(inputCols=names, outputCol="features").transform

    def table(rows: list[tuple[str, float]]) -> DataFrame:
        values = [(cell, *map(float, cell.split(",")), label) for cell, label in rows]
        return assemble(spark.createDataFrame(values, ["cell", *names, "label"]).coalesce(1))

    known = table([(r["cell"], r["label"]) for r in found if r["learn"]])
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, maxMemoryInMB=16).fit(known)
    scored = model.transform(table([(cell, 0.0) for cell in _every_cell()]))
    scored = scored.select("cell", vector_to_array("probability")[1].alias("score")).collect()
    scores = {r["cell"]: round(r["score"] * SCORE_DIGITS) / SCORE_DIGITS for r in scored}
    thresholds = {}
    for kind, mark in (("email", "1"), ("phone", "0")):
        kept = [r for r in found if not r["learn"] and r["cell"].startswith(mark)]
        own = sorted(((scores[r["cell"]], r["label"]) for r in kept), reverse=True)
        thresholds[kind], yes = 2.0, 0.0
        for i, (score, label) in enumerate(own, 1):
            yes += label
            if (i == len(own) or own[i][0] < score) and yes >= precision * i:
                thresholds[kind] = score
    return SpanModel(scores, thresholds)


def find_spans(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (s, k, kind, e) by start, then kind.

    ``s`` and ``e`` are code points, the end exclusive; ``k`` is the kind's place
    in ``KINDS``. ``spans`` holds the strict matches and the accepted proposals
    that overlap none of them. A null text has no spans.
    """

    def entry(kind: str):
        return lambda x: F.struct(
            x["s"].alias("s"), F.lit(KINDS.index(kind)).alias("k"), F.lit(kind).alias("kind"), x["e"].alias("e")
        )

    scanned = _scan(docs, text)
    base = F.concat(*[F.transform(f"_{kind}", entry(kind)) for kind in KINDS])
    chosen = lambda kind: lambda p: ~p["known"] & (p["kind"] == kind) & p["cell"].isin(model.accepted_cells(kind))
    added = [F.transform(F.filter("_proposed", chosen(kind)), entry(kind)) for kind in LOOSE]
    out = scanned.withColumn("base_spans", F.array_sort(base))
    out = out.withColumn("spans", F.array_sort(F.concat("base_spans", *added)))
    return out.drop("_body", "_numeric", "_proposed", *[f"_{k}" for k in KINDS])


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets, e.g. ``<email>``; other columns stay as they are.

    Of overlapping spans the one that starts first is named, and the text up to
    the last end is replaced. A null text stays null.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("_whole"))  # its own columns can't clash with spans
    found = find_spans(rows, model, "_whole")
    body = F.col("_whole")
    piece = lambda a, b: F.when(b > a, F.substring(body, a + 1, b - a)).otherwise("")
    done = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.when(x["e"] <= acc["at"], acc).otherwise(
            F.struct(
                x["e"].alias("at"),
                F.when(x["s"] < acc["at"], acc["out"])
                .otherwise(F.concat(acc["out"], piece(acc["at"], x["s"]), F.lit("<"), x["kind"], F.lit(">")))
                .alias("out"),
            )
        ),
        lambda acc: F.concat(acc["out"], piece(acc["at"], F.length(body))),
    )
    clean = F.when(F.size("spans") > 0, done).otherwise(body)
    return found.select(*[(clean if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns])
