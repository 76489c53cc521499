"""Chat transcripts as training examples, one for every assistant reply.

An example holds all turns up to a reply, and only that reply is trainable. The
template is the common instruction format: ``<s>[INST] question [/INST] answer</s>``.
Turns of other roles name the role in the opening mark (``[INST system]``). Where a
text itself contains one of these marks, a backslash is put inside it, so that nobody
can forge a turn; reading takes it out again.

Everything is built from Spark's own functions. A conversation is laid out once, and its
examples are beginnings of that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<s>"
END = "</s>"
MARKS = r"(</?|\[/?)(\\*)(s>|INST)"
ESCAPED_MARKS = r"(</?|\[/?)(\\*)\\(s>|INST)"
TURNS = r"(?s)\[INST.*?\[/INST\]| .*?</s>"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside everything that looks like a mark of the template."""
    return F.regexp_replace(text, MARKS, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED_MARKS, "$1$2$3")


def read_turns(example: Column) -> Column:
    """The turns (role, text) of an example, in order."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "]", 1)
        role = F.when(head == "[INST", F.lit("user")).otherwise(F.url_decode(F.substr(head, F.lit(7))))
        asked = F.substr(piece, F.length(head) + 3, F.length(piece) - F.length(head) - 10)
        said = F.substr(piece, F.lit(2), F.length(piece) - 5)
        is_reply = piece.startswith(" ")
        return F.struct(
            F.when(is_reply, F.lit("assistant")).otherwise(role).alias("role"),
            unescape(F.when(is_reply, said).otherwise(asked)).alias("text"),
        )

    return F.transform(F.regexp_extract_all(example, F.lit(TURNS), F.lit(0)), turn)


def trainable_text(example: Column, start: Column, chars: Column) -> Column:
    """The text under an example's loss mask, as it was said."""
    return unescape(F.substr(example, start + 1, chars))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, ``example`` (the number of turns in it), ``text``, and its loss mask: ``loss_chars`` characters
    from ``loss_start`` (counted from 0). Turns after the last reply teach nothing, but are not lost:
    they give one more example without a trainable part. Turns with the same number follow each other by
    role, then text; a null number comes first. A null text or role counts as empty. Rows without a conv_id are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = F.when(role == "user", F.lit("")).otherwise(F.concat(F.lit(" "), F.url_encode(role)))
    is_reply = role == "assistant"
    asked = F.concat(F.lit("[INST"), name, F.lit("] "), escape(text), F.lit(" [/INST]"))
    said = F.concat(F.lit(" "), escape(text), F.lit(END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    laid = conversations.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        is_reply.alias("is_reply"),
        F.when(is_reply, said).otherwise(asked).alias("piece"),
    )
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = laid.withColumn("end", F.sum(F.length("piece").cast("long")).over(so_far) + len(START))
    span = F.struct("place", "end", F.length("piece").alias("chars"))
    whole = ends.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.collect_list(F.when(F.col("is_reply"), span)).alias("replies"),
        F.max("place").alias("turns"),
        F.max("end").alias("length"),
    )
    trailing = F.struct(F.col("turns").alias("place"), F.col("length").alias("end"), F.lit(None).cast("int").alias("chars"))
    has_rest = F.coalesce(F.array_max(F.transform("replies", lambda r: r["place"])), F.lit(0)) < F.col("turns")
    spans = F.when(has_rest, F.concat("replies", F.array(trailing))).otherwise(F.col("replies"))
    text = F.concat(F.lit(START), F.array_join(F.transform("pieces", lambda p: p["piece"]), ""))
    examples = whole.select("conv_id", text.alias("whole"), F.explode(spans).alias("s"))
    around = len(END) + 1  # the space before a reply and the mark after it
    return examples.select(
        "conv_id",
        F.col("s.place").alias("example"),
        F.substr("whole", F.lit(1), F.col("s.end").cast("int")).alias("text"),
        F.coalesce(F.col("s.end") - F.col("s.chars") + 1, F.col("s.end")).cast("int").alias("loss_start"),
        F.coalesce(F.col("s.chars") - around, F.lit(0)).alias("loss_chars"),
    )
