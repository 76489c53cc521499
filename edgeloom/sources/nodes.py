"""Typed vertex attribute table from text node records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regex for leading/trailing ASCII whitespace.
_EDGE_BLANKS = "^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$"
_DIGITS = "^[0-9]+$"


def trim_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.regexp_replace(col, _EDGE_BLANKS, "")


def usable_id(node_id: Column) -> Column:
    """The record's id as bigint when it is ASCII digits within range, else null."""
    trimmed = trim_ascii(node_id)
    return F.when(trimmed.rlike(_DIGITS), trimmed.try_cast("bigint"))


def _blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def parse_joined(text: Column) -> Column:
    """A join date from ``YYYY-MM-DD``, ``DD/MM/YYYY`` or ``YYYY-MM-DDTHH:MM:SSZ``."""
    # The UTC calendar day of an instant, whatever the session time zone.
    instant = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int")
    )
    return (
        F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy"))
        .when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"), utc_day)
    )


def normalized_records(records: DataFrame) -> DataFrame:
    """Records with a parsed ``node_id`` and normalised attribute columns."""
    return records.select(
        usable_id(F.col("node_id")).alias("node_id"),
        _blank_to_null(trim_ascii(F.col("name"))).alias("name"),
        _blank_to_null(F.lower(trim_ascii(F.col("kind")))).alias("kind"),
        _blank_to_null(F.lower(trim_ascii(F.col("group_code")))).alias("group_code"),
        parse_joined(F.col("joined")).alias("joined_on"),
        F.col("note"),
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records without a usable id, as read."""
    return records.where(usable_id(F.col("node_id")).isNull())


def load_node_table(records: DataFrame) -> DataFrame:
    """One typed row per usable id, attributes taken from one of its records.

    ``records`` counts the input records with that id. The attributes all come
    from the same record: the one whose attribute tuple sorts first, so the
    choice is deterministic whatever the input order.
    """
    norm = normalized_records(records).where(F.col("node_id").isNotNull())
    attrs = F.struct("name", "kind", "group_code", "joined_on", "note")
    return norm.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("records"), F.min(attrs).alias("a")
    ).select(
        "node_id",
        "records",
        "a.name",
        "a.kind",
        "a.group_code",
        "a.joined_on",
        "a.note",
    )


def group_assignment(records: DataFrame) -> DataFrame:
    """``id, community`` from node records with a usable id and a non-empty group code.

    A vertex with several records takes the smallest normalised code. Codes
    are returned as strings; callers score them as community labels.
    """
    norm = records.select(
        usable_id(F.col("node_id")).alias("id"),
        _blank_to_null(F.lower(trim_ascii(F.col("group_code")))).alias("community"),
    )
    return (
        norm.where(F.col("id").isNotNull() & F.col("community").isNotNull())
        .groupBy("id")
        .agg(F.min("community").alias("community"))
    )
