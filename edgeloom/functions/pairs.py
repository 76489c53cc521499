"""Expressions over the two endpoints of an edge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_pair(src: str = "src", dst: str = "dst") -> list[Column]:
    """``src``/``dst`` reordered so the smaller id comes first."""
    return [
        F.least(F.col(src), F.col(dst)).alias("src"),
        F.greatest(F.col(src), F.col(dst)).alias("dst"),
    ]


def both_ends(src: str = "src", dst: str = "dst", value: Column | None = None) -> Column:
    """An ``inline``-able array with one struct per endpoint of each row.

    ``F.inline(both_ends(...))`` turns every edge row into two rows ``id``
    (and ``value`` when given) in one pass over the input, so a loop yields
    its vertex twice. This avoids scanning the edges twice for a union.
    """
    if value is None:
        return F.array(
            F.struct(F.col(src).alias("id")),
            F.struct(F.col(dst).alias("id")),
        )
    return F.array(
        F.struct(F.col(src).alias("id"), value.alias("value")),
        F.struct(F.col(dst).alias("id"), value.alias("value")),
    )
