"""Cutting a text at the matches of a pattern, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaps(text: Column, pattern: str) -> Column:
    """The texts between the matches: one more than there are matches."""
    return F.split(text, pattern, -1)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap, or one group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches as an array of ``(start, end)`` in code points, end exclusive,
    without those whose ``group`` has fewer than ``least`` code points."""
    parts = F.arrays_zip(
        F.transform(gaps(text, pattern), F.length).alias("gap"),
        F.transform(matches(text, pattern), F.length).alias("len"),
        F.transform(matches(text, pattern, group), F.length).alias("part"),
    )
    nothing = F.array().cast("array<struct<start:int,end:int,part:int>>")

    def place(done: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x["gap"]
        return F.concat(done, F.array(F.struct(start.alias("start"), (start + x["len"]).alias("end"), x["part"].alias("part"))))

    placed = F.aggregate(F.filter(parts, lambda x: x["len"].isNotNull()), nothing, place)
    return F.transform(F.filter(placed, lambda x: x["part"] >= least), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
