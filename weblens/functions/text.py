"""Text helpers with the splitting rules of the tracker and loader formats."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(col: Column, sep: str) -> Column:
    """Split ``col`` on the single character ``sep`` and drop trailing empty
    fields, the way the tracker's producers and loaders split their lines.

    Spark's ``split`` keeps trailing empty strings, so the separator is
    trimmed off the end first.  A null input gives null.
    """
    return F.split(F.rtrim(col, F.lit(sep)), re.escape(sep), -1)


def is_digits(col: Column, min_len: int = 1, max_len: int = 13) -> Column:
    """True when ``col`` is ``min_len`` to ``max_len`` ASCII digits and
    nothing else: no sign, space, point or exponent."""
    return F.coalesce(col.rlike(f"^[0-9]{{{min_len},{max_len}}}$"), F.lit(False))


def digits_to_long(col: Column) -> Column:
    """A string of at most 13 ASCII digits as BIGINT, else null."""
    return F.when(is_digits(col), col.cast("bigint"))


def utf8_text(binary_col: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(binary_col.cast("string"))
