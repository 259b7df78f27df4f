"""Words of a text: runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.

The pattern reads the same in Java's and Python's regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]"


def count_matches(text: Column, pattern: str) -> Column:
    """How often a pattern occurs in a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def word_count(text: Column) -> Column:
    return count_matches(text, WORD)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that indexes an array expression would otherwise compute the
    whole array again for every element it looks at.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
