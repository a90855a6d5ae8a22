"""Text expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at which the industry vocabulary splits raw industry text:
# / , ， 、 （ ） ( ) and the apostrophe.
TERM_SPLIT_PATTERN = "[/,，、（）()']"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Grouping key for labels: lower-cased, trailing spaces removed.

    Two spellings that differ only in letter case or trailing spaces are one
    group; NULL stays NULL and forms a group of its own.
    """
    return F.lower(F.rtrim(col_of(c)))


def contains_ci(text: Column | str, needle: Column | str) -> Column:
    """Literal, case-insensitive substring test. NULL text never matches."""
    return F.lower(col_of(text)).contains(F.lower(col_of(needle)))


def industry_terms(c: Column | str) -> Column:
    """Array of the distinct non-empty pieces of raw industry text.

    Pieces are kept exactly (case and spaces included); NULL text yields NULL.
    """
    pieces = F.split(col_of(c), TERM_SPLIT_PATTERN)
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))
