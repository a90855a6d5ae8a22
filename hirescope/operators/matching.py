"""Profession matching: which postings belong to which profession.

A posting belongs to profession ``p`` when its raw industry text contains
``p`` as a literal substring, ignoring case. NULL industry text never matches;
the empty profession matches every other posting. ``%`` and ``_`` are plain
characters.

Matching many professions at once would be a nested loop of substring tests.
Instead, :func:`match_texts` turns it into an equi-join: each distinct text
emits its (lower-cased) substrings of exactly the lengths that occur among
the patterns, and those are joined to the lower-cased patterns. The join is
exact -- a pattern of length m can only equal a substring of length m -- and
its work grows with the number of distinct texts, not with texts x patterns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_ci


def like_pattern(p: str) -> str:
    """The pattern for LIKE that finds ``p`` anywhere in a text.

    ``%`` stands for any run of characters and ``_`` for exactly one; after a
    backslash both are plain. Any other backslash is a character like the rest.
    """
    return "%" + re.sub(r"\\(?![%_])", r"\\\\", p) + "%"


def filter_profession(postings: DataFrame, p: str, pattern: bool = False) -> DataFrame:
    """Postings whose raw industry text contains ``p``, case ignored.

    With ``pattern=True``, ``p`` may hold wildcards (see :func:`like_pattern`).
    """
    if pattern:
        return postings.filter(F.col("industry_raw").ilike(like_pattern(p)))
    return postings.filter(contains_ci("industry_raw", F.lit(p)))


def match_texts(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Pairs (pattern, text) where lower(text) contains lower(pattern).

    ``texts`` and ``patterns`` may hold repeats; each matching pair of distinct
    values is returned once. NULL texts and NULL patterns match nothing.
    """
    pats = (
        patterns.select(F.col(pattern_col).alias("_pattern")).where(F.col("_pattern").isNotNull())
        .distinct()
        .withColumn("_needle", F.lower("_pattern"))
        .withColumn("_m", F.length("_needle"))
    )
    # The distinct pattern lengths are a handful of small integers (at most
    # the length of the longest pattern), gathered as a parameter of the plan.
    lengths = sorted(r["_m"] for r in pats.select("_m").distinct().collect())
    hay = (
        texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
        .distinct()
        .withColumn("_hay", F.lower("_text"))
        .withColumn("_n", F.length("_hay"))
    )
    usable = F.filter(F.array(*[F.lit(m) for m in lengths]), lambda m: m <= F.col("_n")) \
        if lengths else F.array().cast("array<int>")
    spans = hay.select("_text", "_hay", "_n", F.explode(usable).alias("_m"))
    starts = F.explode(F.sequence(F.lit(1), F.col("_n") - F.col("_m") + 1)).alias("_pos")
    pieces = spans.select("_text", "_hay", "_m", starts).select(
        "_text", F.expr("substring(_hay, _pos, _m)").alias("_needle"))
    pairs = pieces.join(pats.select("_needle", "_pattern"), "_needle")
    return pairs.select(
        F.col("_pattern").alias(pattern_col), F.col("_text").alias(text_col)
    ).distinct()
