"""Telling rows by whether their key is in a large set, without moving the rows.

A join of two large tables sends every row with all its texts to the task of its
key, even when few keys of one table occur in the other. A set of keys takes
little room as bits at hashed places, which every task can hold. A row whose bit
is missing is not in the set for certain and stays where it is; only the others,
among them a few that share a bit, need an exact join or grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

BITS_PER_KEY = 16  # one row in 16 outside the set shares a bit with it
MOST_WORDS = 1 << 22  # words of 64 bits; larger sets share more bits


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the only column of ``keys``, and those whose is not.

    NULL is a key like any other. ``keys`` is read twice and should be stored.
    """
    words = min(MOST_WORDS, keys.count() * BITS_PER_KEY // 64 + 1)

    def place(column: str) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(words * 64))

    bits = keys.select(place(keys.columns[0]).alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(_place % 64 AS INT)))").alias("_bits"))
    marked = rows.withColumn("_place", place(key)).join(F.broadcast(bits), F.expr("_place div 64 = _word"), "left") \
        .withColumn("_listed", F.expr("coalesce(getbit(_bits, CAST(_place % 64 AS INT)) = 1, false)"))
    return marked.where("_listed").select(*rows.columns), marked.where("NOT _listed").select(*rows.columns)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys that several rows share, stored."""
    return materialize(rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1").select(key), "repeated-keys")
