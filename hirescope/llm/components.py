"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them; links point from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root): every linked node but the roots, with the smallest node it is connected to.

    ``links`` may hold repeats and self-links; nulls are ignored. Each round
    contracts the graph by two star operations, whose output is no larger than
    their input, and stores it, until no link changes. The number of rounds
    grows with the logarithm of the longest path.
    """
    a, b = F.col(left), F.col(right)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        links = materialize(_small_star(_large_star(links)).distinct(), "links")
        # Equal counts and sums over two rounds in a row mean that the links are the same.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
