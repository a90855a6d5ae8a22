"""How the wording of each source differs from the other sources of its language.

Every source of a language is described by how often it uses each term of the
language's vocabulary. Shares are whole billionths with two uses added to each
count, so a term that a source never uses still has a share, and the results
are exact. Two shares p and q diverge by (p - q)² / (p + q), rounded down.

* Part ``pair``: for each source every other source of its language, with the
  divergence summed over the vocabulary.
* Part ``term``: for each source the terms that it uses more than its language
  does, with the largest divergences.

The counts make a matrix of sources by terms that is mostly zeros. Tiles of it
are cut into quadrants again and again, down to single cells, which makes a
tree in which a quadrant of zeros has no children. Two sources descend the
tree together, and only where one of them has something. Everywhere else their
shares are those of unused terms, so one multiplication gives the divergence.

Null texts, languages and sources count as empty ones. Repeated rows count each
time. A source without any term of the vocabulary is compared like the others;
without a vocabulary all sums are zero. An empty table has no sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

# For each byte what it stands for in a term: A to Z in lower case, other characters of terms unchanged, the rest a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
# Different terms that a task counts before it hands its counts on, which bounds its memory.
HELD_TERMS = 1 << 20
# Sides of a tile of the matrix, on average.
TILE_SOURCES = 64
TILE_TERMS = 512


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and texts with it, by language and source; a null term marks each source."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    texts: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for group, terms in uses.items():
            columns = [pa.repeat(pa.scalar(name, pa.string()), len(terms) + 1) for name in group]
            numbers = [pa.array([*map(counts.get, terms), 0], pa.int64()) for counts in (terms, texts[group])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([*terms, None], pa.binary()).cast(pa.string()), *numbers],
                                             ["lang", "source", "term", "n", "texts"])
        uses.clear()
        texts.clear()

    held = 0
    for batch in batches:
        for text, *group in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True):
            terms = text.as_py().encode().translate(TERM_BYTES).split()
            counts = uses[tuple(group)]
            before = len(counts)
            counts.update(terms)
            texts[tuple(group)].update(set(terms))
            held += len(counts) - before
            if held >= HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def share(count: str, total: str, terms: str) -> str:
    """SQL for the share of a term in billionths, from 1; 1 without a vocabulary."""
    return (f"CAST(1 + coalesce((CAST(1000000000 AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(20,0)))"
            f" div nullif({total} + 2 * {terms}, 0), 0) AS BIGINT)")


def quadrants(cells: np.ndarray) -> list[np.ndarray]:
    """Which quadrants of a square hold anything: single cells first, the whole square last."""
    levels = [cells]
    while (half := len(levels[-1]) // 2):
        levels.append(levels[-1].reshape(half, 2, half, 2).any(axis=(1, 3)))
    return levels


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(shares: np.ndarray, unused: np.ndarray, wanted: np.ndarray, terms: int) -> np.ndarray:
    """Divergence of each wanted pair of rows of ``shares``, summed over ``terms`` terms.

    ``unused`` is each row's share of an unused term. Terms without a column
    are used by no row.
    """
    rows, columns = shares.shape
    side = 1 << max(rows - 1, columns - 1, 1).bit_length()
    used, pairs = np.zeros((side, side), bool), np.zeros((side, side), bool)
    used[:rows, :columns], pairs[:rows, :rows] = shares != unused[:, None], wanted
    a = b = t = np.zeros(1, np.int64)
    for cells, both in zip(quadrants(used)[-2::-1], quadrants(pairs)[-2::-1], strict=True):
        a, b, t = ((2 * x[:, None] + np.array(part)).ravel() for x, part in
                   ((a, [0, 0, 0, 0, 1, 1, 1, 1]), (b, [0, 0, 1, 1, 0, 0, 1, 1]), (t, [0, 1] * 4)))
        inside = both[a, b] & (cells[a, t] | cells[b, t])
        a, b, t = a[inside], b[inside], t[inside]
    flat = divergence(unused[:, None], unused[None, :])
    # Sums over a tile stay far below 2**53, where doubles are exact.
    more = np.bincount(a * rows + b, divergence(shares[a, t], shares[b, t]) - flat[a, b], rows * rows)
    return terms * flat + more.astype(np.int64).reshape(rows, rows)


def _compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
    """Sums over one tile's terms: for each pair of sources in a band, or of one source from each of two bands."""
    lang, _, low, high = (value.as_py() for value in key)
    sources = tile.filter(pc.is_null(tile["term"])).sort_by([("band", "ascending"), ("source", "ascending")])
    cells = tile.filter(pc.is_valid(tile["term"]))
    names, terms = pc.unique(sources["source"]), pc.unique(cells["term"])
    unused, band = sources["share"].to_numpy(), sources["band"].to_numpy()
    shares = np.repeat(unused[:, None], len(terms), axis=1)
    places = (pc.index_in(cells[column], value_set=values).to_numpy() for column, values in (("source", names), ("term", terms)))
    shares[tuple(places)] = cells["share"].to_numpy()
    wanted = band[:, None] < band[None, :] if low < high else np.triu(np.ones((len(band), len(band)), bool), 1)
    sums = compare_sources(shares, unused, wanted, sources["terms"][0].as_py())
    a, b = np.nonzero(wanted)
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)),
                     "value": pa.array(sums[a, b], pa.int64())})


def pair_divergences(sources: DataFrame, cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every source and each other source of its language."""
    bands, slices = f"greatest(1, ceil(sources / {TILE_SOURCES}))", f"greatest(1, ceil(terms / {TILE_TERMS}))"
    sizes = vocabulary.groupBy("lang", F.expr(f"pmod(xxhash64(term), {slices})").alias("slice")).agg(F.count("*").alias("held"))
    placed = sources.withColumn("band", F.expr(f"pmod(xxhash64(source), {bands})"))
    # Each source stands in every slice of terms with its share of an unused one, even where it uses none.
    heads = placed.withColumn("slice", F.expr(f"explode(sequence(0L, {slices} - 1))")).join(sizes, ["lang", "slice"], "left") \
        .selectExpr("lang", "slice", "band", f"{bands} AS bands", "source", "CAST(NULL AS STRING) AS term",
                    f"{share('0', 'total', 'terms')} AS share", "coalesce(held, 0L) AS terms")
    rows = cells.selectExpr("lang", f"pmod(xxhash64(term), {slices}) AS slice", f"pmod(xxhash64(source), {bands}) AS band",
                            f"{bands} AS bands", "source", "term", "share", "0L AS terms")
    tiles = heads.unionByName(rows).withColumn("other", F.expr("explode(sequence(0L, bands - 1))")) \
        .selectExpr("lang", "slice", "least(band, other) AS low", "greatest(band, other) AS high", "band", "source", "term", "share", "terms")
    sums = tiles.groupBy("lang", "slice", "low", "high").applyInArrow(_compare_tile, "lang string, a string, b string, value long") \
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return sums.selectExpr("lang", "inline(array(struct(a AS source, b AS item), struct(b AS source, a AS item)))", "value")


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                  min_texts: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): every pair of a language's sources, and each source's ``top_terms`` terms.

    The vocabulary of a language holds the terms of at least ``min_texts`` of
    its texts. Ranks count by value, then by item.
    """
    read = docs.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for column, name in
                         ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))))
    counts = materialize(read.mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "term-counts")
    vocabulary = counts.where("term IS NOT NULL").groupBy("lang", "term") \
        .agg(F.sum("n").alias("in_lang"), F.sum("texts").alias("texts")).where(F.col("texts") >= min_texts)
    sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    vocabulary = materialize(vocabulary.join(sizes, "lang"), "vocabulary")
    used = materialize(counts.select("lang", "source", "term", "n").join(vocabulary.drop("texts"), ["lang", "term"]), "term-uses")

    found = counts.where("term IS NULL").select("lang", "source")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = vocabulary.select("lang", "terms").distinct()
    sources = materialize(found.join(found.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
                          .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                          .na.fill(0, ["total", "terms"]), "sources")
    cells = used.join(sources.select("lang", "source", "sources", "total"), ["lang", "source"]) \
        .withColumns({"share": F.expr(share("n", "total", "terms")), "usual": F.expr(share("in_lang", "lang_total", "terms"))})

    pairs = pair_divergences(sources, cells, vocabulary).withColumn("part", F.lit("pair"))
    more = cells.where("share > usual").selectExpr("lang", "source", "term AS item", "'term' AS part",
                                                   "(share - usual) * (share - usual) div (share + usual) AS value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, more)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def audit_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every source of the documents from the others of its language, and its own terms."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
