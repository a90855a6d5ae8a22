"""Benchmark passages inside training documents.

A benchmark item is cut into windows of ``window`` consecutive words (a shorter
item is one window), and a document is searched for exact occurrences of any
window. Taking a window as a set of word shingles, containment means that all
of them are in the document, so a prefix of one shingle is enough to join on,
and the rarest makes the fewest candidates:

1. Documents are read once. Shingles that no window holds are discarded with a
   bitmap of fixed size, and only stretches of surviving shingles long enough
   for a window are kept, with their words.
2. Shingles are ordered by how many stretches hold them. Each window joins the
   stretches by its rarest shingle.
3. The shingle's place in the window says where the window would lie. Places
   that stick out of the stretch are dropped; the rest are compared word by
   word.

The bitmap only saves work: a false hit makes a stretch that joins nothing.

Null texts and texts without words have no hits and contain no item. Repeated
documents are judged one by one. Items without words, or without id, never
count; items with equal texts all count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

# Bytes of words: digits, lower-case letters and everything beyond ASCII.
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# Weights of a word's bytes by place, for its number; bytes from the 64th on share one.
WEIGHTS = np.random.default_rng(13).integers(0, 2 ** 64, 64, np.uint64)
WINDOW = 13
SHINGLE = 3
# Slots of the bitmap, which has a fixed size however large the benchmark is.
SLOT_BITS = 22


class Words:
    """The words of a text, A to Z in lower case: byte spans and a number for each word."""

    def __init__(self, text: str | None):
        self.text = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes: only A to Z change
        data = np.frombuffer(self.text, np.uint8)
        inside = np.concatenate([[False], IN_WORD[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.minimum(np.arange(lengths.sum()) - np.repeat(first, lengths), len(WEIGHTS) - 1)
        weighed = WEIGHTS[place] * (data[inside[1:-1]].astype(np.uint64) + np.uint64(1))
        self.codes = np.add.reduceat(weighed, first) if len(first) else np.empty(0, np.uint64)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, span: slice) -> list[str]:
        return [self.text[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[span], self.ends[span], strict=True)]

    def slots(self, k: int) -> np.ndarray:
        """Bitmap slots of the shingles of ``k`` words."""
        count = len(self) - k + 1
        mixed = self.codes[:count].copy()
        for i in range(1, k):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + self.codes[i:count + i]
        return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)


def windows_of(items: DataFrame, window: int) -> DataFrame:
    """(item_id, w, k): every window of every item as an array of words, and its shingle length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(item, words[i:i + window]) for item, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)
                     for words in [Words(text)[:]] if words for i in range(max(1, len(words) - window + 1))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.list_(pa.string()))], ["item_id", "w"])

    cut_items = items.selectExpr("cast(item_id AS string)", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    return cut_items.mapInArrow(cut, "item_id string, w array<string>").distinct() \
        .withColumn("k", F.least(F.size("w"), F.lit(SHINGLE)))


class ShingleMap:
    """Which shingles stand in windows of which length: one bit per window length in each slot."""

    def __init__(self, lengths: list[int]):
        self.lengths = lengths
        self.slots = np.zeros(1 << SLOT_BITS, np.min_scalar_type((1 << len(lengths)) - 1))

    def add(self, length: int, slot: int) -> None:
        self.slots[slot] |= self.slots.dtype.type(1 << self.lengths.index(length))

    def stretches(self, words: Words) -> list[tuple[int, int]]:
        """Word spans that may hold a window: runs of marked shingles, long enough for the window's length."""
        found, marks = [], {}
        for bit, length in enumerate(self.lengths):
            k = min(length, SHINGLE)
            if len(words) < length:
                continue
            if k not in marks:
                marks[k] = self.slots[words.slots(k)]
            marked = np.concatenate([[False], (marks[k] >> bit) & 1 > 0, [False]])
            edges = np.flatnonzero(marked[1:] != marked[:-1])
            found += [(int(a), int(b) + k - 1) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a > length - k]
        return found


def map_shingles(windows: DataFrame) -> ShingleMap:
    """The map of all windows. Only numbers of slots reach the driver, no more than the map has."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(w), int(s)) for w in batch["w"].to_pylist() for s in Words(" ".join(w)).slots(min(len(w), SHINGLE))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int32()) for i in range(2)], ["n", "slot"])

    found = ShingleMap(sorted(r.n for r in windows.select(F.size("w").alias("n")).distinct().collect()))
    for length, slot in windows.select("w").mapInArrow(slots, "n int, slot int").distinct().toLocalIterator():
        found.add(length, slot)
    return found


def find_benchmark_words(docs: DataFrame, items: DataFrame, text_column: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without its text, with n_words, n_hit (words inside any window) and items (ids found, sorted)."""
    windows = materialize(windows_of(items, window), "benchmark-windows")
    shingle_map = map_shingles(windows)
    shared = docs.sparkSession.sparkContext.broadcast(shingle_map)
    found_type = pa.list_(pa.struct([("at", pa.int32()), ("words", pa.list_(pa.string()))]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, spans = [], []
            for text in texts:
                words = Words(text.as_py())
                counts.append(len(words))
                spans.append([{"at": a, "words": words[a:b]} for a, b in shared.value.stretches(words)])
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, found_type)], ["n_words", "found"])

    searched = F.arrow_udf(search, "struct<n_words:bigint,found:array<struct<at:int,words:array<string>>>>")
    others = [c for c in docs.columns if c != text_column]
    # Stored once, so that each row has a number of its own that stays the same.
    read = materialize(docs.select(F.struct(*others).alias("doc"), searched(text_column).alias("s"))
                       .select(F.monotonically_increasing_id().alias("row"), "doc", "s.*"), "searched")

    # Stretches with equal words are one: a passage that many documents share is matched once.
    placed = read.where("size(found) > 0").select("row", F.explode("found").alias("f")) \
        .select("row", "f.at", F.expr("unhex(sha2(array_join(f.words, ' '), 256))").alias("stretch"), F.col("f.words").alias("words"))
    distinct = materialize(placed.groupBy("stretch").agg(F.first("words").alias("words")), "stretches")

    def shingles(words: str) -> str:
        return (f"transform(sequence(0, size({words}) - k), i -> struct(i AS i,"
                f" array_join(slice({words}, i + 1, k), ' ') AS shingle))")

    lengths = F.array(*(F.lit(k) for k in sorted({min(n, SHINGLE) for n in shingle_map.lengths}))).cast("array<int>")
    held = distinct.select("*", F.explode(lengths).alias("k")).where("size(words) >= k") \
        .select("stretch", F.size("words").alias("n_words"), "k", F.expr(f"inline({shingles('words')})"))
    rarity = held.groupBy("k", "shingle").agg(F.count("*").alias("n"))
    texts = windows.select("w", "k").distinct()
    prefixes = texts.select("w", "k", F.expr(f"inline({shingles('w')})")).join(rarity, ["k", "shingle"]) \
        .groupBy("w", "k").agg(F.min_by(F.struct("shingle", "i"), F.struct("n", "shingle", "i")).alias("p")) \
        .select("w", "k", "p.shingle", F.col("p.i").alias("offset"))
    matches = held.join(prefixes, ["k", "shingle"]).withColumn("begin", F.expr("i - offset")) \
        .where("begin >= 0 AND begin + size(w) <= n_words").select("stretch", "begin", "w") \
        .join(distinct, "stretch").where("slice(words, begin + 1, size(w)) = w").select("stretch", "begin", "w").distinct()
    named = matches.join(windows.select("w", "item_id"), "w")
    results = materialize(named.groupBy("stretch").agg(
        F.array_sort(F.collect_set(F.struct("begin", F.expr("begin + size(w)").alias("end")))).alias("spans"),
        F.collect_set("item_id").alias("items")), "matched-stretches")

    # Words of a document inside any span: positions are counted once where spans or stretches overlap.
    hits = placed.select("row", "at", "stretch").join(results, "stretch")
    covered = F.expr("flatten(transform(spans, s -> sequence(at + s.begin, at + s.end - 1)))")
    per_doc = hits.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.array_distinct(covered))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return read.select("row", "doc", "n_words").join(per_doc, "row", "left").select(
        "doc.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.expr("array()")).alias("items"))


def contaminated() -> str:
    """SQL for the rule: at least one word in twenty lies inside a benchmark window."""
    return "n_hit > 0 AND 20 * n_hit >= n_words"


def find_document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether that contaminates it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_words(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "cast(size(items) AS long) AS n_items",
                            "sha2(array_join(items, ','), 256) AS items_sha256", f"({contaminated()}) AS contaminated")
