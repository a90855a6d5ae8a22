"""Near-duplicate documents by SimHash and tables of distances to pivots.

A fingerprint has 64 bits; two documents are linked when at most
``max_distance`` bits differ. Links are found among distinct fingerprints
only, so exact copies cost nothing however many there are.

The search rests on distances to fixed reference fingerprints, the pivots. By
the triangle inequality two fingerprints cannot be closer than the difference
of their distances to any pivot. Two kinds of pivots use this:

* Local pivots differ from zero only inside one of six blocks of the bits, so
  their distances describe that block. Three differing bits leave at least
  three blocks untouched: there, all distances agree. Each fingerprint is
  filed under every choice of three blocks, keyed by the distances to their
  pivots, and only fingerprints under one key are compared.
* Global pivots are random. Pairs whose distances to any of them differ by more
  than ``max_distance`` are discarded before the exact count of bits.

A key can hold many fingerprints: thousands of near copies of one text. Such
keys are dealt in chunks, and pairs of chunks are compared in separate tasks.
What leaves a comparison is not every pair but one link from each fingerprint
to the smallest it was found connected to, which keeps components whole.

Null and blank texts have fingerprint zero and link like any other. Repeated
rows and ids belong to one component. Null ids count only where no other id is
in the component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .components import component_roots

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
BLANKS = {c: " " for c in range(0x09, 0x0E)}
HASH_SEED = 42
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
GLOBAL_PIVOTS = 16
# Fingerprints of one key that meet in one comparison: chunks of about this many.
CHUNK = 1024


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of the text's word shingles, repeats included; 0 without words."""
    words = [w for w in (text or "").translate(LOWER | BLANKS).split(" ") if w]
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(" ".join(run), HASH_SEED) for run in runs], ">u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[begin:begin + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_column(text_column: str, shingle: int):
    """The fingerprint as a signed 64-bit column."""
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(text.as_py(), shingle) for text in texts], np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long")(text_column)


def local_pivots() -> list[np.ndarray]:
    """For each block, zero and every single bit of the block."""
    pivots, low = [], 0
    for bits in BLOCK_BITS:
        pivots.append(np.array([0, *(1 << b for b in range(low, low + bits))], np.uint64))
        low += bits
    return pivots


def pivot_keys(prints: np.ndarray) -> list[np.ndarray]:
    """For each choice of three blocks, one number that stands for the distances to their pivots.

    The distance to a single bit is one less or one more than that to zero, so
    a block's row of distances is written with one binary digit per pivot.
    """
    digits = []
    for pivots in local_pivots():
        to_zero = np.bitwise_count(prints ^ pivots[0]).astype(np.int16)
        rows = [(np.bitwise_count(prints ^ p).astype(np.int16) < to_zero).astype(np.int64) << i for i, p in enumerate(pivots[1:])]
        digits.append(np.sum(rows, axis=0))
    return [(np.int64(number) << np.int64(40)) | (digits[i] << np.int64(22)) | (digits[j] << np.int64(11)) | digits[k]
            for number, (i, j, k) in enumerate(combinations(range(len(BLOCK_BITS)), 3))]


def _file_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        for keys in pivot_keys(prints.view(np.uint64)):
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["fingerprint"]], ["key", "fingerprint"])


def connected_within(groups: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint the position of the first one of its group that it is connected to.

    ``groups`` is sorted. All groups are compared at once: every fingerprint
    with the next one of its group, then with the one after that, and so on.
    """
    pivots = np.random.default_rng(HASH_SEED).integers(0, 2 ** 64, GLOBAL_PIVOTS, np.uint64)
    distances = np.array([np.bitwise_count(prints ^ p) for p in pivots], np.int8)
    found, rest = [], np.arange(len(groups))
    for step in range(1, len(groups)):
        rest = rest[rest + step < len(groups)]
        rest = rest[groups[rest] == groups[rest + step]]
        if not len(rest):
            break
        near = rest
        for row in distances:
            near = near[np.abs(row[near] - row[near + step]) <= max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_distance]
        found.append(np.stack([near, near + step]))
    first = np.arange(len(groups))
    if found:
        left, right = np.concatenate(found, axis=1)
        while True:
            before = first.copy()
            least = np.minimum(first[left], first[right])
            np.minimum.at(first, left, least)
            np.minimum.at(first, right, least)
            first = first[first]
            if np.array_equal(first, before):
                break
    return first


def _links(max_distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole groups; the last group of a batch waits for the next batch."""
        held: list[np.ndarray] = [np.empty((3, 0), np.int64)]

        def compared(rows: np.ndarray) -> pa.RecordBatch:
            change = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            groups = np.concatenate([[0], np.cumsum(change)]) if rows.shape[1] else np.empty(0, np.int64)
            first = connected_within(groups, rows[2].view(np.uint64), max_distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][first[linked]])], ["a", "b"])

        for batch in batches:
            rows = np.array([batch[name].to_numpy() for name in ("key", "pair", "fingerprint")])
            if not rows.shape[1]:
                continue
            last = np.all(rows[:2] == rows[:2, -1:], axis=0)
            if last.all() and (held[-1].shape[1] == 0 or np.array_equal(held[-1][:2, -1], rows[:2, -1])):
                held.append(rows)
                continue
            whole = np.concatenate([*held, rows[:, ~last]], axis=1)
            held = [rows[:, last]]
            yield compared(np.ascontiguousarray(whole))
        yield compared(np.ascontiguousarray(np.concatenate(held, axis=1)))

    return links


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` of each other."""
    filed = materialize(prints.select("fingerprint").mapInArrow(_file_prints, "key long, fingerprint long"), "pivot-keys")
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # A chunk is a hash class of fingerprints; each pair of chunks, and each chunk alone, is a comparison.
    chunks = filed.join(shared, "key").withColumn("chunks", F.ceil(F.col("n") / CHUNK)) \
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")))
    dealt = chunks.select("key", "fingerprint", F.explode(F.expr(
        "transform(sequence(0L, chunks - 1), c -> least(c, own) * chunks + greatest(c, own))")).alias("pair"))
    return dealt.repartition("key", "pair").sortWithinPartitions("key", "pair", "fingerprint") \
        .mapInArrow(_links(max_distance), "a long, b long").distinct()


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint and component_id, the smallest id it is connected to."""
    if not 0 <= max_distance <= len(BLOCK_BITS) - 3:
        raise ValueError(f"max_distance must be between 0 and {len(BLOCK_BITS) - 3}")
    marked = materialize(docs.select(F.col(id_column).alias("id"), fingerprint_column(text_column, shingle).alias("fingerprint")),
                         "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(prints, max_distance), "a", "b")
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialize(rooted.join(components, "root").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def link_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return link_near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
