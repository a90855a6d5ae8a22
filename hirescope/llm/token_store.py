"""Token ids on disk, entropy-coded for parallel reading.

A store is a Parquet folder. Each row is a segment of whole documents in
ascending id order and holds its document ids and lengths, one frequency table
and independent blocks. A block is coded with a range asymmetric numeral
system: ``LANES`` interleaved states share one stream of 32-bit words, which
numpy steps through all lanes at once. The stored states are the checkpoint
from which a reader decodes a block without any other, and a CRC-32 of its ids
tells damage. Spark writes and reads the rows, so a lost executor costs its
unfinished tasks only, and any storage that Spark reaches will do.

Null and empty texts hold only the end id. Rows with equal ids are stored one
after the other; null ids come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..session import fresh_folder
from .word_memory import word_encoder

PRECISION = 18  # frequencies of a table add up to 2 ** PRECISION
LOWEST = 1 << 31  # states stay in [LOWEST, LOWEST << 32)
LANES = 4096
BLOCK_TOKENS = 1 << 20
SEGMENT_TOKENS = 1 << 21

BLOCKS = pa.list_(pa.struct([("n_tokens", pa.int32()), ("crc32", pa.int64()), ("states", pa.binary()), ("words", pa.binary())]))


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1, adding up to ``2 ** PRECISION``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts, total = counts[symbols], 1 << PRECISION
    if len(symbols) > total:
        raise ValueError(f"A segment holds {len(symbols)} different ids; the table has room for {total}")
    scaled = 1 + (counts * ((total - len(symbols)) / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols.astype("<u4"), scaled.astype("<u4")


def encode_block(ranks: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes]:
    """Final states and words of a block; ``ranks`` are positions in the frequency table."""
    frequency = frequencies.astype(np.uint64)
    begins = np.cumsum(frequency) - frequency
    limit = frequency << np.uint64(63 - PRECISION)
    states, words = np.full(LANES, LOWEST, np.uint64), []
    for at in range((len(ranks) - 1) // LANES * LANES, -1, -LANES):  # a decoder meets the steps the other way round
        step = ranks[at:at + LANES]
        state, f = states[:len(step)], frequency[step]
        full = state >= limit[step]
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(32)
        high, low = np.divmod(state, f)
        state[:] = (high << np.uint64(PRECISION)) + low + begins[step]
    return states.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(n: int, states: bytes, words: bytes, frequencies: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` table positions of a block; ``slots`` gives the position for each share of the range."""
    frequency = frequencies.astype(np.uint64)
    begins = np.cumsum(frequency) - frequency
    lanes, stream, read = np.frombuffer(states, "<u8").astype(np.uint64), np.frombuffer(words, "<u4"), 0
    out = np.empty(n, np.int32)
    for at in range(0, n, LANES):
        state = lanes[:min(LANES, n - at)]
        share = state & np.uint64((1 << PRECISION) - 1)
        step = out[at:at + LANES] = slots[share]
        state[:] = frequency[step] * (state >> np.uint64(PRECISION)) + share - begins[step]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << np.uint64(32)) | stream[read:read + len(low)]
        read += len(low)
    return out


def pack_segment(documents: list[np.ndarray]) -> dict:
    """Table and blocks of a segment's documents."""
    ids = np.concatenate(documents)
    symbols, frequencies = frequency_table(ids)
    rank_of = np.zeros(symbols[-1] + 1, np.int32)
    rank_of[symbols] = np.arange(len(symbols), dtype=np.int32)
    ranks, blocks = rank_of[ids], []
    for at in range(0, len(ids), BLOCK_TOKENS):
        states, words = encode_block(ranks[at:at + BLOCK_TOKENS], frequencies)
        part = ids[at:at + BLOCK_TOKENS].astype("<u4")
        blocks.append({"n_tokens": len(part), "crc32": zlib.crc32(part.tobytes()), "states": states, "words": words})
    return {"symbols": symbols.tobytes(), "frequencies": frequencies.tobytes(), "blocks": blocks}


def unpack_segment(symbols: bytes, frequencies: bytes, blocks: list[dict]) -> np.ndarray:
    """All ids of a segment; a block that does not match its checksum is an error."""
    names, shares = np.frombuffer(symbols, "<u4"), np.frombuffer(frequencies, "<u4")
    slots = np.repeat(np.arange(len(names), dtype=np.int32), shares)
    parts = []
    for block in blocks:
        ids = names[decode_block(block["n_tokens"], block["states"], block["words"], shares, slots)]
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("A block of the token store is damaged")
        parts.append(ids)
    return np.concatenate(parts)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Tokenise ``docs`` and store the ids, ``end_id`` after each document, in ascending id order."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_type = docs.schema[id_column].dataType
    arrow_id = to_arrow_type(id_type)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        part, first, names, documents, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            packed = pack_segment(documents)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([size], pa.int64()),
                pa.array([names], pa.list_(arrow_id)), pa.array([[len(d) for d in documents]], pa.list_(pa.int32())),
                pa.array([packed["symbols"]], pa.binary()), pa.array([packed["frequencies"]], pa.binary()),
                pa.array([packed["blocks"]], BLOCKS),
            ], ["part", "first", "n_tokens", "ids", "lengths", "symbols", "frequencies", "blocks"])

        for batch in batches:
            for name, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                names.append(name)
                documents.append(np.append(encoder.encode(text.as_py()), encoder.id_type.type(end_id)))
                size += len(documents[-1])
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    first, names, documents, size = first + size, [], [], 0
        if documents:
            yield segment()

    # Equal ids keep a fixed order: by text.
    docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column) \
        .mapInArrow(segments, f"part int, first long, n_tokens long, ids array<{id_type.simpleString()}>,"
                    " lengths array<int>, symbols binary, frequencies binary,"
                    " blocks array<struct<n_tokens:int,crc32:bigint,states:binary,words:binary>>") \
        .write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Documents of a store: id, start (ids of all documents before it), n_tokens, and ids_crc32 of its ids."""
    stored = spark.read.parquet(path)
    # One row per written partition; their order is the order of the ids.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    offsets = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    id_type = stored.schema["ids"].dataType.elementType
    arrow_id = to_arrow_type(id_type)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = unpack_segment(segment["symbols"], segment["frequencies"], segment["blocks"])
                ends = np.cumsum(segment["lengths"])
                starts = ends - segment["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment["ids"], arrow_id), pa.array(starts + segment["_before"] + segment["first"], pa.int64()),
                    pa.array(segment["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                ], [id_column, "start", "n_tokens", "ids_crc32"])

    return stored.drop("n_tokens").join(F.broadcast(offsets), "part") \
        .mapInArrow(documents, f"{id_column} {id_type.simpleString()}, start long, n_tokens long, ids_crc32 long")


def store_document_tokens(spark: SparkSession, data_dir: str, path: str | None = None,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Store the word-level BPE ids of every document, end id 1 included, and read the store back."""
    target = path or fresh_folder(spark, "token-store")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_tokens(docs, target, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1)
    return read_tokens(spark, target)
