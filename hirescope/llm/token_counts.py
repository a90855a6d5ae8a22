"""Token counts with a cache of content digests.

Counting tokens costs far more than hashing text, and corpora are counted
again and again while most of their texts stay the same. Counts are therefore
stored under two digests: one of the tokenizer's definition and one of the
content. A run joins its digests to the stored counts, encodes each distinct
text that has no count yet once, and appends the new counts.

Null text counts as empty text. Rows keep their own identity: repeated rows
and repeated or null ids each get a count.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_folder

CACHE_SCHEMA = "tokenizer STRING, content BINARY, n_tokens BIGINT"
# Characters encoded per library call, which bounds the memory that encodings take.
CALL_CHARACTERS = 1 << 20


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizers`` JSON definition, kept for the life of the Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def text_slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive slices of whole texts with about ``CALL_CHARACTERS`` characters each; null is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= CALL_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _token_counter(definition):
    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(definition.value)
        for texts in batches:
            counts = [len(encoding) for part in text_slices(texts.to_pylist())
                      for encoding in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            yield pa.array(counts, pa.int64())

    return n_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, id_columns: list[str],
                 text_column: str = "text", token_limit: int = 512) -> DataFrame:
    """One row per document: ``id_columns``, n_bytes, n_tokens and over_limit (more than ``token_limit``).

    ``cache_dir`` is a Parquet folder on shared storage, created when missing.
    One run at a time may write to it; files of a run that died are used like
    any others.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    distinct = docs.select(digest.alias("content"), text.alias("_text")).groupBy("content").agg(F.first("_text").alias("_text"))
    misses = distinct.join(known.select("content"), "content", "left_anti")
    counter = _token_counter(spark.sparkContext.broadcast(definition))
    misses.select(F.lit(version).alias("tokenizer"), "content", counter("_text").alias("n_tokens")) \
        .write.mode("append").parquet(cache_dir)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    sized = docs.select(*id_columns, F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("_content"))
    return sized.join(counts.select(F.col("content").alias("_content"), "n_tokens"), "_content") \
        .select(*id_columns, "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit"))


def count_document_tokens(spark: SparkSession, data_dir: str, cache_dir: str | None = None,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level BPE vocabulary.

    Without a ``cache_dir`` the run starts from an empty cache of its own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json",
                        cache_dir or fresh_folder(spark, "token-counts"), ["doc_id"])
