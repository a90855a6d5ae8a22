"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Position inside an n-gram is
marked by rotating the vector, the letters of an n-gram are bound by
multiplying their vectors, and a text is the sum of its n-grams. A language's
prototype is the sum over all its training texts; a document gets the language
whose prototype has the largest cosine with its own vector.

Training adds up one vector per language and task, so its result is as large
as languages x dimensions however large the corpus is. Null texts and texts
without letters get the language ``und`` and score 0. Documents are judged one
by one: repeated rows and ids get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
GRAM = 3
# Letters map to 97 symbols by code point; symbol 0 is any run of other characters.
SYMBOLS = 98
# N-grams gathered before they are bundled, which bounds memory.
HELD_GRAMS = 1 << 20
SEED = 20_240_229
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """Symbol of every code point; upper and lower case share one."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x30000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = 1 + ord(letter.lower()[0]) % (SYMBOLS - 1)
    return table


@lru_cache(maxsize=1)
def rotated_letters() -> list[np.ndarray]:
    """Letter vectors for each position of an n-gram, rotated by one more place per position."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return [np.roll(letters, GRAM - 1 - position, axis=1) for position in range(GRAM)]


def gram_codes(text: str | None) -> np.ndarray:
    """The text's letter n-grams as numbers in base ``SYMBOLS``, word edges included."""
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = letter_symbols()[points]
    symbols = symbols[np.r_[True, (symbols[1:] > 0) | (symbols[:-1] > 0)]]
    if len(symbols) < GRAM:
        return np.empty(0, np.int32)
    codes = symbols[:len(symbols) - GRAM + 1]
    for position in range(1, GRAM):
        codes = codes * SYMBOLS + symbols[position:len(symbols) - GRAM + 1 + position]
    return codes


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the vectors of distinct n-grams, each taken ``counts`` times."""
    total = np.zeros(DIMENSIONS)
    for begin in range(0, len(codes), 4096):
        rest, bound = codes[begin:begin + 4096], None
        for letters in reversed(rotated_letters()):
            rest, letter = np.divmod(rest, SYMBOLS)
            bound = letters[letter] if bound is None else bound * letters[letter]
        total += counts[begin:begin + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def _bundle_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def add_up() -> None:
        for lang, codes in held.items():
            sums[lang] = sums.get(lang, 0) + bundle(*np.unique(np.concatenate(codes), return_counts=True))
        held.clear()

    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
            codes = gram_codes(text.as_py())
            held.setdefault(lang, []).append(codes)
            size += len(codes)
            if size >= HELD_GRAMS:
                add_up()
                size = 0
    add_up()
    if sums:
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(sums), pa.string()),
            "bundle": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})


def train_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototype vector of each language in ``labelled`` (columns text and lang), from all its rows."""
    bundles = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang") \
        .mapInArrow(_bundle_languages, "lang string, bundle array<double>")
    totals = bundles.select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    prototypes: dict[str, np.ndarray] = {}
    for lang, position, total in totals.toLocalIterator():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[position] = total
    return {lang: vector / norm for lang, vector in sorted(prototypes.items()) if (norm := np.linalg.norm(vector))}


def predict_language(text: str | None, languages: list[str], prototypes: np.ndarray) -> tuple[str, float]:
    """The language with the largest cosine and that cosine, at least 0; ties go to the first name.

    Without any language to choose from, a text with letters gets an empty name.
    """
    codes = gram_codes(text)
    if not codes.any():
        return UNDETERMINED, 0.0
    if not languages:
        return "", 0.0
    vector = bundle(*np.unique(codes, return_counts=True))
    cosines = prototypes @ vector / (np.linalg.norm(vector) or 1.0)
    best = int(np.argmax(cosines))
    return languages[best], float(np.clip(cosines[best], 0.0, 1.0))


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_column: str = "text",
                      output: str = "language") -> DataFrame:
    """``docs`` with a struct column of the predicted language: lang, score."""
    languages = list(prototypes)
    shared = docs.sparkSession.sparkContext.broadcast(np.array([*prototypes.values()]).reshape(-1, DIMENSIONS))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [predict_language(text.as_py(), languages, shared.value) for text in texts]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return docs.withColumn(output, predict(text_column))


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    prototypes = train_prototypes(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify_language(docs.select("doc_id", "text"), prototypes) \
        .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                F.col("language.score").alias("score"))
