"""Documents rearranged so that a model learns to fill in a missing middle.

A document is cut into prefix, middle and suffix, and these are written with a
marker each, the middle last:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle
    plain the text as it is

Cuts fall between units, by default single characters. One match of a repeated
group finds all units: the ``regex`` library keeps every repetition of a group,
so the match knows how many units there are and where each ends.

Where to cut and which form to take follow from a digest of the document's id,
so any run, on any machine and in any order, gives the same output.

Null texts count as empty. Empty texts, and texts that hold a marker, stay
plain, so the original can always be restored. Repeated ids get equal cuts for
equal texts; a null id is treated as an empty one.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percentages: documents that are rearranged, and those among them with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20
CHARACTER = "."
# Units that one match keeps, which bounds its memory; longer texts take several matches.
UNITS_PER_MATCH = 1 << 20
RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def unit_pattern(unit: str) -> regex.Pattern:
    """Matches a run of units; a character that no unit covers is a unit of its own."""
    either = unit if unit == CHARACTER else f"{unit}|{CHARACTER}"
    return regex.compile(f"(?s:({either})){{0,{UNITS_PER_MATCH}}}+")


def unit_ends(text: str, units: regex.Pattern) -> array:
    """Where each unit of the text ends."""
    ends = array("q", units.match(text).ends(1))
    while ends and ends[-1] < len(text):
        ends.extend(units.match(text, ends[-1]).ends(1))
    return ends


def rearrange(text: str | None, key: str | None, units: regex.Pattern, seed: int = 1) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix and of the middle, output) of one document."""
    text = text or ""
    ends = unit_ends(text, units)
    digest = sha256(f"{seed}:{key or ''}".encode()).hexdigest()
    first, second, shape, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or shape % 100 >= REARRANGED or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    begin, end = (ends[k - 1] if k else 0 for k in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    prefix, middle, suffix = PREFIX + text[:begin], MIDDLE + text[begin:end], SUFFIX + text[end:]
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return len(ends), form, begin, end - begin, output


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = CHARACTER, seed: int = 1,
                   output: str = "fim") -> DataFrame:
    """``docs`` with a struct column: n (units), form, prefix_chars, middle_chars and output.

    ``unit`` is a regular expression without groups. A column that already has
    the name ``output`` is replaced.
    """
    @F.arrow_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        units = unit_pattern(unit)
        for texts, keys in batches:
            rows = [rearrange(text.as_py(), key.as_py(), units, seed) for text, key in zip(texts, keys, strict=True)]
            columns = zip(*rows, strict=True) if rows else [()] * len(RESULT)
            yield pa.StructArray.from_arrays([pa.array(column, field.type) for column, field in zip(columns, RESULT, strict=True)],
                                             fields=list(RESULT))

    return docs.withColumn(output, rearranged(F.col(text_column), F.col(id_column).cast("string")))


def restored_text(output: str, form: str) -> str:
    """SQL for the original text of an output, from its form."""
    # No text with a marker is rearranged, so the markers cut the output into exactly its parts.
    parts = f"split({output}, '{PREFIX}|{SUFFIX}|{MIDDLE}')"
    return (f"CASE {form} WHEN 'psm' THEN concat({parts}[1], {parts}[3], {parts}[2])"
            f" WHEN 'spm' THEN concat({parts}[2], {parts}[3], {parts}[1]) ELSE {output} END")


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).selectExpr(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", "sha2(fim.output, 256) AS output_sha256",
        f"sha2({restored_text('fim.output', 'fim.form')}, 256) AS restored_sha256")
