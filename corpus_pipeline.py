"""A corpus from raw documents to token ids.

Documents without a recognisable language go, boilerplate lines of each source
are cut, one document of each group of near duplicates stays, documents that
hold benchmark passages go, and what is left is encoded into pieces. Each stage
is stored and read again before the next, so a lost executor costs part of one
stage only.

Stages that drop documents store their input with a number for each row, so
repeated and null ids are told apart. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import decontamination, language_id, line_dedup, piece_transducer, simhash
from hirescope.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row (column _row).

    Numbers made while reading depend on how the files are split, which can
    differ from one scan to the next; stored ones stay with their rows.
    """
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _without(numbered: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents whose number is not in ``numbers`` (column _row)."""
    gone = materialize(numbers.select(F.col("_row").alias("_gone")), "dropped-rows")
    return numbered.join(gone, F.col("_row") == F.col("_gone"), "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language; those without any letter go."""
    prototypes = language_id.train_prototypes(docs)
    return language_id.identify_language(docs, prototypes, output="_language") \
        .where(F.col("_language.lang") != language_id.UNDETERMINED).drop("_language")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without the lines that are common in its source; edited copies stay whole for the next stage."""
    return line_dedup.drop_common_lines(docs, "source", max_loss=0.5) \
        .withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints are linked."""
    numbered = _numbered(docs)
    linked = simhash.link_near_duplicates(numbered, id_column="_row")
    return _without(numbered, linked.where("_row != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    numbered = _numbered(docs)
    found = decontamination.find_benchmark_words(numbered.select("_row", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(numbered, found.where(decontamination.contaminated()))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    return piece_transducer.encode_with_check(docs, piece_transducer.piece_model())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_boilerplate),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
