"""Structured Streaming jobs.

Each job reads a folder of Parquet files as a stream with the declared
schema, in any order and in any batches, and keeps a stored result current.
Progress lives in the query's checkpoint folder, so a stopped job restarts
where it left off: file sinks commit each batch exactly once, and batch
handlers write results that a replayed batch reproduces unchanged.

Aggregating jobs store what each batch adds, already summed up, and readers
add the batches together, so a batch costs as much as its own rows and late
rows simply add to their own group. Upserting jobs append what each batch
brings; readers choose the winner per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schema as S
from ..functions.dates import utc_day
from ..functions.text import fold
from ..operators import measures as M
from ..operators import profiles as PR
from ..operators import updates as U
from ..operators.cleaning import CLEANED_POSTINGS_SQL, clean_postings
from ..operators.vocabulary import INDUSTRY_VOCABULARY_SQL
from ..session import materialize
from ..sources.snapshots import AppendedTable, LoadedTable


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(stream_writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- appending

def clean_postings_stream(postings: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Clean postings as they arrive and append them to a Parquet table.

    The file sink records each committed batch in its metadata log, so
    readers of ``target`` never see a batch twice, even after a restart.
    """
    cleaned = clean_postings(postings)
    return _start(cleaned.writeStream.format("parquet").option("path", target), checkpoint, once)


KEYWORD_MATCHES = "search_id long, account string, keyword string, term string"


def keyword_matches_stream(searches: DataFrame, vocabulary: DataFrame, target: str, checkpoint: str,
                           once: bool = True) -> StreamingQuery:
    """Append (search_id, account, keyword, term) for each search and each term it finds.

    The vocabulary is fixed during the run. Its terms are indexed by every
    lower-cased substring, so a search needs one equi-join on its lower-cased
    keyword (stream-static join), not a substring test per term.
    """
    terms = vocabulary.select("term").where(F.col("term") != "")
    index = terms.select(
        "term", F.lower("term").alias("_hay"), F.length(F.lower("term")).alias("_n")).select(
        "term", "_hay", "_n", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_start")).select(
        "term", "_hay", "_n", "_start",
        F.explode(F.sequence(F.lit(1), F.col("_n") - F.col("_start") + 1)).alias("_len")).select(
        "term", F.expr("substring(_hay, _start, _len)").alias("_needle")).distinct()
    index = materialize(index, "term_index")  # built once, not in every batch
    typed = searches.where(F.col("keyword") != "").withColumn("_needle", F.lower("keyword"))
    matches = typed.join(index, "_needle").select("search_id", "account", "keyword", "term")
    return _start(matches.writeStream.format("parquet").option("path", target), checkpoint, once)


# ---------------------------------------------------------------- aggregating

CITY_TOTALS = "key string, city string, postings long, openings long"
DAILY_TOTALS = f"day date, {CITY_TOTALS}"


def _store_each_batch(table: LoadedTable, reduce: Callable[[DataFrame], DataFrame]):
    """A batch handler writing ``reduce(batch)`` under the batch's number; a replayed batch counts once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch_id, reduce(batch))
    return handle


def _city_totals(rows: DataFrame, by: list[str], key, postings, openings) -> DataFrame:
    return rows.groupBy(*by, key.alias("key")).agg(
        F.min("city").alias("city"), postings.cast("long").alias("postings"), F.coalesce(openings, F.lit(0)).cast("long").alias("openings"))


def merged_totals(stored: DataFrame, by: list[str]) -> DataFrame:
    """Postings and openings per city, and per column in ``by``, from the totals of all batches."""
    return _city_totals(stored, by, F.col("key"), F.sum("postings"), F.sum("openings")).drop("key")


def city_openings_stream(postings: DataFrame, table: LoadedTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store each batch's postings and openings per folded city; ``merged_totals`` adds them up."""
    def reduce(batch: DataFrame) -> DataFrame:
        return _city_totals(clean_postings(batch), [], fold("city"), F.count("*"), F.sum("headcount"))

    return _start(postings.writeStream.foreachBatch(_store_each_batch(table, reduce)), checkpoint, once)


def daily_new_postings_stream(postings: DataFrame, table: LoadedTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store each batch's postings and openings per UTC crawl day and folded city.

    No watermark: a late row is added to its own day whenever it arrives.
    """
    def reduce(batch: DataFrame) -> DataFrame:
        dated = clean_postings(batch).withColumn("day", utc_day("crawled_at"))
        return _city_totals(dated, ["day"], fold("city"), F.count("*"), F.sum("headcount"))

    return _start(postings.writeStream.foreachBatch(_store_each_batch(table, reduce)), checkpoint, once)


def postings_summary_stream(postings: DataFrame, table: LoadedTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store the summary of each batch's postings; ``merged_summary`` merges them.

    Any profession's report follows from the merged summary, never from the postings.
    """
    def reduce(batch: DataFrame) -> DataFrame:
        return M.postings_summary(clean_postings(batch))

    return _start(postings.writeStream.foreachBatch(_store_each_batch(table, reduce)), checkpoint, once)


def merged_summary(stored: DataFrame) -> DataFrame:
    """One postings summary from those of all batches."""
    return M.fold_measures(stored, ["industry_raw", "dimension", "key", "midpoint"])


# ---------------------------------------------------------------- upserting

def _append_each_batch(table: AppendedTable, reduce: Callable[[DataFrame], DataFrame]):
    """A batch handler appending ``reduce(batch)``; rows of a replayed batch are stored twice and win once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(reduce(batch))
    return handle


def profession_changes_stream(changes: DataFrame, logins: AppendedTable, checkpoint: str,
                              once: bool = True) -> StreamingQuery:
    """Store each batch's latest valid login per account.

    ``update_professions(accounts, logins.read())`` gives the current profiles,
    whatever the order in which logins arrived.
    """
    return _start(changes.writeStream.foreachBatch(_append_each_batch(logins, PR.last_logins)), checkpoint, once)


def signups_stream(signups: DataFrame, attempts: AppendedTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Store each batch's earliest sign-up per name.

    ``append_new_profiles(accounts, attempts.read())`` gives the profiles with
    accepted sign-ups, decided by (signed_at, signup_id), not by arrival.
    """
    return _start(signups.writeStream.foreachBatch(_append_each_batch(attempts, PR.first_attempts)), checkpoint, once)


def apply_updates_stream(updates: DataFrame, versions: AppendedTable, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Store each batch's re-fetches as cleaned versions; only they are parsed.

    ``current_versions(versions.read())`` gives the table with re-fetches
    applied: a late or repeated delivery loses to a newer stored version.
    """
    return _start(updates.writeStream.foreachBatch(_append_each_batch(versions, U.cleaned_refetches)), checkpoint, once)


SCHEMAS = {
    "job_postings": S.JOB_POSTINGS,
    "posting_updates": S.POSTING_UPDATES,
    "profession_changes": S.PROFESSION_CHANGES,
    "signups": S.SIGNUPS,
    "keyword_searches": S.KEYWORD_SEARCHES,
}


# ------------------------------------------------------------------ reference SQL
# DuckDB statements of the final stored results once the whole table arrived.

STREAM_CITY_OPENINGS_SQL = f"""
SELECT min(city) AS city, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings
FROM ({CLEANED_POSTINGS_SQL}) GROUP BY lower(rtrim(city))
"""

STREAM_KEYWORD_MATCHES_SQL = f"""
WITH v AS ({INDUSTRY_VOCABULARY_SQL})
SELECT s.search_id, s.account, s.keyword, v.term
FROM keyword_searches s JOIN v ON s.keyword <> '' AND contains(lower(v.term), lower(s.keyword))
"""
