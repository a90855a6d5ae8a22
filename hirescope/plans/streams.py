"""Runnable incremental and streaming jobs over a folder of stored tables.

Each job reads its table in ``data_dir``, a file or a folder of files, as a
stream (a folder may keep receiving files), runs until everything
available is processed, and returns the stored result. ``folder`` holds what
the job stores, its progress included: a job given the same folder again goes
on where it stopped. By default each call takes a new folder of the shared
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators import dashboard as D
from ..operators import profiles as PR
from ..operators import updates as U
from ..operators.measures import SUMMARY_SCHEMA
from ..operators.vocabulary import industry_vocabulary
from ..session import fresh_folder, materialize
from ..sources.snapshots import AppendedTable, LoadedTable, read_if_stored
from ..sources.tables import read_table
from ..streaming import jobs as J
from .common import raw_postings


def incremental_clean(stored: AppendedTable, postings_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Bring the stored cleaned table up to date with a load of postings and re-fetches.

    Only postings that are new, or whose new version wins, are cleaned and
    appended. A run stopped at any point is run again: it finds what is missing.
    """
    stored.append(U.versions_to_store(stored.read(), postings_raw, updates))
    return U.current_versions(stored.read())


def compact_versions(stored: AppendedTable, root: str) -> AppendedTable:
    """A copy of the table under ``root`` without superseded versions, to read faster."""
    compacted = AppendedTable(stored.spark, root, stored.schema)
    compacted.append(U.current_versions(stored.read()))
    return compacted


def run_incremental_clean(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    stored = AppendedTable(spark, f"{folder or fresh_folder(spark, 'cleaned_versions')}/table", U.STORED_SCHEMA)
    return incremental_clean(stored, raw_postings(spark, data_dir), read_table(spark, data_dir, "posting_updates"))


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # A table is one file or a folder of files. A stream takes either when its path is a pattern, hence the braces.
    return J.read_stream(spark, f"{data_dir.rstrip('/')}/{{{table}.parquet}}", J.SCHEMAS[table])


def run_stream_clean_postings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_clean")
    J.clean_postings_stream(_stream(spark, data_dir, "job_postings"), f"{folder}/table",
                            f"{folder}/checkpoint").awaitTermination()
    return read_if_stored(spark, f"{folder}/table", S.CLEAN_POSTINGS)


def run_stream_city_openings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_city_openings")
    table = LoadedTable(spark, f"{folder}/table", J.CITY_TOTALS)
    J.city_openings_stream(_stream(spark, data_dir, "job_postings"), table, f"{folder}/checkpoint").awaitTermination()
    return J.merged_totals(table.read(), [])


def run_stream_daily_new_postings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_daily")
    table = LoadedTable(spark, f"{folder}/table", J.DAILY_TOTALS)
    J.daily_new_postings_stream(_stream(spark, data_dir, "job_postings"), table, f"{folder}/checkpoint").awaitTermination()
    return J.merged_totals(table.read(), ["day"])


def run_stream_profession_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_report")
    table = LoadedTable(spark, f"{folder}/table", SUMMARY_SCHEMA)
    J.postings_summary_stream(_stream(spark, data_dir, "job_postings"), table, f"{folder}/checkpoint").awaitTermination()
    # The report reads the summary several times: merge it once.
    summary = materialize(J.merged_summary(table.read()), "stream_summary")
    return D.profession_report_from_summary(summary, read_table(spark, data_dir, "professions"))


def run_stream_profession_changes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_logins")
    logins = AppendedTable(spark, f"{folder}/table", S.PROFESSION_CHANGES)
    J.profession_changes_stream(_stream(spark, data_dir, "profession_changes"), logins,
                                f"{folder}/checkpoint").awaitTermination()
    accounts = read_table(spark, data_dir, "accounts").select("account", "created_at", "profession")
    return PR.update_professions(accounts, logins.read())


def run_stream_signups(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_signups")
    attempts = AppendedTable(spark, f"{folder}/table", S.SIGNUPS)
    J.signups_stream(_stream(spark, data_dir, "signups"), attempts, f"{folder}/checkpoint").awaitTermination()
    return PR.append_new_profiles(read_table(spark, data_dir, "accounts"), attempts.read())


def run_stream_apply_updates(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stored postings first, as far as they are missing, then the stream of re-fetches."""
    folder = folder or fresh_folder(spark, "stream_upserts")
    versions = AppendedTable(spark, f"{folder}/table", U.STORED_SCHEMA)
    no_updates = spark.createDataFrame([], S.POSTING_UPDATES)
    versions.append(U.versions_to_store(versions.read(), raw_postings(spark, data_dir), no_updates))
    J.apply_updates_stream(_stream(spark, data_dir, "posting_updates"), versions,
                           f"{folder}/checkpoint").awaitTermination()
    return U.current_versions(versions.read())


def run_stream_keyword_matches(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream_keywords")
    vocabulary = materialize(industry_vocabulary(raw_postings(spark, data_dir)), "vocabulary")
    J.keyword_matches_stream(_stream(spark, data_dir, "keyword_searches"), vocabulary, f"{folder}/table",
                             f"{folder}/checkpoint").awaitTermination()
    return read_if_stored(spark, f"{folder}/table", J.KEYWORD_MATCHES)
