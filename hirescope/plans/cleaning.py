"""Runnable cleaning jobs: parse raw postings, validate, store and export them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..functions.cleaning import city_of
from ..operators import cleaning as C
from ..session import fresh_folder
from ..sources import sinks
from ..sources.snapshots import read_if_stored
from ..sources.tables import read_postings, read_table, table_path
from .common import cleaned_postings, raw_postings

log = logging.getLogger(__name__)


def run_read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw postings with their declared schema, every row unchanged."""
    return read_postings(spark, table_path(data_dir, "job_postings"))


def run_parse_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings and parse status per posting."""
    return C.parse_headcount(raw_postings(spark, data_dir)).select(
        "posting_id", "headcount", "headcount_status")


def run_parse_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly and monthly salary bounds and parse status per posting."""
    return C.parse_salary(raw_postings(spark, data_dir)).select(
        "posting_id", "annual_min", "annual_max", "salary_min", "salary_max", "salary_status")


def run_primary_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """First industry per posting."""
    return C.primary_industry(raw_postings(spark, data_dir)).select("posting_id", "industry")


def run_extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City per posting."""
    return C.extract_city(raw_postings(spark, data_dir)).select("posting_id", "city")


def run_normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bare title per posting."""
    return C.normalize_title(raw_postings(spark, data_dir)).select("posting_id", "title")


def clean_and_store(spark: SparkSession, data_dir: str, target: str, strict: bool = False) -> DataFrame:
    """Clean the raw postings, write them as Parquet to ``target`` and read them back.

    In strict mode the first malformed headcount or salary fails the write
    job, and the output is not committed. The folder that such a run leaves
    holds no rows and may be used again; a target with rows is an error.
    """
    if not read_if_stored(spark, target, S.CLEAN_POSTINGS).isEmpty():
        raise FileExistsError(f"{target} already holds postings")
    C.clean_postings(raw_postings(spark, data_dir), strict=strict).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def run_clean_postings(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The whole cleaning job, writing to a new folder of the shared storage."""
    return clean_and_store(spark, data_dir, fresh_folder(spark, "clean_postings"), strict)


def run_validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of problem fields and return it."""
    target = fresh_folder(spark, "quarantine")
    C.validate_postings(raw_postings(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def run_cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and openings per headcount and salary parse status."""
    return C.cleaning_quality_report(cleaned_postings(spark, data_dir))


def run_write_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned postings partitioned by city and read them back."""
    target = fresh_folder(spark, "postings_by_city")
    raw = read_table(spark, data_dir, "job_postings")
    arranged = sinks.arrange_by_city(raw, city_of("location_raw"))
    sinks.write_postings(C.clean_postings(arranged), target, arranged=True)
    return sinks.read_stored_postings(spark, target)


def run_export_update_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the update script and return its statements with their keys."""
    postings = cleaned_postings(spark, data_dir)
    target = fresh_folder(spark, "update_script")
    log.info("%d statements written to %s", sinks.export_update_script(postings, target), target)
    return sinks.update_statements(postings)
