"""Inputs shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_postings
from ..sources.tables import read_table


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw postings."""
    return read_table(spark, data_dir, "job_postings")


def cleaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings computed on the fly from the raw table.

    Cleaning is a narrow projection, so it fuses into the scan stage and Spark
    prunes the derived columns a query does not use.
    """
    return clean_postings(raw_postings(spark, data_dir))

