"""Report jobs: the postings summary and the per-profession dashboard reports.

The summary is written once and read back, so every report branch reads the
small stored summary instead of re-scanning the postings, and the report is
written as a table for the dashboard to serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as D
from ..operators import measures as M
from ..operators.breakdowns import (city_salary_ranking, city_share_all_cities, openings_cube,
                                    salary_by_experience, top_titles_per_city)
from ..operators.metrics import DEFAULT_PROFESSION
from ..operators.vocabulary import industry_vocabulary
from ..session import fresh_folder
from ..sources.tables import read_table
from .common import cleaned_postings, raw_postings

P = DEFAULT_PROFESSION


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared storage and read it back."""
    target = fresh_folder(spark, name)
    df.write.parquet(target)
    return spark.read.parquet(target)


def stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, M.postings_summary(cleaned_postings(spark, data_dir)), "postings_summary")


def run_postings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the merged-measure summary of the cleaned postings."""
    return stored_summary(spark, data_dir)


def report_for(spark: SparkSession, data_dir: str, professions: DataFrame) -> DataFrame:
    summary = stored_summary(spark, data_dir)
    return store(spark, D.profession_report_from_summary(summary, professions), "profession_report")


def run_profession_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven metrics for every requested profession, written as a report table."""
    return report_for(spark, data_dir, read_table(spark, data_dir, "professions"))


def run_profession_report_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven metrics for every vocabulary term, written as a report table."""
    terms = industry_vocabulary(raw_postings(spark, data_dir)).selectExpr("term AS profession")
    return report_for(spark, data_dir, terms)


def run_report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report reshaped into chart-ready JSON series."""
    return D.report_series(run_profession_report(spark, data_dir))


def run_profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's report for the profession in its profile."""
    accounts = read_table(spark, data_dir, "accounts")
    chosen = accounts.selectExpr("profession").where("profession IS NOT NULL AND profession <> ''")
    return D.profile_reports(report_for(spark, data_dir, chosen), accounts)


def run_geocode_cities(spark: SparkSession, data_dir: str, p: str = P) -> DataFrame:
    """Average salary by major city for ``p`` with map coordinates."""
    avg = D.avg_salary_by_city(cleaned_postings(spark, data_dir), p)
    return D.geocode_cities(avg, read_table(spark, data_dir, "city_coordinates"))


def run_profession_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested profession paired with every posting it matches."""
    return D.profession_matches(raw_postings(spark, data_dir), read_table(spark, data_dir, "professions"))


def run_city_profession_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and openings for every requested profession in every city."""
    return D.city_profession_openings(cleaned_postings(spark, data_dir), read_table(spark, data_dir, "professions"))


def run_profession_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings and salary figures for every requested profession."""
    return D.profession_salary_summary(cleaned_postings(spark, data_dir), read_table(spark, data_dir, "professions"))


def run_city_salary_ranking(spark: SparkSession, data_dir: str, p: str = P) -> DataFrame:
    """Every city ranked by profession ``p``'s average monthly salary."""
    return city_salary_ranking(cleaned_postings(spark, data_dir), p)


def run_city_share_all_cities(spark: SparkSession, data_dir: str, p: str = P) -> DataFrame:
    """Profession ``p``'s share of every city's openings."""
    return city_share_all_cities(cleaned_postings(spark, data_dir), p)


def run_top_titles_per_city(spark: SparkSession, data_dir: str, p: str = P, k: int = 5) -> DataFrame:
    """Each city's ``k`` bare titles with the most openings for profession ``p``."""
    return top_titles_per_city(cleaned_postings(spark, data_dir), p, k)


def run_salary_by_experience(spark: SparkSession, data_dir: str, p: str = P) -> DataFrame:
    """Average monthly salary of profession ``p`` per experience label."""
    return salary_by_experience(cleaned_postings(spark, data_dir), p)


def run_openings_cube(spark: SparkSession, data_dir: str, p: str = P) -> DataFrame:
    """Openings of profession ``p`` by city and experience with all subtotals."""
    return openings_cube(cleaned_postings(spark, data_dir), p)
