"""Jobs over the vocabulary, accounts, re-fetches, time and distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import distributions as X
from ..operators import history as H
from ..operators import imputation as IM
from ..operators import logins as L
from ..operators import profiles as PR
from ..operators import trends as TR
from ..operators import titles as TI
from ..operators import updates as U
from ..operators import vocabulary as V
from ..session import materialize
from ..sources.tables import read_table
from .common import cleaned_postings, raw_postings
from .reports import store

# Default instant of the point-in-time view.
AS_OF_DEFAULT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- vocabulary

def run_distinct_industry_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw industry text with its row count."""
    return V.distinct_industry_texts(raw_postings(spark, data_dir))


def stored_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, V.industry_vocabulary(raw_postings(spark, data_dir)), "industry_vocabulary")


def run_industry_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the vocabulary table."""
    return stored_vocabulary(spark, data_dir)


def run_search_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms found by each typed search keyword."""
    return V.search_vocabulary(stored_vocabulary(spark, data_dir), read_table(spark, data_dir, "keyword_searches"))


def run_keyword_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword: searches, distinct searchers and vocabulary terms found."""
    return V.keyword_search_hits(read_table(spark, data_dir, "keyword_searches"), stored_vocabulary(spark, data_dir))


def run_industry_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two industry terms are listed together."""
    return V.industry_cooccurrence(cleaned_postings(spark, data_dir))


def run_industry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected families of industry terms."""
    postings = cleaned_postings(spark, data_dir)
    return V.connected_terms(stored_vocabulary(spark, data_dir), V.industry_links(postings))


# ---------------------------------------------------------------- accounts

def run_append_new_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with accepted sign-ups added."""
    return PR.append_new_profiles(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "signups"))


def run_update_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with each account's latest valid login applied."""
    updated = PR.update_professions(read_table(spark, data_dir, "accounts"),
                                    read_table(spark, data_dir, "profession_changes"))
    return updated.select("account", "created_at", "profession")


def run_maintain_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new profiles snapshot to a new folder and return it."""
    snapshot = PR.maintain_profiles(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "signups"),
                                    read_table(spark, data_dir, "profession_changes"))
    return store(spark, snapshot, "profiles")


def run_popular_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professions ranked by how many accounts chose them."""
    return PR.popular_professions(read_table(spark, data_dir, "accounts"))


def run_resolve_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profession each login token's dashboard shows."""
    return PR.resolve_tokens(read_table(spark, data_dir, "accounts"))


# ---------------------------------------------------------------- re-fetches

def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_updates")


def run_searches_before_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which typed searches lead to which professions."""
    return L.searches_before_login(read_table(spark, data_dir, "keyword_searches"), read_table(spark, data_dir, "profession_changes"))


def run_new_since_last_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and openings for each account's profession since its last login."""
    return L.new_since_last_login(cleaned_postings(spark, data_dir), read_table(spark, data_dir, "accounts"),
                                  read_table(spark, data_dir, "profession_changes"))


def run_posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the history of every posting's texts."""
    return store(spark, H.posting_history(raw_postings(spark, data_dir), read_table(spark, data_dir, "posting_updates")), "posting_history")


def run_upsert_posting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upserted raw postings table and return it."""
    return store(spark, U.upsert_posting_updates(raw_postings(spark, data_dir), _updates(spark, data_dir)),
                 "postings_upserted")


def run_postings_as_of(spark: SparkSession, data_dir: str, t: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The raw postings as they stood at instant ``t``."""
    return U.postings_as_of(raw_postings(spark, data_dir), _updates(spark, data_dir), t)


def run_merge_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings with derived columns from their latest re-fetch."""
    return U.merge_cleaned(materialize(cleaned_postings(spark, data_dir), "cleaned"), _updates(spark, data_dir))


def run_update_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cleaned fields each re-fetch would change."""
    return U.update_field_changes(raw_postings(spark, data_dir), _updates(spark, data_dir))


# ---------------------------------------------------------------- time

def run_daily_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and openings per UTC crawl day and city."""
    return TR.daily_new_postings(cleaned_postings(spark, data_dir))


def run_weekly_profession_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and openings per requested profession and crawl week."""
    return TR.weekly_profession_openings(cleaned_postings(spark, data_dir), read_table(spark, data_dir, "professions"))


def run_weekly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly salary per requested profession and crawl week."""
    return TR.weekly_salary_trend(cleaned_postings(spark, data_dir), read_table(spark, data_dir, "professions"))


def run_keyword_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and searchers per keyword and week."""
    return TR.keyword_weekly_trend(read_table(spark, data_dir, "keyword_searches"))


# ---------------------------------------------------------------- distributions

def run_salary_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the monthly salary midpoint per city."""
    return X.salary_quantiles_by_city(cleaned_postings(spark, data_dir))


def run_distinct_titles_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct bare titles per first industry."""
    return X.distinct_titles_by_industry(cleaned_postings(spark, data_dir))


def run_heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty bare titles with the most openings."""
    return X.heavy_hitter_titles(cleaned_postings(spark, data_dir))


def run_salary_histogram_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed salaries per city in thousand-yuan buckets."""
    return X.salary_histogram_by_city(cleaned_postings(spark, data_dir))


def run_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings posted more than once under different keys."""
    return X.duplicate_listings(raw_postings(spark, data_dir))


# ---------------------------------------------------------------- open-ended

def run_salary_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted monthly salary of every posting without a parsed salary."""
    return IM.salary_imputation(cleaned_postings(spark, data_dir))


def run_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw titles grouped into clusters that mean the same job."""
    return TI.title_clusters(raw_postings(spark, data_dir), read_table(spark, data_dir, "title_jobs"))


def run_industry_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings, postings and average salary per family of industry terms."""
    postings = cleaned_postings(spark, data_dir)
    families = V.connected_terms(stored_vocabulary(spark, data_dir), V.industry_links(postings))
    return V.industry_family_report(postings, families)
