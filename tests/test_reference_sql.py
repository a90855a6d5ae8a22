"""Every job with an exact answer agrees with its DuckDB reference statement."""

from __future__ import annotations

import pytest

from hirescope.operators import breakdowns as B
from hirescope.operators import cleaning as C
from hirescope.operators import dashboard as D
from hirescope.operators import distributions as X
from hirescope.operators import measures as M
from hirescope.operators import profiles as PR
from hirescope.operators import trends as TR
from hirescope.operators import updates as U
from hirescope.operators import vocabulary as V
from hirescope.plans import catalog, cleaning, reports
from hirescope.sources import sinks

from .support import assert_same_rows, duck

CASES = [
    (cleaning.run_read_postings, sinks.READ_POSTINGS_SQL),
    (cleaning.run_export_update_script, sinks.EXPORT_UPDATE_SCRIPT_SQL),
    (reports.run_postings_summary, M.POSTINGS_SUMMARY_SQL),
    (reports.run_profession_report, D.PROFESSION_REPORT_SQL),
    (reports.run_profession_report_all_terms, D.PROFESSION_REPORT_ALL_TERMS_SQL),
    (reports.run_profile_reports, D.PROFILE_REPORTS_SQL),
    (reports.run_geocode_cities, D.GEOCODE_CITIES_SQL),
    (reports.run_profession_matches, D.PROFESSION_MATCHES_SQL),
    (reports.run_city_profession_openings, D.CITY_PROFESSION_OPENINGS_SQL),
    (reports.run_profession_salary_summary, D.PROFESSION_SALARY_SUMMARY_SQL),
    (reports.run_city_salary_ranking, B.CITY_SALARY_RANKING_SQL),
    (reports.run_city_share_all_cities, B.CITY_SHARE_ALL_CITIES_SQL),
    (reports.run_top_titles_per_city, B.TOP_TITLES_PER_CITY_SQL),
    (reports.run_salary_by_experience, B.SALARY_BY_EXPERIENCE_SQL),
    (reports.run_openings_cube, B.OPENINGS_CUBE_SQL),
    (catalog.run_distinct_industry_texts, V.DISTINCT_INDUSTRY_TEXTS_SQL),
    (catalog.run_industry_vocabulary, V.INDUSTRY_VOCABULARY_SQL),
    (catalog.run_search_vocabulary, V.SEARCH_VOCABULARY_SQL),
    (catalog.run_keyword_search_hits, V.KEYWORD_SEARCH_HITS_SQL),
    (catalog.run_industry_cooccurrence, V.INDUSTRY_COOCCURRENCE_SQL),
    (catalog.run_append_new_profiles, PR.APPEND_NEW_PROFILES_SQL),
    (catalog.run_update_professions, PR.UPDATE_PROFESSIONS_SQL),
    (catalog.run_maintain_profiles, PR.MAINTAIN_PROFILES_SQL),
    (catalog.run_popular_professions, PR.POPULAR_PROFESSIONS_SQL),
    (catalog.run_resolve_tokens, PR.RESOLVE_TOKENS_SQL),
    (catalog.run_upsert_posting_updates, U.UPSERT_POSTING_UPDATES_SQL),
    (catalog.run_postings_as_of, U.POSTINGS_AS_OF_SQL),
    (catalog.run_merge_cleaned, U.MERGE_CLEANED_SQL),
    (catalog.run_update_field_changes, U.UPDATE_FIELD_CHANGES_SQL),
    (catalog.run_daily_new_postings, TR.DAILY_NEW_POSTINGS_SQL),
    (catalog.run_weekly_profession_openings, TR.WEEKLY_PROFESSION_OPENINGS_SQL),
    (catalog.run_keyword_weekly_trend, TR.KEYWORD_WEEKLY_TREND_SQL),
    (catalog.run_weekly_salary_trend, TR.WEEKLY_SALARY_TREND_SQL),
    (catalog.run_heavy_hitter_titles, X.HEAVY_HITTER_TITLES_SQL),
    (catalog.run_salary_histogram_by_city, X.SALARY_HISTOGRAM_BY_CITY_SQL),
    (catalog.run_duplicate_listings, X.DUPLICATE_LISTINGS_SQL),
    (cleaning.run_validate_postings, C.VALIDATE_POSTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__.removeprefix("run_") for job, _ in CASES])
def test_job_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)
