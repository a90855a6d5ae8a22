"""Declared schemas of the stored tables and of the cleaned postings."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TEXT_COLUMNS = [
    "title_raw",
    "industry_raw",
    "location_raw",
    "headcount_raw",
    "salary_raw",
    "company_type",
    "education",
    "experience",
]

JOB_POSTINGS = T.StructType(
    [T.StructField("posting_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("crawled_at", T.TimestampType())]
)

POSTING_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("posting_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SIGNUPS = T.StructType(
    [
        T.StructField("signup_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("signed_at", T.TimestampType()),
    ]
)

PROFESSION_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

KEYWORD_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("searched_at", T.TimestampType()),
    ]
)

PROFESSIONS = T.StructType([T.StructField("profession", T.StringType())])

CITY_COORDINATES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

TITLE_JOBS = T.StructType([T.StructField("title", T.StringType()), T.StructField("job", T.StringType())])

TABLES: dict[str, T.StructType] = {
    "job_postings": JOB_POSTINGS,
    "posting_updates": POSTING_UPDATES,
    "accounts": ACCOUNTS,
    "signups": SIGNUPS,
    "profession_changes": PROFESSION_CHANGES,
    "keyword_searches": KEYWORD_SEARCHES,
    "professions": PROFESSIONS,
    "city_coordinates": CITY_COORDINATES,
    "title_jobs": TITLE_JOBS,
}

# Columns that cleaning adds, in output order.
DERIVED_FIELDS = [
    T.StructField("headcount", T.IntegerType()),
    T.StructField("headcount_status", T.StringType()),
    T.StructField("annual_min", T.LongType()),
    T.StructField("annual_max", T.LongType()),
    T.StructField("salary_min", T.DecimalType(14, 2)),
    T.StructField("salary_max", T.DecimalType(14, 2)),
    T.StructField("salary_status", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("title", T.StringType()),
]
DERIVED_COLUMNS = [f.name for f in DERIVED_FIELDS]

CLEAN_POSTINGS = T.StructType(list(JOB_POSTINGS.fields) + DERIVED_FIELDS)
