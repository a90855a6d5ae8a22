"""Counts over time: postings per crawl day, openings per week, searches per week.

Late rows are counted on the day or week of their own timestamp, so the
result is the same whatever order the rows were stored in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_day, utc_week
from ..functions.salary import avg_midpoint
from ..functions.text import fold
from .matching import match_texts
from .cleaning import CLEANED_POSTINGS_SQL


def daily_new_postings(postings: DataFrame) -> DataFrame:
    """(day, city, postings, openings) per UTC crawl day and folded city."""
    exact = postings.groupBy(utc_day("crawled_at").alias("day"), F.col("city")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("headcount").alias("h"))
    return exact.groupBy("day", fold("city").alias("_key")).agg(
        F.min("city").alias("city"),
        F.sum("n").cast("long").alias("postings"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"),
    ).select("day", "city", "postings", "openings")


def weekly_profession_openings(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """(profession, week, postings, openings) per distinct profession and crawl week.

    Postings are reduced to (industry text, week) first, then matched to
    professions through the distinct industry texts.
    """
    weekly = postings.where(F.col("industry_raw").isNotNull()).groupBy(
        "industry_raw", utc_week("crawled_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("headcount").alias("h"))
    texts = weekly.select("industry_raw").distinct()
    pairs = match_texts(texts, "industry_raw", professions, "profession")
    return weekly.join(pairs, "industry_raw").groupBy("profession", "week").agg(
        F.sum("n").cast("long").alias("postings"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"),
    )


def weekly_salary_trend(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """(profession, week, salary_rows, avg_salary): mean monthly salary midpoint per crawl week.

    Only postings with both annual bounds count; the mean is unweighted and
    rounded half up to a yuan, as on the dashboard. Postings are reduced to
    (industry text, week) before they are matched to professions.
    """
    s = (F.col("annual_min") + F.col("annual_max")).cast("decimal(38,0)")
    weekly = postings.where(F.col("industry_raw").isNotNull() & s.isNotNull()).groupBy(
        "industry_raw", utc_week("crawled_at").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(s).alias("s"))
    pairs = match_texts(weekly.select("industry_raw").distinct(), "industry_raw", professions, "profession")
    per = weekly.join(pairs, "industry_raw").groupBy("profession", "week").agg(
        F.sum("n").cast("long").alias("salary_rows"), F.sum("s").alias("_s"))
    return per.select("profession", "week", "salary_rows", avg_midpoint("_s", "salary_rows").alias("avg_salary"))


def keyword_weekly_trend(searches: DataFrame) -> DataFrame:
    """(keyword, week, searches, searchers) per exact keyword and UTC week of searched_at."""
    return searches.groupBy("keyword", utc_week("searched_at").alias("week")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("account").alias("searchers"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables; days and weeks are UTC.



def _utc_day_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER))"


def _utc_week_sql(ts: str) -> str:
    day = f"CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER)"
    return f"(DATE '1970-01-01' + ({day} - (({day} + 3) % 7 + 7) % 7))"


DAILY_NEW_POSTINGS_SQL = f"""
SELECT {_utc_day_sql('crawled_at')} AS day, min(city) AS city, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings
FROM ({CLEANED_POSTINGS_SQL}) GROUP BY 1, lower(rtrim(city))
"""

WEEKLY_PROFESSION_OPENINGS_SQL = f"""
WITH postings AS ({CLEANED_POSTINGS_SQL}),
p AS (SELECT DISTINCT profession FROM professions WHERE profession IS NOT NULL)
SELECT p.profession, {_utc_week_sql('c.crawled_at')} AS week, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(c.headcount), 0) AS BIGINT) AS openings
FROM p JOIN postings c ON contains(lower(c.industry_raw), lower(p.profession))
GROUP BY 1, 2
"""

WEEKLY_SALARY_TREND_SQL = f"""
WITH postings AS ({CLEANED_POSTINGS_SQL}),
p AS (SELECT DISTINCT profession FROM professions WHERE profession IS NOT NULL)
SELECT p.profession, {_utc_week_sql('c.crawled_at')} AS week, CAST(count(*) AS BIGINT) AS salary_rows,
       CAST((CAST(sum(c.annual_min + c.annual_max) AS HUGEINT) + 12 * count(*)) // (24 * count(*)) AS BIGINT)
         AS avg_salary
FROM p JOIN postings c ON contains(lower(c.industry_raw), lower(p.profession))
WHERE c.annual_min + c.annual_max IS NOT NULL
GROUP BY 1, 2
"""

KEYWORD_WEEKLY_TREND_SQL = f"""
SELECT keyword, {_utc_week_sql('searched_at')} AS week, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(DISTINCT account) AS BIGINT) AS searchers
FROM keyword_searches GROUP BY 1, 2
"""
