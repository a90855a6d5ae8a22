"""Distributions over all postings: salary quantiles and histograms, title counts,
heavy-hitter titles and repeated listings.

Quantiles and distinct counts use Spark's mergeable sketches (the
Greenwald-Khanna summary behind ``percentile_approx`` and HyperLogLog++
behind ``approx_count_distinct``): each task summarizes its rows and only
the small summaries are shuffled, so a city or industry with a third of all
rows costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.text import fold
from .measures import midpoint_sum
from .cleaning import CLEANED_POSTINGS_SQL

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _monthly_midpoint():
    return midpoint_sum().cast("double") / F.lit(24.0)


def _city_names(postings: DataFrame) -> DataFrame:
    exact = postings.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return exact.groupBy(fold("city").alias("_key")).agg(F.min("city").alias("city"))


def salary_quantiles_by_city(postings: DataFrame) -> DataFrame:
    """(city, salary_rows, p25, p50, p75) of the monthly midpoint of parsed salaries."""
    ok = postings.where((F.col("salary_status") == "ok") & F.col("city").isNotNull())
    sketch = ok.groupBy(fold("city").alias("_key")).agg(
        F.count(F.lit(1)).alias("salary_rows"),
        F.percentile_approx(_monthly_midpoint(), [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
    )
    return sketch.join(_city_names(ok), "_key").select(
        "city", "salary_rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def distinct_titles_by_industry(postings: DataFrame) -> DataFrame:
    """(industry, postings, distinct_titles): distinct folded titles per folded first industry, estimated."""
    known = postings.where(F.col("industry").isNotNull())
    exact = known.groupBy("industry", fold("title").alias("_title")).agg(F.count(F.lit(1)).alias("n"))
    return exact.groupBy(fold("industry").alias("_key")).agg(
        F.min("industry").alias("industry"),
        F.sum("n").cast("long").alias("postings"),
        F.approx_count_distinct("_title", DISTINCT_RSD).cast("long").alias("distinct_titles"),
    ).select("industry", "postings", "distinct_titles")


def heavy_hitter_titles(postings: DataFrame, k: int = 20) -> DataFrame:
    """(rank, title, openings): the ``k`` folded titles with the most openings.

    Openings per title are summed with map-side partial aggregation; the top
    ``k`` is then taken by a distributed top-k (each partition keeps ``k``
    rows), so the answer is exact. Only the ``k`` kept rows are numbered.
    """
    exact = postings.groupBy("title").agg(F.sum("headcount").alias("h"))
    folded = exact.groupBy(fold("title").alias("_key")).agg(
        F.min("title").alias("title"), F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"))
    order = [F.desc("openings"), F.asc_nulls_last("title")]
    top = folded.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "title", "openings")


def salary_histogram_by_city(postings: DataFrame) -> DataFrame:
    """(city, bucket, postings, openings): parsed salaries per city in thousand-yuan buckets."""
    ok = postings.where((F.col("salary_status") == "ok") & F.col("city").isNotNull())
    bucket = F.floor(midpoint_sum().cast("decimal(38,0)") / F.lit(24000)).cast("long")
    exact = ok.groupBy("city", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("headcount").alias("h"))
    return exact.groupBy(fold("city").alias("_key"), "bucket").agg(
        F.min("city").alias("city"),
        F.sum("n").cast("long").alias("postings"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"),
    ).select("city", "bucket", "postings", "openings")


def duplicate_listings(postings_raw: DataFrame) -> DataFrame:
    """(first_posting_id, copies, posting_ids, first_crawled_at) per group of two or more rows with identical raw text.

    NULL equals NULL; posting_id and crawled_at are ignored. ``posting_ids``
    lists every key of the group in ascending order, so its size grows with
    the group; :func:`duplicate_members` gives one row per key instead.
    """
    groups = postings_raw.groupBy(*S.RAW_TEXT_COLUMNS).agg(
        F.min("posting_id").alias("first_posting_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("posting_id")).alias("posting_ids"),
        F.min("crawled_at").alias("first_crawled_at"))
    return groups.where("copies >= 2").select("first_posting_id", "copies", "posting_ids", "first_crawled_at")


def duplicate_members(postings_raw: DataFrame) -> DataFrame:
    """(first_posting_id, posting_id): every row of every repeated listing, one row each.

    Counting is map-side, so a text repeated by a third of all rows is no hot spot.
    """
    groups = postings_raw.groupBy(*S.RAW_TEXT_COLUMNS).agg(
        F.min("posting_id").alias("first_posting_id"), F.count(F.lit(1)).alias("copies")).where("copies >= 2").alias("g")
    keyed = postings_raw.select(*S.RAW_TEXT_COLUMNS, "posting_id").alias("k")
    same_text = [F.col(f"k.{c}").eqNullSafe(F.col(f"g.{c}")) for c in S.RAW_TEXT_COLUMNS]
    return keyed.join(groups, same_text).select("g.first_posting_id", "k.posting_id")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables for the exact queries.


HEAVY_HITTER_TITLES_SQL = f"""
WITH g AS (SELECT min(title) AS title, coalesce(sum(headcount), 0) AS openings
           FROM ({CLEANED_POSTINGS_SQL}) GROUP BY lower(rtrim(title))),
r AS (SELECT row_number() OVER (ORDER BY openings DESC, title ASC NULLS LAST) AS rank, title, openings FROM g)
SELECT CAST(rank AS INTEGER) AS rank, title, CAST(openings AS BIGINT) AS openings FROM r WHERE rank <= 20
"""

SALARY_HISTOGRAM_BY_CITY_SQL = f"""
SELECT min(city) AS city, CAST((annual_min + annual_max) // 24000 AS BIGINT) AS bucket,
       CAST(count(*) AS BIGINT) AS postings, CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings
FROM ({CLEANED_POSTINGS_SQL}) WHERE salary_status = 'ok' AND city IS NOT NULL
GROUP BY lower(rtrim(city)), 2
"""

DUPLICATE_LISTINGS_SQL = """
SELECT min(posting_id) AS first_posting_id, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(posting_id)) AS posting_ids, min(crawled_at) AS first_crawled_at
FROM job_postings
GROUP BY title_raw, industry_raw, location_raw, headcount_raw, salary_raw, company_type, education, experience
HAVING count(*) >= 2
"""
