"""Finer views of a profession's postings than the dashboard's top-k charts.

All of them group the matching postings by folded labels (lower-cased,
trailing spaces removed; each group shows its smallest spelling) and reuse
the two-step grouping of :mod:`hirescope.operators.measures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.salary import avg_midpoint, percent_half_up, salary_label
from ..functions.text import fold
from . import measures as M
from .cleaning import CLEANED_POSTINGS_SQL
from .matching import filter_profession
from .metrics import DEFAULT_PROFESSION
from .ranking import with_position

P = DEFAULT_PROFESSION


def _salary_by(postings: DataFrame, column: str) -> DataFrame:
    """Per folded ``column``: name, openings, salary_rows and the rounded mean monthly midpoint."""
    s = M.midpoint_sum().cast("decimal(38,0)")
    exact = postings.groupBy(column).agg(
        F.sum("headcount").alias("h"), F.count(s).alias("rows"), F.sum(s).alias("s"))
    folded = exact.groupBy(fold(column).alias("_key")).agg(
        F.min(column).alias("name"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"),
        F.sum("rows").cast("long").alias("salary_rows"),
        F.sum("s").alias("_s"))
    return folded.withColumn("avg_salary", avg_midpoint("_s", "salary_rows"))


def city_salary_ranking(postings: DataFrame, p: str = P) -> DataFrame:
    """(rank, city, salary_rows, avg_salary, label): every city with parsed salaries, by average pay."""
    per_city = _salary_by(filter_profession(postings, p), "city").where(F.col("salary_rows") > 0)
    ranked = with_position(per_city, [F.desc("avg_salary"), F.asc_nulls_last("name")], "rank")
    return ranked.select("rank", F.col("name").alias("city"), "salary_rows", "avg_salary",
                         salary_label("avg_salary").alias("label"))


def salary_by_experience(postings: DataFrame, p: str = P) -> DataFrame:
    """(experience, openings, salary_rows, avg_salary) per folded experience label."""
    per_label = _salary_by(filter_profession(postings, p), "experience")
    return per_label.select(F.col("name").alias("experience"), "openings", "salary_rows", "avg_salary")


def city_share_all_cities(postings: DataFrame, p: str = P) -> DataFrame:
    """(city, n, d, pct, rest_pct): the profession's share of every city's openings.

    One pass: matching and total openings are conditional sums of the same
    aggregation, grouped first by exact city, then by folded city.
    """
    match = F.lower(F.col("industry_raw")).contains(F.lower(F.lit(p)))
    located = postings.where(F.col("city").isNotNull())
    exact = located.groupBy("city").agg(
        F.sum(F.when(match, F.col("headcount"))).alias("n"), F.sum("headcount").alias("d"))
    folded = exact.groupBy(fold("city").alias("_key")).agg(
        F.min("city").alias("city"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("d"))
    pct = percent_half_up("n", "d")
    return folded.where(F.col("d") > 0).select(
        "city", "n", "d", pct.alias("pct"), (F.lit(100) - pct).cast("long").alias("rest_pct"))


def top_titles_per_city(postings: DataFrame, p: str = P, k: int = 5) -> DataFrame:
    """(city, rank, title, openings): each city's top ``k`` folded titles for the profession."""
    matching = filter_profession(postings, p)
    exact = matching.groupBy("city", "title").agg(F.sum("headcount").alias("h"))
    pairs = exact.groupBy(fold("city").alias("_city"), fold("title").alias("_title")).agg(
        F.min("title").alias("title"), F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"))
    names = exact.groupBy(fold("city").alias("_name_key")).agg(F.min("city").alias("city"))
    w = Window.partitionBy("_city").orderBy(F.desc("openings"), F.asc_nulls_last("title"))
    top = pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(names, F.col("_city").eqNullSafe(F.col("_name_key"))).select(
        "city", "rank", "title", "openings")


def openings_cube(postings: DataFrame, p: str = P) -> DataFrame:
    """(level, city, experience, openings): openings by city and experience with all subtotals.

    level 0 is a (city, experience) pair, 1 a city total, 2 an experience total
    and 3 the grand total, which exists even when nothing matches. A real NULL
    label stays apart from a subtotal through ``level``.
    """
    matching = filter_profession(postings, p)
    exact = matching.groupBy("city", "experience").agg(F.sum("headcount").alias("h"))
    keyed = exact.select(fold("city").alias("_c"), fold("experience").alias("_e"), "city", "experience", "h")
    cube = keyed.cube("_c", "_e").agg(
        F.grouping_id().alias("level"), F.grouping("_c").alias("_gc"), F.grouping("_e").alias("_ge"),
        F.min("city").alias("city"), F.min("experience").alias("experience"), F.sum("h").alias("h"))
    none = F.lit(None).cast("string")
    subtotals = cube.where(F.col("level") < 3).select(
        "level",
        F.when(F.col("_gc") == 1, none).otherwise(F.col("city")).alias("city"),
        F.when(F.col("_ge") == 1, none).otherwise(F.col("experience")).alias("experience"),
        "h")
    # The grand total comes from a global aggregate, which has a row even when nothing matches.
    grand = matching.agg(F.sum("headcount").alias("h")).select(
        F.lit(3).alias("level"), none.alias("city"), none.alias("experience"), "h")
    return subtotals.unionByName(grand).select(
        F.col("level").cast("int"), "city", "experience", F.coalesce("h", F.lit(0)).cast("long").alias("openings"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements for the default profession 计算机 over the stored tables.


_MATCHED = f"""
postings AS ({CLEANED_POSTINGS_SQL}),
matched AS (SELECT * FROM postings WHERE contains(lower(industry_raw), lower('计算机')))
"""

_LABEL = """
CAST(tenths // 10 AS VARCHAR) || CASE WHEN avg_salary < 10000 THEN '千' ELSE '万' END
|| CASE WHEN tenths % 10 = 0 THEN '' ELSE CAST(tenths % 10 AS VARCHAR) END
"""

CITY_SALARY_RANKING_SQL = f"""
WITH {_MATCHED},
g AS (SELECT min(city) AS city, count(annual_min + annual_max) AS salary_rows,
             CAST(sum(annual_min + annual_max) AS HUGEINT) AS s
      FROM matched GROUP BY lower(rtrim(city))),
a AS (SELECT city, salary_rows, CAST((s + 12 * salary_rows) // (24 * salary_rows) AS BIGINT) AS avg_salary
      FROM g WHERE salary_rows > 0),
t AS (SELECT *, CASE WHEN avg_salary < 10000 THEN (avg_salary + 50) // 100
                     ELSE (avg_salary + 500) // 1000 END AS tenths FROM a)
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
       city, CAST(salary_rows AS BIGINT) AS salary_rows, avg_salary, {_LABEL} AS label
FROM t
"""

SALARY_BY_EXPERIENCE_SQL = f"""
WITH {_MATCHED}
SELECT min(experience) AS experience, CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings,
       CAST(count(annual_min + annual_max) AS BIGINT) AS salary_rows,
       CAST(CASE WHEN count(annual_min + annual_max) > 0
                 THEN (CAST(sum(annual_min + annual_max) AS HUGEINT) + 12 * count(annual_min + annual_max))
                      // (24 * count(annual_min + annual_max)) END AS BIGINT) AS avg_salary
FROM matched GROUP BY lower(rtrim(experience))
"""

CITY_SHARE_ALL_CITIES_SQL = f"""
WITH {_MATCHED},
g AS (SELECT min(city) AS city,
             coalesce(sum(CASE WHEN contains(lower(industry_raw), lower('计算机')) THEN headcount END), 0) AS n,
             coalesce(sum(headcount), 0) AS d
      FROM postings WHERE city IS NOT NULL GROUP BY lower(rtrim(city)))
SELECT city, CAST(n AS BIGINT) AS n, CAST(d AS BIGINT) AS d,
       CAST((200 * n + d) // (2 * d) AS BIGINT) AS pct, CAST(100 - (200 * n + d) // (2 * d) AS BIGINT) AS rest_pct
FROM g WHERE d > 0
"""

TOP_TITLES_PER_CITY_SQL = f"""
WITH {_MATCHED},
names AS (SELECT lower(rtrim(city)) AS ck, min(city) AS city FROM matched GROUP BY 1),
g AS (SELECT lower(rtrim(city)) AS ck, min(title) AS title, coalesce(sum(headcount), 0) AS openings
      FROM matched GROUP BY 1, lower(rtrim(title))),
r AS (SELECT *, row_number() OVER (PARTITION BY ck ORDER BY openings DESC, title ASC NULLS LAST) AS rank FROM g)
SELECT n.city, CAST(r.rank AS INTEGER) AS rank, r.title, CAST(r.openings AS BIGINT) AS openings
FROM r JOIN names n ON n.ck IS NOT DISTINCT FROM r.ck WHERE r.rank <= 5
"""

OPENINGS_CUBE_SQL = f"""
WITH {_MATCHED}
SELECT 0 AS level, min(city) AS city, min(experience) AS experience,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings
FROM matched GROUP BY lower(rtrim(city)), lower(rtrim(experience))
UNION ALL
SELECT 1, min(city), NULL, CAST(coalesce(sum(headcount), 0) AS BIGINT) FROM matched GROUP BY lower(rtrim(city))
UNION ALL
SELECT 2, NULL, min(experience), CAST(coalesce(sum(headcount), 0) AS BIGINT)
FROM matched GROUP BY lower(rtrim(experience))
UNION ALL
SELECT 3, NULL, NULL, CAST(coalesce(sum(headcount), 0) AS BIGINT) FROM matched
"""
