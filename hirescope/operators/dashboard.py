"""Dashboard operators over cleaned postings.

Single-profession operators filter the postings by profession first, so only
matching rows are aggregated. :func:`profession_report` computes every metric
for a whole table of professions from the postings summary and the
profession-to-industry-text matches, without a pass over the postings per
profession.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.salary import avg_midpoint, percent_half_up
from ..functions.text import fold
from ..session import materialize
from . import measures as M
from . import metrics as X
from .cleaning import CLEANED_POSTINGS_SQL
from .keys import split_by_keys
from .matching import filter_profession, match_texts

P = X.DEFAULT_PROFESSION


def _one_profession(postings: DataFrame, p: str) -> DataFrame:
    spark = postings.sparkSession
    return spark.range(1).select(F.lit(p).alias("profession"))


def _facts(postings: DataFrame, p: str, *dimensions: str, with_midpoint: bool = True) -> DataFrame:
    return M.single_profession_facts(filter_profession(postings, p), p, dimensions, with_midpoint)


def total_openings(postings: DataFrame, p: str = P) -> DataFrame:
    """(openings): sum of headcount over the profession's postings; 0 if none."""
    return filter_profession(postings, p).agg(
        F.coalesce(F.sum("headcount"), F.lit(0)).cast("long").alias("openings"))


def max_annual_salary(postings: DataFrame, p: str = P) -> DataFrame:
    """(annual_salary): greatest yearly upper bound among the profession's postings; 0 if none."""
    return filter_profession(postings, p).agg(
        F.coalesce(F.max("annual_max"), F.lit(0)).cast("long").alias("annual_salary"))


def _top(postings: DataFrame, p: str, metric: str, k: int | None) -> DataFrame:
    k = X.TOP_K[metric] if k is None else k
    dimension = X.RANKED_DIMENSIONS[metric]
    facts = _facts(postings, p, dimension, with_midpoint=False)
    return X.ranked(facts, dimension, k).select("rank", "name", "openings")


def top_titles(postings: DataFrame, p: str = P, k: int | None = None) -> DataFrame:
    """(rank, name, openings) of the bare titles with most openings."""
    return _top(postings, p, "top_titles", k)


def top_cities(postings: DataFrame, p: str = P, k: int | None = None) -> DataFrame:
    """(rank, name, openings) of the cities with most openings."""
    return _top(postings, p, "top_cities", k)


def top_industries(postings: DataFrame, p: str = P, k: int | None = None) -> DataFrame:
    """(rank, name, openings) of the first industries with most openings."""
    return _top(postings, p, "top_industries", k)


def top_experience(postings: DataFrame, p: str = P, k: int | None = None) -> DataFrame:
    """(rank, name, openings) of the experience labels with most openings."""
    return _top(postings, p, "top_experience", k)


def company_type_share(postings: DataFrame, p: str = P, k: int = 5) -> DataFrame:
    """(rank, name, openings, pct): leading company types and their share of the leaders."""
    facts = _facts(postings, p, "company_type")
    return X.company_types(facts, k).select("rank", "name", "openings", "pct")


def education_share(postings: DataFrame, p: str = P, k: int = 6) -> DataFrame:
    """(rank, name, openings, pct): leading education levels and their share of the leaders."""
    facts = _facts(postings, p, "education")
    return X.education_levels(facts, k).select("rank", "name", "openings", "pct")


def _city_measures(postings: DataFrame, p: str, cities=X.MAJOR_CITIES, band_cities=X.BAND_CITIES,
                   bands=X.SALARY_BANDS) -> DataFrame:
    return X.city_measures(_facts(postings, p, "city"), _one_profession(postings, p), cities, band_cities, bands)


def salary_bands_by_city(postings: DataFrame, p: str = P, cities=X.BAND_CITIES, bands=X.SALARY_BANDS) -> DataFrame:
    """(city, band_no, band, openings) on the full grid of ``cities`` x ``bands``.

    ``bands`` holds (band_no, label, lower bound included, upper bound
    excluded) of the monthly midpoint in yuan; bands may overlap.
    """
    measures = _city_measures(postings, p, band_cities=cities, bands=bands)
    return X.band_rows(measures, cities, bands).select("city", "band_no", "band", "openings")


def avg_salary_by_city(postings: DataFrame, p: str = P, cities=X.MAJOR_CITIES) -> DataFrame:
    """(city_no, city, avg_salary, label) for ``cities`` with salary rows, numbered in list order."""
    measures = _city_measures(postings, p, cities=cities)
    return X.avg_rows(measures, cities).select("city_no", "city", "avg_salary", "label")


def city_share(postings: DataFrame, p: str = P, cities=X.MAJOR_CITIES) -> DataFrame:
    """(city_no, city, pct, rest_pct): the profession's share of each major city's openings.

    One pass: the matching and the total openings of each major city are
    conditional sums of a single aggregation, which always returns one row.
    """
    city = fold("city")
    match = F.lower(F.col("industry_raw")).contains(F.lower(F.lit(p)))
    aggs = []
    for ci, name in enumerate(cities):
        here = city == name
        aggs.append(F.sum(F.when(here & match, F.col("headcount"))).alias(f"n_{ci}"))
        aggs.append(F.sum(F.when(here, F.col("headcount"))).alias(f"d_{ci}"))
    one = postings.where(city.isin(list(cities))).agg(*aggs)
    cells = [F.struct(F.lit(ci + 1).alias("city_no"), F.lit(name).alias("city"),
                      F.col(f"n_{ci}").alias("n"), F.col(f"d_{ci}").alias("d"))
             for ci, name in enumerate(cities)]
    rows = one.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    pct = percent_half_up("n", "d")
    return rows.select(F.col("city_no").cast("int").alias("city_no"), "city",
                       pct.alias("pct"), (F.lit(100) - pct).cast("long").alias("rest_pct"))


# ---------------------------------------------------------------- many professions

def distinct_professions(professions: DataFrame) -> DataFrame:
    return professions.select("profession").where(F.col("profession").isNotNull()).distinct()


def profession_pairs(summary: DataFrame, professions: DataFrame) -> DataFrame:
    """(profession, industry_raw): which distinct industry texts each profession matches."""
    texts = summary.select("industry_raw").where(F.col("industry_raw").isNotNull()).distinct()
    return match_texts(texts, "industry_raw", professions, "profession")


def report_measures(summary: DataFrame) -> DataFrame:
    """The summary with salary midpoints kept only where a metric reads them.

    Salary bands and averages concern the major cities only, so the city
    rows of other cities are merged over their midpoints, which shrinks what
    the profession join has to carry.
    """
    major = F.coalesce(F.col("key").isin(list(X.MAJOR_CITIES)), F.lit(False))
    keep = (F.col("dimension") != M.MIDPOINT_DIMENSION) | major
    kept = summary.where(keep)
    merged = M.fold_measures(summary.where(~keep).withColumn("midpoint", F.lit(None).cast("long")),
                             ["industry_raw", "dimension", "key", "midpoint"])
    return kept.unionByName(merged.select(*kept.columns))


def profession_report_from_summary(summary: DataFrame, professions: DataFrame) -> DataFrame:
    """All eleven metrics for every distinct profession, from the postings summary."""
    profs = distinct_professions(professions)
    pairs = materialize(profession_pairs(summary, profs), "profession-texts")
    # Only texts that a profession matches are moved to meet it.
    matched, _ = split_by_keys(summary, "industry_raw", materialize(pairs.select("industry_raw").distinct(), "matched-texts"))
    # Every metric reads the facts: compute them once.
    facts = materialize(M.profession_facts(report_measures(matched), pairs))
    return X.report(facts, profs, X.city_totals(summary))


def profession_report(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """All eleven metrics for every distinct profession of ``professions``."""
    return profession_report_from_summary(M.postings_summary(postings), professions)


def report_series(report: DataFrame) -> DataFrame:
    """(profession, metric, payload): each report group as chart-ready JSON.

    payload is {"names": [...], "values": [...]} in rank order. A group has at
    most ten rows, so collecting it into one array is bounded.
    """
    grouped = report.groupBy("profession", "metric").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "value"))).alias("items"))
    payload = F.to_json(F.struct(
        F.transform("items", lambda x: x["name"]).alias("names"),
        F.transform("items", lambda x: x["value"]).alias("values")))
    return grouped.select("profession", "metric", payload.alias("payload"))


def profile_reports(report: DataFrame, accounts: DataFrame) -> DataFrame:
    """(account, profession, metric, rank, name, value): each account's report.

    ``report`` must cover the accounts' professions; accounts with a NULL or
    empty profession get no rows.
    """
    chosen = accounts.select("account", "profession").where(
        F.col("profession").isNotNull() & (F.col("profession") != "")).distinct()
    return chosen.join(report, "profession").select("account", "profession", "metric", "rank", "name", "value")


def profession_matches(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """(profession, posting_id) for every distinct profession and each posting it matches."""
    texts = postings.select("industry_raw").where(F.col("industry_raw").isNotNull()).distinct()
    pairs = match_texts(texts, "industry_raw", distinct_professions(professions), "profession")
    return postings.select("posting_id", "industry_raw").join(pairs, "industry_raw").select(
        "profession", "posting_id")


def _multi_facts(postings: DataFrame, professions: DataFrame, with_midpoint: bool = True) -> DataFrame:
    summary = M.measure_groups(postings, ["industry_raw"], ["city"], with_midpoint)
    pairs = profession_pairs(summary, distinct_professions(professions))
    return M.profession_facts(summary, pairs)


def city_profession_openings(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """(profession, city, postings, openings) for every profession and folded city, uncut."""
    facts = _multi_facts(postings, professions, with_midpoint=False)
    return facts.groupBy("profession", "key").agg(
        F.min("name").alias("city"),
        F.sum("postings").cast("long").alias("postings"),
        F.sum("openings").cast("long").alias("openings"),
    ).select("profession", "city", "postings", "openings")


def profession_salary_summary(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """(profession, postings, openings, max_annual, salary_rows, avg_salary) per matching profession."""
    facts = _multi_facts(postings, professions)
    s = F.when(F.col("midpoint").isNotNull(), F.col("midpoint").cast("decimal(38,0)") * F.col("salary_rows"))
    per = facts.groupBy("profession").agg(
        F.sum("postings").cast("long").alias("postings"),
        F.sum("openings").cast("long").alias("openings"),
        F.coalesce(F.max("annual_max"), F.lit(0)).cast("long").alias("max_annual"),
        F.sum("salary_rows").cast("long").alias("salary_rows"),
        F.sum(s).alias("_s"))
    return per.select("profession", "postings", "openings", "max_annual", "salary_rows",
                      avg_midpoint("_s", "salary_rows").alias("avg_salary"))


def geocode_cities(avg_by_city: DataFrame, coordinates: DataFrame) -> DataFrame:
    """(city, avg_salary, label, lon, lat): cities with map coordinates; others dropped."""
    coords = coordinates.select("city", "lon", "lat")
    return avg_by_city.join(coords, "city").select("city", "avg_salary", "label", "lon", "lat")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements for the default profession 计算机 over the stored tables;
# they state what the single-profession operators return, and the tests
# compare the operators with them.



_MATCHED = f"""
postings AS ({CLEANED_POSTINGS_SQL}),
matched AS (SELECT * FROM postings WHERE contains(lower(industry_raw), lower('计算机')))
"""

FILTER_PROFESSION_SQL = f"WITH {_MATCHED} SELECT posting_id, industry_raw FROM matched"

WILDCARD_PROFESSION_SEARCH_SQL = """
SELECT posting_id, industry_raw FROM job_postings WHERE regexp_matches(industry_raw, '计算机.件.*服务', 'is')
"""

TOTAL_OPENINGS_SQL = f"WITH {_MATCHED} SELECT CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings FROM matched"

MAX_ANNUAL_SALARY_SQL = (
    f"WITH {_MATCHED} SELECT CAST(coalesce(max(annual_max), 0) AS BIGINT) AS annual_salary FROM matched")


def _top_sql(column: str, k: int) -> str:
    return f"""
WITH {_MATCHED},
groups AS (SELECT min({column}) AS name, coalesce(sum(headcount), 0) AS openings
           FROM matched GROUP BY lower(rtrim({column}))),
ranked AS (SELECT row_number() OVER (ORDER BY openings DESC, name ASC NULLS LAST) AS rank, name, openings
           FROM groups)
SELECT CAST(rank AS INTEGER) AS rank, name, CAST(openings AS BIGINT) AS openings FROM ranked WHERE rank <= {k}
"""


TOP_TITLES_SQL = _top_sql("title", 5)
TOP_CITIES_SQL = _top_sql("city", 7)
TOP_INDUSTRIES_SQL = _top_sql("industry", 7)
TOP_EXPERIENCE_SQL = _top_sql("experience", 5)

COMPANY_TYPE_SHARE_SQL = f"""
WITH {_MATCHED},
groups AS (SELECT min(company_type) AS name, coalesce(sum(headcount), 0) AS openings
           FROM matched WHERE rtrim(company_type) <> '' GROUP BY lower(rtrim(company_type))),
ranked AS (SELECT row_number() OVER (ORDER BY openings DESC, name ASC) AS rank, name, openings FROM groups),
kept AS (SELECT * FROM ranked WHERE rank <= 5)
SELECT CAST(rank AS INTEGER) AS rank, name, CAST(openings AS BIGINT) AS openings,
       CAST(CASE WHEN sum(openings) OVER () > 0 THEN (100 * openings) // sum(openings) OVER () ELSE 0 END
            AS BIGINT) AS pct
FROM kept
"""

EDUCATION_SHARE_SQL = f"""
WITH {_MATCHED},
groups AS (SELECT rtrim(education) AS value, coalesce(sum(headcount), 0) AS openings FROM matched
           WHERE rtrim(education) IN ('大专', '本科', '中专', '高中', '中技', '初中及以下', '硕士', '博士')
           GROUP BY rtrim(education)),
ranked AS (SELECT row_number() OVER (ORDER BY openings DESC, value ASC) AS rank, value, openings FROM groups),
kept AS (SELECT * FROM ranked WHERE rank <= 6)
SELECT CAST(rank AS INTEGER) AS rank, CASE WHEN value = '初中及以下' THEN '初中' ELSE value END AS name,
       CAST(openings AS BIGINT) AS openings,
       CAST(CASE WHEN sum(openings) OVER () > 0 THEN (100 * openings) // sum(openings) OVER () ELSE 0 END
            AS BIGINT) AS pct
FROM kept
"""

SALARY_BANDS_BY_CITY_SQL = f"""
WITH {_MATCHED},
grid AS (SELECT * FROM (VALUES ('北京', 0), ('上海', 1)) c(city, ci)
         CROSS JOIN (VALUES (1, '0.8-1万', 8000, 10000), (2, '1.5-2万', 15000, 20000),
                            (3, '1-1.5万', 10000, 15000), (4, '2-2.5万', 20000, 25000),
                            (5, '0.8-1.2万', 8000, 12000)) b(band_no, band, lo, hi))
SELECT g.city, CAST(g.band_no AS INTEGER) AS band_no, g.band,
       CAST(coalesce(sum(m.headcount), 0) AS BIGINT) AS openings
FROM grid g LEFT JOIN matched m
  ON lower(rtrim(m.city)) = g.city AND m.annual_min + m.annual_max >= 24 * g.lo
 AND m.annual_min + m.annual_max < 24 * g.hi
GROUP BY g.city, g.ci, g.band_no, g.band
"""

CITY_SHARE_SQL = f"""
WITH {_MATCHED},
cities AS (SELECT * FROM (VALUES (1, '北京'), (2, '上海'), (3, '广州'), (4, '深圳'), (5, '成都')) c(city_no, city)),
n AS (SELECT lower(rtrim(city)) AS city, sum(headcount) AS n FROM matched GROUP BY 1),
d AS (SELECT lower(rtrim(city)) AS city, sum(headcount) AS d FROM postings GROUP BY 1),
r AS (SELECT c.city_no, c.city,
             CASE WHEN d.d > 0 THEN (200 * coalesce(n.n, 0) + d.d) // (2 * d.d) ELSE 0 END AS pct
      FROM cities c LEFT JOIN n ON n.city = c.city LEFT JOIN d ON d.city = c.city)
SELECT CAST(city_no AS INTEGER) AS city_no, city, CAST(pct AS BIGINT) AS pct, CAST(100 - pct AS BIGINT) AS rest_pct
FROM r
"""

_AVG_LABEL = """
CASE WHEN avg_salary < 10000 THEN CAST((avg_salary + 50) // 100 AS BIGINT)
     ELSE CAST((avg_salary + 500) // 1000 AS BIGINT) END
"""

AVG_SALARY_BY_CITY_SQL = f"""
WITH {_MATCHED},
cities AS (SELECT * FROM (VALUES (1, '北京'), (2, '上海'), (3, '广州'), (4, '深圳'), (5, '成都')) c(city_no, city)),
s AS (SELECT lower(rtrim(city)) AS city, CAST(sum(annual_min + annual_max) AS HUGEINT) AS s,
             count(annual_min + annual_max) AS rows
      FROM matched GROUP BY 1),
a AS (SELECT c.city_no, c.city, CAST((s.s + 12 * s.rows) // (24 * s.rows) AS BIGINT) AS avg_salary
      FROM cities c JOIN s ON s.city = c.city WHERE s.rows > 0),
t AS (SELECT *, {_AVG_LABEL} AS tenths FROM a)
SELECT CAST(city_no AS INTEGER) AS city_no, city, avg_salary,
       CAST(tenths // 10 AS VARCHAR) || CASE WHEN avg_salary < 10000 THEN '千' ELSE '万' END
       || CASE WHEN tenths % 10 = 0 THEN '' ELSE CAST(tenths % 10 AS VARCHAR) END AS label
FROM t
"""


def report_sql(professions_sql: str, postings_sql: str = CLEANED_POSTINGS_SQL) -> str:
    """DuckDB statement of the eleven metrics for every profession of ``professions_sql``, over cleaned postings."""
    def top(metric: str, column: str, k: int) -> str:
        return f"""
SELECT profession, '{metric}' AS metric, rank, name, openings AS value FROM (
  SELECT profession, name, openings,
         row_number() OVER (PARTITION BY profession ORDER BY openings DESC, name ASC NULLS LAST) AS rank
  FROM (SELECT profession, min({column}) AS name, coalesce(sum(headcount), 0) AS openings
        FROM m GROUP BY profession, lower(rtrim({column})))) WHERE rank <= {k}"""

    def share(metric: str, filtered: str, name: str, key: str, k: int, shown: str) -> str:
        return f"""
SELECT profession, '{metric}' AS metric, rank, {shown} AS name,
       CASE WHEN sum(openings) OVER (PARTITION BY profession) > 0
            THEN (100 * openings) // sum(openings) OVER (PARTITION BY profession) ELSE 0 END AS value
FROM (SELECT * FROM (
        SELECT profession, name, openings,
               row_number() OVER (PARTITION BY profession ORDER BY openings DESC, name ASC) AS rank
        FROM (SELECT profession, {name} AS name, coalesce(sum(headcount), 0) AS openings
              FROM m WHERE {filtered} GROUP BY profession, {key}))
      WHERE rank <= {k})"""

    return f"""
WITH postings AS ({postings_sql}),
p AS (SELECT DISTINCT profession FROM ({professions_sql}) WHERE profession IS NOT NULL),
m AS (SELECT p.profession, c.* FROM p JOIN postings c ON contains(lower(c.industry_raw), lower(p.profession))),
cities AS (SELECT * FROM (VALUES (1, '北京'), (2, '上海'), (3, '广州'), (4, '深圳'), (5, '成都')) t(city_no, city)),
grid AS (SELECT * FROM (VALUES ('北京', 0), ('上海', 1)) c(city, ci)
         CROSS JOIN (VALUES (1, '0.8-1万', 8000, 10000), (2, '1.5-2万', 15000, 20000),
                            (3, '1-1.5万', 10000, 15000), (4, '2-2.5万', 20000, 25000),
                            (5, '0.8-1.2万', 8000, 12000)) b(band_no, band, lo, hi)),
d AS (SELECT lower(rtrim(city)) AS city, sum(headcount) AS d FROM postings GROUP BY 1),
n AS (SELECT profession, lower(rtrim(city)) AS city, sum(headcount) AS n,
             CAST(sum(annual_min + annual_max) AS HUGEINT) AS s, count(annual_min + annual_max) AS rows
      FROM m GROUP BY 1, 2),
parts AS (
  SELECT p.profession, 'total_openings' AS metric, 1 AS rank, '' AS name,
         coalesce((SELECT sum(headcount) FROM m WHERE m.profession = p.profession), 0) AS value FROM p
  UNION ALL
  SELECT p.profession, 'max_annual_salary', 1, '',
         coalesce((SELECT max(annual_max) FROM m WHERE m.profession = p.profession), 0) FROM p
  UNION ALL {top('top_titles', 'title', 5)}
  UNION ALL {top('top_cities', 'city', 7)}
  UNION ALL {top('top_industries', 'industry', 7)}
  UNION ALL {top('top_experience', 'experience', 5)}
  UNION ALL {share('company_type_share', "rtrim(company_type) <> ''", 'min(company_type)',
                   'lower(rtrim(company_type))', 5, 'name')}
  UNION ALL {share('education_share',
                   "rtrim(education) IN ('大专', '本科', '中专', '高中', '中技', '初中及以下', '硕士', '博士')",
                   'rtrim(education)', 'rtrim(education)', 6,
                   "CASE WHEN name = '初中及以下' THEN '初中' ELSE name END")}
  UNION ALL
  SELECT p.profession, 'salary_bands_by_city', g.ci * 5 + g.band_no, g.city || ':' || g.band,
         coalesce((SELECT sum(headcount) FROM m WHERE m.profession = p.profession
                   AND lower(rtrim(m.city)) = g.city AND m.annual_min + m.annual_max >= 24 * g.lo
                   AND m.annual_min + m.annual_max < 24 * g.hi), 0)
  FROM p CROSS JOIN grid g
  UNION ALL
  SELECT p.profession, 'city_share', c.city_no, c.city,
         CASE WHEN d.d > 0 THEN (200 * coalesce(n.n, 0) + d.d) // (2 * d.d) ELSE 0 END
  FROM p CROSS JOIN cities c LEFT JOIN n ON n.profession = p.profession AND n.city = c.city
  LEFT JOIN d ON d.city = c.city
  UNION ALL
  SELECT n.profession, 'avg_salary_by_city', c.city_no, c.city, (n.s + 12 * n.rows) // (24 * n.rows)
  FROM n JOIN cities c ON c.city = n.city WHERE n.rows > 0
)
SELECT profession, metric, CAST(rank AS INTEGER) AS rank, name, CAST(value AS BIGINT) AS value FROM parts
"""


PROFESSION_REPORT_SQL = report_sql("SELECT profession FROM professions")

VOCABULARY_TERMS_SQL = r"""
SELECT DISTINCT term FROM (
  SELECT unnest(regexp_split_to_array(industry_raw, '[/,，、（）()'']')) AS term
  FROM (SELECT DISTINCT industry_raw FROM job_postings WHERE industry_raw IS NOT NULL))
WHERE term <> ''
"""

PROFESSION_REPORT_ALL_TERMS_SQL = report_sql(f"SELECT term AS profession FROM ({VOCABULARY_TERMS_SQL})")

PROFILE_REPORTS_SQL = f"""
WITH chosen AS (SELECT DISTINCT account, profession FROM accounts WHERE profession IS NOT NULL AND profession <> ''),
report AS ({report_sql("SELECT profession FROM accounts WHERE profession IS NOT NULL AND profession <> ''")})
SELECT c.account, c.profession, r.metric, r.rank, r.name, r.value FROM chosen c JOIN report r USING (profession)
"""

GEOCODE_CITIES_SQL = f"""
SELECT a.city, a.avg_salary, a.label, g.lon, g.lat
FROM ({AVG_SALARY_BY_CITY_SQL}) a JOIN city_coordinates g ON g.city = a.city
"""

_MULTI = f"""
postings AS ({CLEANED_POSTINGS_SQL}),
p AS (SELECT DISTINCT profession FROM professions WHERE profession IS NOT NULL),
m AS (SELECT p.profession, c.* FROM p JOIN postings c ON contains(lower(c.industry_raw), lower(p.profession)))
"""

PROFESSION_MATCHES_SQL = f"WITH {_MULTI} SELECT profession, posting_id FROM m"

CITY_PROFESSION_OPENINGS_SQL = f"""
WITH {_MULTI}
SELECT profession, min(city) AS city, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings
FROM m GROUP BY profession, lower(rtrim(city))
"""

PROFESSION_SALARY_SUMMARY_SQL = f"""
WITH {_MULTI}
SELECT profession, CAST(count(*) AS BIGINT) AS postings, CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings,
       CAST(coalesce(max(annual_max), 0) AS BIGINT) AS max_annual,
       CAST(count(annual_min + annual_max) AS BIGINT) AS salary_rows,
       CAST(CASE WHEN count(annual_min + annual_max) > 0
                 THEN (CAST(sum(annual_min + annual_max) AS HUGEINT) + 12 * count(annual_min + annual_max))
                      // (24 * count(annual_min + annual_max)) END AS BIGINT) AS avg_salary
FROM m GROUP BY profession
"""
