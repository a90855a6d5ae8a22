"""Cleaning operators: raw posting text to typed columns.

Every operator adds columns with built-in expressions; none shuffles, drops or
deduplicates rows, and re-running one on its own output gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions import cleaning as C


def with_derived_columns(df: DataFrame, prefix: str = "", strict: bool = False) -> DataFrame:
    """``df`` with every derived column of cleaning, computed from ``prefix``-ed raw columns.

    Existing derived columns are replaced. The parse runs as three stacked
    projections so that each regular expression is evaluated once per row
    (see :func:`hirescope.functions.cleaning.derived_stages`). With
    ``strict`` the job fails at the first malformed headcount or salary.
    """
    out = df.drop(*[c for c in S.DERIVED_COLUMNS if c in df.columns])
    for stage in C.derived_stages(prefix):
        out = out.selectExpr("*", *[f"{sql} AS `{name}`" for name, sql in stage.items()])
    if strict:
        bad = f"headcount_status = '{C.MALFORMED}' OR salary_status = '{C.MALFORMED}'"
        message = "concat('malformed headcount or salary in posting ', CAST(posting_id AS STRING))"
        out = out.withColumn("headcount_status", F.expr(
            f"CASE WHEN {bad} THEN raise_error({message}) ELSE headcount_status END"))
    return out.drop(*[c for c in out.columns if c.startswith("_parse_")])


def parse_headcount(df: DataFrame) -> DataFrame:
    """Add ``headcount`` (openings) and ``headcount_status`` from ``headcount_raw``."""
    parsed = with_derived_columns(df)
    return parsed.select(*df.columns, "headcount", "headcount_status")


def parse_salary(df: DataFrame) -> DataFrame:
    """Add annual and monthly salary bounds and ``salary_status`` from ``salary_raw``."""
    parsed = with_derived_columns(df)
    return parsed.select(*df.columns, "annual_min", "annual_max", "salary_min", "salary_max", "salary_status")


def primary_industry(df: DataFrame) -> DataFrame:
    """Add ``industry``: the raw industry text up to its first ASCII , / or (."""
    return df.withColumn("industry", C.primary_industry_of("industry_raw"))


def extract_city(df: DataFrame) -> DataFrame:
    """Add ``city``: the location text up to its first '-'."""
    return df.withColumn("city", C.city_of("location_raw"))


def normalize_title(df: DataFrame) -> DataFrame:
    """Add ``title``: the raw title up to its first decoration character."""
    return df.withColumn("title", C.bare_title_of("title_raw"))


def clean_postings(postings_raw: DataFrame, strict: bool = False) -> DataFrame:
    """All derived columns, appended after the raw ones.

    With ``strict`` the job fails at the first malformed headcount or salary
    instead of keeping the row with NULL values.
    """
    keep = [c for c in postings_raw.columns if c not in S.DERIVED_COLUMNS]
    return with_derived_columns(postings_raw, strict=strict).select(*keep, *S.DERIVED_COLUMNS)


def validate_postings(postings_raw: DataFrame) -> DataFrame:
    """Problem rows: (posting_id, field, problem, raw) for missing or unparsable fields.

    ``missing`` means the raw text is NULL; ``malformed`` means headcount or
    salary text is present but cannot be parsed. One posting gives up to four
    rows; a posting without problems gives none. The rows come from one pass
    over the postings: each posting emits an array of its problems, exploded.
    """
    parsed = with_derived_columns(postings_raw)
    headcount_status, salary_status = F.col("headcount_status"), F.col("salary_status")

    def problem(field: str, raw_col: str, status: F.Column | None) -> F.Column:
        raw = F.col(raw_col)
        kind = F.when(raw.isNull(), F.lit("missing"))
        if status is not None:
            kind = kind.when(status == C.MALFORMED, F.lit("malformed"))
        return F.struct(F.lit(field).alias("field"), kind.alias("problem"), raw.alias("raw"))

    problems = F.array(
        problem("headcount", "headcount_raw", headcount_status),
        problem("salary", "salary_raw", salary_status),
        problem("industry", "industry_raw", None),
        problem("location", "location_raw", None),
    )
    found = F.filter(problems, lambda p: p["problem"].isNotNull())
    return (
        parsed.select("posting_id", F.explode(found).alias("p"))
        .select("posting_id", "p.field", "p.problem", "p.raw")
    )


def cleaning_quality_report(postings: DataFrame) -> DataFrame:
    """Postings and openings per (headcount_status, salary_status) of cleaned postings."""
    return postings.groupBy("headcount_status", "salary_status").agg(
        F.count(F.lit(1)).alias("postings"),
        F.coalesce(F.sum("headcount"), F.lit(0)).cast("long").alias("openings"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables that state what the cleaning
# operators return; the tests compare the operators with them.

_CLEANED_TEMPLATE = r"""
SELECT {keep},
       CAST(CASE WHEN headcount_raw IS NULL THEN NULL
                 WHEN NOT contains(headcount_raw, '招') THEN 1
                 WHEN regexp_matches(hc, '\A[0-9]{{1,9}}\z') THEN CAST(hc AS INTEGER) END AS INTEGER) AS headcount,
       CASE WHEN headcount_raw IS NULL THEN 'malformed'
            WHEN NOT contains(headcount_raw, '招') THEN 'default'
            WHEN regexp_matches(hc, '\A[0-9]{{1,9}}\z') THEN 'ok' ELSE 'malformed' END AS headcount_status,
       annual_min, annual_max,
       CAST(CAST((annual_min * 200 + 12) // 24 AS DECIMAL(18,0)) / 100 AS DECIMAL(14,2)) AS salary_min,
       CAST(CAST((annual_max * 200 + 12) // 24 AS DECIMAL(18,0)) / 100 AS DECIMAL(14,2)) AS salary_max,
       salary_status,
       regexp_extract(industry_raw, '\A[^,/(]*', 0) AS industry,
       split_part(location_raw, '-', 1) AS city,
       regexp_extract(title_raw, '\A[^ （(/.+-]*', 0) AS title
FROM (
  SELECT *,
         CASE WHEN salary_raw IS NULL THEN NULL WHEN NOT has_unit THEN 0
              WHEN sal_ok THEN CAST(CAST(regexp_extract(salary_raw, sal_pat, 1) AS DECIMAL(9,3)) * factor AS BIGINT)
         END AS annual_min,
         CASE WHEN salary_raw IS NULL THEN NULL WHEN NOT has_unit THEN 0
              WHEN sal_ok THEN CAST(CAST(regexp_extract(salary_raw, sal_pat, 2) AS DECIMAL(9,3)) * factor AS BIGINT)
         END AS annual_max,
         CASE WHEN salary_raw IS NULL THEN 'malformed' WHEN NOT has_unit THEN 'default'
              WHEN sal_ok THEN 'ok' ELSE 'malformed' END AS salary_status
  FROM (
    SELECT *,
           contains(salary_raw, '万/月') OR contains(salary_raw, '千/月') OR contains(salary_raw, '万/年') AS has_unit,
           regexp_matches(salary_raw, sal_pat) AS sal_ok,
           CASE regexp_extract(salary_raw, sal_pat, 3)
                WHEN '万/月' THEN 120000 WHEN '千/月' THEN 12000 WHEN '万/年' THEN 10000 END AS factor
    FROM (
      SELECT *,
             trim(replace(replace(replace(headcount_raw, '招', ''), '人', ''), '若干', '2')) AS hc,
             '\A *([0-9]{{1,6}}(?:\.[0-9]{{1,3}})?) *- *([0-9]{{1,6}}(?:\.[0-9]{{1,3}})?) *(万/月|千/月|万/年) *\z' AS sal_pat
      FROM {source}
    )
  )
)
"""

RAW_POSTING_COLUMNS = ("posting_id, title_raw, industry_raw, location_raw, headcount_raw, salary_raw, "
                       "company_type, education, experience, crawled_at")


def cleaned_sql(source: str = "job_postings", keep: str = RAW_POSTING_COLUMNS) -> str:
    """DuckDB statement of ``source`` with the columns ``keep`` and all derived columns."""
    return _CLEANED_TEMPLATE.format(source=source, keep=keep)


CLEANED_POSTINGS_SQL = cleaned_sql()

PARSE_HEADCOUNT_SQL = f"SELECT posting_id, headcount, headcount_status FROM ({CLEANED_POSTINGS_SQL})"

PARSE_SALARY_SQL = (
    "SELECT posting_id, annual_min, annual_max, salary_min, salary_max, salary_status "
    f"FROM ({CLEANED_POSTINGS_SQL})"
)

PRIMARY_INDUSTRY_SQL = f"SELECT posting_id, industry FROM ({CLEANED_POSTINGS_SQL})"

EXTRACT_CITY_SQL = f"SELECT posting_id, city FROM ({CLEANED_POSTINGS_SQL})"

NORMALIZE_TITLE_SQL = f"SELECT posting_id, title FROM ({CLEANED_POSTINGS_SQL})"

VALIDATE_POSTINGS_SQL = f"""
WITH c AS ({CLEANED_POSTINGS_SQL})
SELECT posting_id, 'headcount' AS field,
       CASE WHEN headcount_raw IS NULL THEN 'missing' ELSE 'malformed' END AS problem, headcount_raw AS raw
FROM c WHERE headcount_status = 'malformed'
UNION ALL
SELECT posting_id, 'salary', CASE WHEN salary_raw IS NULL THEN 'missing' ELSE 'malformed' END, salary_raw
FROM c WHERE salary_status = 'malformed'
UNION ALL
SELECT posting_id, 'industry', 'missing', industry_raw FROM c WHERE industry_raw IS NULL
UNION ALL
SELECT posting_id, 'location', 'missing', location_raw FROM c WHERE location_raw IS NULL
"""

CLEANING_QUALITY_REPORT_SQL = f"""
SELECT headcount_status, salary_status, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings
FROM ({CLEANED_POSTINGS_SQL})
GROUP BY headcount_status, salary_status
"""
