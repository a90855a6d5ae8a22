"""Merged measures of cleaned postings, grouped by one dimension at a time.

Every profession metric is a sum, count or maximum over postings grouped by a
label (title, city, first industry, experience, company type or education),
and profession matching depends only on the raw industry text. Measures
grouped by (industry_raw, dimension, folded label[, salary midpoint]) can
therefore be merged into any profession's metrics without scanning the
postings again; that table is the postings summary.

Labels are folded (lower-cased, trailing spaces removed) and each group shows
its smallest original spelling. Grouping happens in two steps: first by the
exact label with numeric measures only, which Spark runs as a hash aggregate
with map-side partial aggregation, then by the folded label over the much
smaller result, where the string minimum is taken. The stored summary keeps nearly
as many groups as there are postings, and most labels have one spelling only, so
there the second step moves just the groups of labels with several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .cleaning import CLEANED_POSTINGS_SQL
from .keys import split_by_keys

DIMENSIONS = ("title", "city", "industry", "experience", "company_type", "education")

# The city dimension also keys on the salary midpoint, the sum of both annual
# bounds, so salary bands and averages per city follow from the summary.
MIDPOINT_DIMENSION = "city"

MEASURE_COLUMNS = ["name", "postings", "openings", "annual_max", "salary_rows"]
SUMMARY_COLUMNS = ["industry_raw", "dimension", "key", "midpoint", *MEASURE_COLUMNS]
SUMMARY_SCHEMA = ("industry_raw string, dimension string, key string, midpoint long, name string, postings long, openings long, "
                  "annual_max long, salary_rows long")


# annual_min + annual_max: 24 times the monthly salary midpoint.
MIDPOINT_SQL = "annual_min + annual_max"


def midpoint_sum():
    """annual_min + annual_max: 24 times the monthly salary midpoint."""
    return F.expr(MIDPOINT_SQL)


def measure_groups(postings: DataFrame, by: Sequence[str], dimensions: Sequence[str] = DIMENSIONS,
                   with_midpoint: bool = True) -> DataFrame:
    """Measures of cleaned postings grouped by ``by``, dimension, folded label and midpoint.

    Columns: *by, dimension, key, midpoint, name, postings, openings,
    annual_max, salary_rows. ``openings`` is 0 when every headcount is NULL;
    ``salary_rows`` counts postings with both annual bounds. Without
    ``with_midpoint`` the city dimension is not split by salary midpoint.
    """
    return fold_measures(_exact_groups(postings, by, dimensions, with_midpoint), [*by, "dimension", "key", "midpoint"])


def _exact_groups(postings: DataFrame, by: Sequence[str], dimensions: Sequence[str] = DIMENSIONS, with_midpoint: bool = True) -> DataFrame:
    """The first step: measures by exact label, with the folded label as ``key``."""
    by = list(by)

    def cell(d: str) -> str:
        split = with_midpoint and d == MIDPOINT_DIMENSION
        midpoint = MIDPOINT_SQL if split else "CAST(NULL AS BIGINT)"
        return f"named_struct('dimension', '{d}', 'value', `{d}`, 'midpoint', {midpoint})"

    cells = [cell(d) for d in dimensions]
    chosen = f"explode(array({', '.join(cells)}))" if len(cells) > 1 else cells[0]
    base = postings.selectExpr(*[f"`{c}`" for c in by], "headcount", "annual_max",
                               f"{MIDPOINT_SQL} AS _s", f"{chosen} AS _c")
    exact = base.selectExpr(*[f"`{c}`" for c in by], "headcount", "annual_max", "_s",
                            "_c.dimension AS dimension", "_c.value AS name", "_c.midpoint AS midpoint") \
        .groupBy(*by, "dimension", "name", "midpoint").agg(
            F.expr("count(1) AS postings"), F.expr("sum(headcount) AS openings"),
            F.expr("max(annual_max) AS annual_max"), F.expr("count(_s) AS salary_rows"))
    return exact.selectExpr("*", "lower(rtrim(name)) AS key")


def fold_measures(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge measure rows that share ``keys``; name is the smallest spelling."""
    return groups.groupBy(*keys).agg(
        F.expr("min(name) AS name"),
        F.expr("CAST(sum(postings) AS BIGINT) AS postings"),
        F.expr("CAST(coalesce(sum(openings), 0) AS BIGINT) AS openings"),
        F.expr("max(annual_max) AS annual_max"),
        F.expr("CAST(sum(salary_rows) AS BIGINT) AS salary_rows"),
    )


def postings_summary(postings: DataFrame) -> DataFrame:
    """The stored summary: measures by (industry_raw, dimension, key, midpoint).

    Rows with NULL industry_raw are kept, since city shares divide by all
    openings of a city.
    """
    exact = materialize(_exact_groups(postings, ["industry_raw"]), "exact-labels")
    spellings = exact.select("dimension", "key", "name").distinct().groupBy("dimension", "key").agg(F.count("*").alias("_spellings"))
    several, single = split_by_keys(exact, "key", materialize(spellings.where("_spellings > 1").select("key").distinct(), "respelled-labels"))
    folded = fold_measures(several, ["industry_raw", "dimension", "key", "midpoint"]).select(*SUMMARY_COLUMNS)
    return folded.unionByName(single.withColumn("openings", F.expr("coalesce(openings, 0L)")).select(*SUMMARY_COLUMNS))


def profession_facts(summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Summary rows merged per profession, from (profession, industry_raw) pairs."""
    return summary.join(pairs, "industry_raw").groupBy("profession", "dimension", "key", "midpoint").agg(
        F.min("name").alias("name"),
        F.sum("postings").cast("long").alias("postings"),
        F.coalesce(F.sum("openings"), F.lit(0)).cast("long").alias("openings"),
        F.max("annual_max").alias("annual_max"),
        F.sum("salary_rows").cast("long").alias("salary_rows"),
    ).select("profession", "dimension", "key", "midpoint", *MEASURE_COLUMNS)


def single_profession_facts(matching: DataFrame, p: str, dimensions: Sequence[str],
                            with_midpoint: bool = True) -> DataFrame:
    """Measures of one profession's matching postings, keyed by ``profession``."""
    return measure_groups(matching.withColumn("profession", F.lit(p)), ["profession"], dimensions,
                          with_midpoint)


# ------------------------------------------------------------------ reference SQL
# DuckDB statement of the postings summary over the stored tables.



def _summary_part(dimension: str) -> str:
    midpoint = "annual_min + annual_max" if dimension == MIDPOINT_DIMENSION else "CAST(NULL AS BIGINT)"
    return f"""
SELECT industry_raw, '{dimension}' AS dimension, lower(rtrim({dimension})) AS key, {midpoint} AS midpoint,
       min({dimension}) AS name, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(headcount), 0) AS BIGINT) AS openings, max(annual_max) AS annual_max,
       CAST(count(annual_min + annual_max) AS BIGINT) AS salary_rows
FROM postings GROUP BY industry_raw, lower(rtrim({dimension})), {midpoint}"""


def summary_sql(postings_sql: str) -> str:
    """DuckDB statement of the summary of the cleaned postings of ``postings_sql``."""
    return f"WITH postings AS ({postings_sql})" + " UNION ALL ".join(_summary_part(d) for d in DIMENSIONS)


POSTINGS_SUMMARY_SQL = summary_sql(CLEANED_POSTINGS_SQL)
