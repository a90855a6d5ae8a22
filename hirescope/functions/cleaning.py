"""Expressions that parse the raw posting text.

Each parser depends on its row alone and uses only built-in expressions, so
cleaning runs inside whole-stage code generation without a shuffle. A field
that cannot be parsed gives NULL and the status ``malformed`` instead of
failing the job.

The expressions are written as Spark SQL text: one expression is one call
into the JVM when a plan is built, and the parsed expression is the same as
the equivalent chain of column functions. Whole tables are parsed through
:func:`derived_stages`, which evaluates each regular expression once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK, DEFAULT, MALFORMED = "ok", "default", "malformed"

# Headcount text: 招 marks "hiring"; 人 is the counter word; 若干 means
# "several" and counts as 2.
HIRING_MARK = "招"
PERSON_WORD = "人"
SEVERAL_WORD = "若干"
SEVERAL_VALUE = "2"
HEADCOUNT_DIGITS = r"\A[0-9]{1,9}\z"

# Salary units and their factor to yuan per year:
# 万/月 ten thousand a month, 千/月 a thousand a month, 万/年 ten thousand a year.
SALARY_UNITS = {"万/月": 120000, "千/月": 12000, "万/年": 10000}
SALARY_AMOUNT = r"[0-9]{1,6}(?:\.[0-9]{1,3})?"
SALARY_PATTERN = (
    r"\A *(" + SALARY_AMOUNT + r") *- *(" + SALARY_AMOUNT + r") *(万/月|千/月|万/年) *\z"
)

# First industry ends before the first ASCII , / or (.
PRIMARY_INDUSTRY_PATTERN = r"\A[^,/(]*"
# Bare title ends before the first ASCII space, full-width （, ( / - . or +.
BARE_TITLE_PATTERN = r"\A[^ （(/.+-]*"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def monthly_sql(annual: str) -> str:
    """Yuan per month from yuan per year, rounded half up to cents."""
    return f"CAST(round(CAST({annual} AS DECIMAL(20,0)) / 12, 2) AS DECIMAL(14,2))"


def primary_industry_sql(raw: str = "industry_raw") -> str:
    return f"regexp_extract({raw}, {sql_string(PRIMARY_INDUSTRY_PATTERN)}, 0)"


def city_sql(raw: str = "location_raw") -> str:
    return f"substring_index({raw}, '-', 1)"


def bare_title_sql(raw: str = "title_raw") -> str:
    return f"regexp_extract({raw}, {sql_string(BARE_TITLE_PATTERN)}, 0)"


def derived_stages(prefix: str = "") -> list[dict[str, str]]:
    """The derived columns as three projections, each reading the previous one.

    The salary pattern and the headcount digits are evaluated once per row in
    the first projection; the second derives values and statuses from those
    pieces, the third the monthly bounds from the yearly ones. Spark keeps
    projections apart when merging them would evaluate an expensive
    expression twice, so each regular expression runs once per row. Names
    starting with ``_parse_`` are intermediate.
    """
    hc, sal = prefix + "headcount_raw", prefix + "salary_raw"
    pattern = sql_string(SALARY_PATTERN)
    digits = (f"trim(replace(replace(replace({hc}, {sql_string(HIRING_MARK)}, ''), "
              f"{sql_string(PERSON_WORD)}, ''), {sql_string(SEVERAL_WORD)}, {sql_string(SEVERAL_VALUE)}))")
    first = {
        "_parse_hc_null": f"{hc} IS NULL",
        "_parse_hc_mark": f"contains({hc}, {sql_string(HIRING_MARK)})",
        "_parse_hc_digits": digits,
        "_parse_sal_null": f"{sal} IS NULL",
        "_parse_sal_unit": "(" + " OR ".join(f"contains({sal}, {sql_string(u)})" for u in SALARY_UNITS) + ")",
        "_parse_sal_ok": f"({sal} RLIKE {pattern})",
        "_parse_sal_lo": f"regexp_extract({sal}, {pattern}, 1)",
        "_parse_sal_hi": f"regexp_extract({sal}, {pattern}, 2)",
        "_parse_sal_factor": ("CASE regexp_extract(" + sal + ", " + pattern + ", 3) "
                              + " ".join(f"WHEN {sql_string(u)} THEN {f}" for u, f in SALARY_UNITS.items())
                              + " END"),
        "industry": primary_industry_sql(prefix + "industry_raw"),
        "city": city_sql(prefix + "location_raw"),
        "title": bare_title_sql(prefix + "title_raw"),
    }
    is_number = f"(_parse_hc_digits RLIKE {sql_string(HEADCOUNT_DIGITS)})"
    matched = "_parse_sal_ok"

    def annual(piece: str) -> str:
        return (f"CAST(CASE WHEN _parse_sal_null THEN NULL WHEN NOT _parse_sal_unit THEN 0 "
                f"WHEN {matched} THEN CAST(CAST({piece} AS DECIMAL(9,3)) * _parse_sal_factor AS BIGINT) "
                f"END AS BIGINT)")

    second = {
        "_parse_hc_number": is_number,
        "annual_min": annual("_parse_sal_lo"),
        "annual_max": annual("_parse_sal_hi"),
        "salary_status": (f"CASE WHEN _parse_sal_null THEN '{MALFORMED}' WHEN NOT _parse_sal_unit THEN '{DEFAULT}' "
                          f"WHEN {matched} THEN '{OK}' ELSE '{MALFORMED}' END"),
    }
    third = {
        "headcount": ("CAST(CASE WHEN _parse_hc_null THEN NULL WHEN NOT _parse_hc_mark THEN 1 "
                      "WHEN _parse_hc_number THEN CAST(_parse_hc_digits AS INT) END AS INT)"),
        "headcount_status": (f"CASE WHEN _parse_hc_null THEN '{MALFORMED}' WHEN NOT _parse_hc_mark THEN '{DEFAULT}' "
                             f"WHEN _parse_hc_number THEN '{OK}' ELSE '{MALFORMED}' END"),
        "salary_min": monthly_sql("annual_min"),
        "salary_max": monthly_sql("annual_max"),
    }
    return [first, second, third]


def primary_industry_of(raw: str = "industry_raw") -> Column:
    return F.expr(primary_industry_sql(raw))


def city_of(raw: str = "location_raw") -> Column:
    return F.expr(city_sql(raw))


def bare_title_of(raw: str = "title_raw") -> Column:
    return F.expr(bare_title_sql(raw))
