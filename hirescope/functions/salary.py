"""Salary arithmetic on exact integers.

Averages and shares are rounded with integer formulas on decimals, so no
floating-point error can move a value across a rounding edge. Each helper
takes SQL expressions (usually column names) and returns one column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label units: 千 (thousand) below ten thousand yuan, 万 (ten thousand) above.
THOUSAND_UNIT = "千"
TEN_THOUSAND_UNIT = "万"


def idiv_sql(a: str, b: str) -> str:
    """floor(a / b) for a >= 0 and b > 0 as BIGINT, exact at any size: ``/`` would round to six places first."""
    return f"(CAST({a} AS DECIMAL(38,0)) div CAST({b} AS DECIMAL(38,0)))"


def div_half_up_sql(a: str, b: str) -> str:
    """a / b rounded half up, for a >= 0 and b > 0, as BIGINT."""
    return idiv_sql(f"(CAST({a} AS DECIMAL(38,0)) * 2 + CAST({b} AS DECIMAL(38,0)))",
                    f"(CAST({b} AS DECIMAL(38,0)) * 2)")


def avg_midpoint_sql(sum_s: str, rows: str) -> str:
    """Mean monthly midpoint in yuan, rounded half up; NULL when ``rows`` is 0.

    ``sum_s`` sums annual_min + annual_max over the rows, so the mean monthly
    midpoint is sum_s / (24 * rows).
    """
    return f"CASE WHEN {rows} > 0 THEN {div_half_up_sql(sum_s, f'({rows}) * 24')} END"


def avg_midpoint(sum_s: str, rows: str) -> Column:
    return F.expr(avg_midpoint_sql(sum_s, rows))


def percent_half_up(n: str, d: str) -> Column:
    """100 * n / d rounded half up to an integer; 0 when d is 0 or NULL."""
    return F.expr(f"CAST(CASE WHEN {d} > 0 THEN {div_half_up_sql(f'coalesce({n}, 0) * 100', d)} "
                  f"ELSE 0 END AS BIGINT)")


def percent_floor(n: str, d: str) -> Column:
    """floor(100 * n / d); 0 when d is 0 or NULL."""
    return F.expr(f"CAST(CASE WHEN {d} > 0 THEN {idiv_sql(f'coalesce({n}, 0) * 100', d)} ELSE 0 END AS BIGINT)")


def salary_label_sql(avg: str) -> str:
    """Short Chinese label of a monthly salary in yuan.

    Below 10,000 the unit is 千, otherwise 万; the value is rounded half up to
    one decimal of that unit, and the unit takes the place of the decimal
    point, with a trailing 0 dropped: 9800 -> 9千8, 12000 -> 1万2, 9950 -> 10千.
    """
    tenths = (f"(CASE WHEN {avg} < 10000 THEN {idiv_sql(f'{avg} + 50', '100')} "
              f"ELSE {idiv_sql(f'{avg} + 500', '1000')} END)")
    unit = f"CASE WHEN {avg} < 10000 THEN '{THOUSAND_UNIT}' ELSE '{TEN_THOUSAND_UNIT}' END"
    tail = f"CASE WHEN pmod({tenths}, 10) = 0 THEN '' ELSE CAST(pmod({tenths}, 10) AS STRING) END"
    return f"CASE WHEN {avg} IS NOT NULL THEN concat(CAST({idiv_sql(tenths, '10')} AS STRING), {unit}, {tail}) END"


def salary_label(avg: str) -> Column:
    return F.expr(salary_label_sql(avg))
