"""Properties: parsers against a plain-Python statement of the rules, and plan shape."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirescope import schema as S
from hirescope.operators import cleaning as C
from hirescope.operators import dashboard as D
from hirescope.plans.common import cleaned_postings

UNITS = {"万/月": 120000, "千/月": 12000, "万/年": 10000}
AMOUNT = r"[0-9]{1,6}(?:\.[0-9]{1,3})?"
SALARY = re.compile(rf" *({AMOUNT}) *- *({AMOUNT}) *(万/月|千/月|万/年) *")


def headcount_rule(raw):
    if raw is None:
        return None, "malformed"
    if "招" not in raw:
        return 1, "default"
    digits = raw.replace("招", "").replace("人", "").replace("若干", "2").strip(" ")
    if re.fullmatch(r"[0-9]{1,9}", digits):
        return int(digits), "ok"
    return None, "malformed"


def salary_rule(raw):
    if raw is None:
        return None, None, None, None, "malformed"
    if not any(u in raw for u in UNITS):
        return 0, 0, Decimal("0.00"), Decimal("0.00"), "default"
    m = SALARY.fullmatch(raw)
    if not m:
        return None, None, None, None, "malformed"
    lo, hi = (int(Decimal(g) * UNITS[m.group(3)]) for g in m.group(1, 2))

    def monthly(a):
        return (Decimal(a) / 12).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    return lo, hi, monthly(lo), monthly(hi), "ok"


pieces = st.sampled_from(["招", "人", "若干", "1", "2", "9", "0", " ", "-", ".", "３", "发布", "\n", "x"])
headcount_text = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))
number = st.from_regex(r"\A[0-9]{1,7}(\.[0-9]{1,4})?\Z")
spaces = st.sampled_from(["", " ", "  "])
unit = st.sampled_from(["万/月", "千/月", "万/年", "元/天", "万以上/月", ""])
salary_text = st.one_of(
    st.none(),
    st.tuples(spaces, number, spaces, st.sampled_from(["-", "~", "--"]), spaces, number, spaces, unit, spaces)
    .map("".join),
    st.lists(st.sampled_from(["1", "-", "万/月", "千", ".", " ", "面议", "１"]), max_size=6).map("".join),
)


def frame(spark, values, column):
    rows = [(i, *[v if c == column else None for c in S.RAW_TEXT_COLUMNS]) for i, v in enumerate(values)]
    schema = "posting_id long, " + ", ".join(f"{c} string" for c in S.RAW_TEXT_COLUMNS)
    return spark.createDataFrame(rows, schema)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(headcount_text, min_size=50, max_size=200))
def test_headcount_parser_follows_the_rule(spark, values):
    got = C.parse_headcount(frame(spark, values, "headcount_raw")).orderBy("posting_id").collect()
    assert [(r.headcount, r.headcount_status) for r in got] == [headcount_rule(v) for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(salary_text, min_size=50, max_size=200))
def test_salary_parser_follows_the_rule(spark, values):
    got = C.parse_salary(frame(spark, values, "salary_raw")).orderBy("posting_id").collect()
    want = [salary_rule(v) for v in values]
    assert [(r.annual_min, r.annual_max, r.salary_min, r.salary_max, r.salary_status) for r in got] == want


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_in_the_scan_stage_without_python(spark, sf_small):
    from hirescope.sources.tables import read_table
    plan = plan_of(C.clean_postings(read_table(spark, sf_small, "job_postings")))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_city_share_and_bands_scan_postings_once(spark, sf_small):
    for op in (D.city_share, D.salary_bands_by_city):
        plan = plan_of(op(cleaned_postings(spark, sf_small)))
        assert plan.count("FileScan parquet") == 1, op.__name__


def test_unlimited_top_lists_sum_to_total(spark, sf_small):
    postings = cleaned_postings(spark, sf_small)
    total = D.total_openings(postings).first().openings
    for op in (D.top_titles, D.top_cities, D.top_industries, D.top_experience):
        assert op(postings, k=10 ** 6).groupBy().sum("openings").first()[0] == total


def test_top_k_per_profession_is_cut_before_the_shuffle(spark, sf_small):
    from hirescope.operators import measures as M
    from hirescope.operators import metrics as X
    from hirescope.sources.tables import read_table
    summary = M.postings_summary(cleaned_postings(spark, sf_small))
    professions = D.distinct_professions(read_table(spark, sf_small, "professions"))
    facts = M.profession_facts(summary, D.profession_pairs(summary, professions))
    plan = plan_of(X.ranked(facts, "title", 5))
    assert plan.count("WindowGroupLimit") == 2
