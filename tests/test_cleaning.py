"""Cleaning: hand-worked cases and comparisons with the reference SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirescope import schema as S
from hirescope.operators import cleaning as C
from hirescope.plans import cleaning as jobs

from .support import assert_same_rows, duck

RAW_COLUMNS = "posting_id long, " + ", ".join(f"{c} string" for c in S.RAW_TEXT_COLUMNS)


def raw_frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        values = dict(zip(S.RAW_TEXT_COLUMNS, [None] * 8))
        values.update(r)
        full.append((i + 1, *[values[c] for c in S.RAW_TEXT_COLUMNS]))
    return spark.createDataFrame(full, RAW_COLUMNS)


# Made-up headcount texts, odd ones included, with the expected parse.
HEADCOUNT_CASES = [
    ("招3人", 3, "ok"),
    ("招若干人", 2, "ok"),
    ("招0人", 0, "ok"),
    ("招 3 人", 3, "ok"),
    ("3-26发布", 1, "default"),
    ("5人", 1, "default"),
    ("", 1, "default"),
    ("招1-3人", None, "malformed"),
    ("招3.5人", None, "malformed"),
    ("招３人", None, "malformed"),
    ("招1234567890人", None, "malformed"),
    ("招-3人", None, "malformed"),
    (None, None, "malformed"),
]


def test_parse_headcount_cases(spark):
    df = raw_frame(spark, [{"headcount_raw": raw} for raw, _, _ in HEADCOUNT_CASES])
    got = [(r.headcount, r.headcount_status)
           for r in C.parse_headcount(df).orderBy("posting_id").collect()]
    assert got == [(h, s) for _, h, s in HEADCOUNT_CASES]


# Made-up salary texts, odd ones included, with the expected parse.
SALARY_CASES = [
    ("1.2-1.6万/月", 144000, 192000, "12000.00", "16000.00", "ok"),
    ("7-9千/月", 84000, 108000, "7000.00", "9000.00", "ok"),
    ("8-20万/年", 80000, 200000, "6666.67", "16666.67", "ok"),
    ("9-7千/月", 108000, 84000, "9000.00", "7000.00", "ok"),
    (" 1 - 2 万/月 ", 120000, 240000, "10000.00", "20000.00", "ok"),
    ("0.125-0.5万/年", 1250, 5000, "104.17", "416.67", "ok"),
    ("150元/天", 0, 0, "0.00", "0.00", "default"),
    ("10万以上/月", 0, 0, "0.00", "0.00", "default"),
    ("面议", 0, 0, "0.00", "0.00", "default"),
    ("", 0, 0, "0.00", "0.00", "default"),
    ("1.5万/月", None, None, None, None, "malformed"),
    ("8千-1.2万/月", None, None, None, None, "malformed"),
    ("１-２万/月", None, None, None, None, "malformed"),
    ("1-2-3万/月", None, None, None, None, "malformed"),
    ("1.2345-2万/月", None, None, None, None, "malformed"),
    (None, None, None, None, None, "malformed"),
]


def test_parse_salary_cases(spark):
    df = raw_frame(spark, [{"salary_raw": c[0]} for c in SALARY_CASES])
    rows = C.parse_salary(df).orderBy("posting_id").collect()
    for case, r in zip(SALARY_CASES, rows):
        _, amin, amax, smin, smax, status = case
        assert (r.annual_min, r.annual_max, r.salary_status) == (amin, amax, status), case
        assert r.salary_min == (Decimal(smin) if smin else None), case
        assert r.salary_max == (Decimal(smax) if smax else None), case


@pytest.mark.parametrize("raw,expected", [
    ("房地产,物业管理/商业中心", "房地产"),
    ("通信/电信,计算机硬件", "通信"),
    ("计算机服务(系统、数据服务)", "计算机服务"),
    ("检测，认证（第三方）", "检测，认证（第三方）"),
    ("计算机软件 ", "计算机软件 "),
    ("", ""),
    (None, None),
])
def test_primary_industry(spark, raw, expected):
    df = raw_frame(spark, [{"industry_raw": raw}])
    assert C.primary_industry(df).first().industry == expected


@pytest.mark.parametrize("raw,expected", [
    ("上海-金山区", "上海"), ("异地招聘", "异地招聘"), ("-朝阳区", ""),
    (" 上海", " 上海"), ("上海市", "上海市"), (None, None),
])
def test_extract_city(spark, raw, expected):
    df = raw_frame(spark, [{"location_raw": raw}])
    assert C.extract_city(df).first().city == expected


@pytest.mark.parametrize("raw,expected", [
    ("Java开发(中级)", "Java开发"), ("JAVA开发 双休", "JAVA开发"), ("置业顾问（高提成）", "置业顾问"),
    ("运维/网管", "运维"), ("测试-实习", "测试"), ("C++工程师", "C"), (".NET开发", ""),
    (" 领班", ""), ("【急招】客服", "【急招】客服"), (None, None),
])
def test_normalize_title(spark, raw, expected):
    df = raw_frame(spark, [{"title_raw": raw}])
    assert C.normalize_title(df).first().title == expected


def test_clean_postings_keeps_rows_and_is_stable(spark):
    rows = [{"headcount_raw": h, "salary_raw": s} for h, _, _ in HEADCOUNT_CASES for s in ("1-2万/月", None)]
    df = raw_frame(spark, rows)
    once = C.clean_postings(df)
    assert once.count() == df.count()
    again = C.clean_postings(once)
    assert again.subtract(once).count() == 0 and once.subtract(again).count() == 0
    assert once.repartition(3).subtract(once).count() == 0


def test_strict_mode_fails(spark):
    df = raw_frame(spark, [{"headcount_raw": "招1-3人", "salary_raw": "1-2万/月"}])
    with pytest.raises(Exception, match="malformed"):
        C.clean_postings(df, strict=True).collect()


def test_validate_postings_cases(spark):
    # Made-up postings with missing and unparsable fields.
    df = raw_frame(spark, [
        {"headcount_raw": "招3人", "salary_raw": "1-2万/月", "industry_raw": "x", "location_raw": "y"},
        {"headcount_raw": None, "salary_raw": "1.5万/月", "industry_raw": None, "location_raw": ""},
        {"headcount_raw": "招1-3人", "salary_raw": "", "industry_raw": "", "location_raw": None},
    ])
    got = sorted(tuple(r) for r in C.validate_postings(df).collect())
    assert got == [
        (2, "headcount", "missing", None), (2, "industry", "missing", None),
        (2, "salary", "malformed", "1.5万/月"),
        (3, "headcount", "malformed", "招1-3人"), (3, "location", "missing", None),
    ]


@pytest.mark.parametrize("job,sql", [
    (jobs.run_parse_headcount, C.PARSE_HEADCOUNT_SQL),
    (jobs.run_parse_salary, C.PARSE_SALARY_SQL),
    (jobs.run_primary_industry, C.PRIMARY_INDUSTRY_SQL),
    (jobs.run_extract_city, C.EXTRACT_CITY_SQL),
    (jobs.run_normalize_title, C.NORMALIZE_TITLE_SQL),
    (jobs.run_cleaning_quality_report, C.CLEANING_QUALITY_REPORT_SQL),
])
def test_cleaning_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


def test_clean_and_validate_match_reference_sql(spark, sf_small):
    con = duck(sf_small)
    assert_same_rows(jobs.run_clean_postings(spark, sf_small), con, C.CLEANED_POSTINGS_SQL)
    assert_same_rows(jobs.run_validate_postings(spark, sf_small), con, C.VALIDATE_POSTINGS_SQL)


def test_write_postings_round_trip(spark, sf_small):
    back = jobs.run_write_postings(spark, sf_small)
    assert back.schema == S.CLEAN_POSTINGS or [f.dataType for f in back.schema] == \
        [f.dataType for f in S.CLEAN_POSTINGS]
    assert_same_rows(back, duck(sf_small), C.CLEANED_POSTINGS_SQL)


def test_write_postings_keeps_odd_cities(spark, tmp_path):
    # Made-up rows whose cities would collide as directory names.
    df = raw_frame(spark, [{"location_raw": v} for v in (None, "", " 上海", "上海 ", "a/b", "x=y", "%20")])
    cleaned = C.clean_postings(df.withColumn("crawled_at", F.current_timestamp()))
    from hirescope.sources.sinks import read_stored_postings, write_postings
    target = str(tmp_path / "by_city")
    write_postings(cleaned, target)
    got = sorted((r.posting_id, r.city) for r in read_stored_postings(spark, target).collect())
    assert got == sorted((r.posting_id, r.city) for r in cleaned.collect())
