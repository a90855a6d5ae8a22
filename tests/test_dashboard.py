"""Profession metrics: a worked table, reference SQL, and report consistency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope import schema as S
from hirescope.operators import cleaning as C
from hirescope.operators import dashboard as D

# Seven made-up postings whose metrics are worked out by hand below.
WORKED_ROWS = [
    (1, "Java开发(中级)", "计算机软件,互联网/电子商务", "北京-海淀区", "招3人", "0.8-1万/月", "民营公司", "本科", "3-4年经验"),
    (2, "JAVA开发 双休", "计算机软件", "上海-金山区", "招若干人", "1.2-1.6万/月", "合资", "本科", "2年经验"),
    (3, "C++工程师", "计算机服务(系统、数据服务)", "上海", "3-26发布", "8-20万/年", "民营公司", "硕士", "2年经验"),
    (4, "运维/网管", "通信/电信,计算机硬件", "北京", "招2人", "150元/天", "", "初中及以下", "无需经验"),
    (5, "测试-实习", "计算机软件", "深圳-南山区", "招1人", "7-9千/月", "国企", "招1人", "无需经验"),
    (6, "置业顾问（高提成）", "房地产,物业管理/商业中心", "北京-朝阳区", "招3人", "2-3万/月", "民营公司", "大专", "1年经验"),
    (7, "客服", "房地产", "广州", "招4人", "", "民营公司", "高中", "无需经验"),
]


@pytest.fixture(scope="module")
def worked(spark):
    schema = "posting_id long, " + ", ".join(f"{c} string" for c in S.RAW_TEXT_COLUMNS)
    return C.clean_postings(spark.createDataFrame(WORKED_ROWS, schema)).cache()


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(df.columns[0]).collect()]


def test_worked_table(worked):
    assert worked.transform(D.total_openings).first().openings == 9
    assert worked.transform(D.max_annual_salary).first().annual_salary == 200000
    assert pairs(D.top_titles(worked), "name", "openings") == [("JAVA开发", 5), ("运维", 2), ("C", 1), ("测试", 1)]
    assert pairs(D.top_cities(worked), "name", "openings") == [("北京", 5), ("上海", 3), ("深圳", 1)]
    assert pairs(D.top_industries(worked), "name", "openings") == [("计算机软件", 6), ("通信", 2), ("计算机服务", 1)]
    assert pairs(D.top_experience(worked), "name", "openings") == [("2年经验", 3), ("3-4年经验", 3), ("无需经验", 3)]
    assert pairs(D.company_type_share(worked), "name", "pct") == [("民营公司", 57), ("合资", 28), ("国企", 14)]
    assert pairs(D.education_share(worked), "name", "pct") == [("本科", 62), ("初中", 25), ("硕士", 12)]
    bands = sorted((r.city, r.band_no, r.openings) for r in D.salary_bands_by_city(worked).collect())
    assert [o for c, _, o in bands if c == "北京"] == [3, 0, 0, 0, 3]
    assert [o for c, _, o in bands if c == "上海"] == [0, 0, 3, 0, 1]
    assert pairs(D.city_share(worked), "city", "pct") == [("北京", 63), ("上海", 100), ("广州", 0), ("深圳", 100), ("成都", 0)]
    assert pairs(D.avg_salary_by_city(worked), "city", "avg_salary", "label") == [
        ("北京", 4500, "4千5"), ("上海", 12833, "1万3"), ("深圳", 8000, "8千")]


def test_no_match(worked):
    p = "航天"
    assert worked.transform(lambda d: D.total_openings(d, p)).first().openings == 0
    assert D.top_titles(worked, p).count() == 0
    assert D.salary_bands_by_city(worked, p).agg(F.sum("openings")).first()[0] == 0
    assert D.salary_bands_by_city(worked, p).count() == 10
    assert [r.pct for r in D.city_share(worked, p).collect()] == [0] * 5
    assert D.avg_salary_by_city(worked, p).count() == 0


def test_literal_matching(worked):
    assert D.total_openings(worked, "%").first().openings == 0
    assert D.total_openings(worked, "").first().openings == 9 + 3 + 4
    assert D.total_openings(worked, "JAVA").first().openings == 0
    assert D.total_openings(worked, "电子商务").first().openings == 3


@pytest.mark.parametrize("labels", [
    [(0, "0千"), (8000, "8千"), (9800, "9千8"), (9949, "9千9"), (9950, "10千"), (10000, "1万"),
     (10500, "1万1"), (12000, "1万2"), (100000, "10万")],
])
def test_salary_label(spark, labels):
    from hirescope.functions.salary import salary_label
    df = spark.createDataFrame([(v,) for v, _ in labels], "v long")
    got = [r.l for r in df.select(salary_label("v").alias("l")).collect()]
    assert got == [label for _, label in labels]
