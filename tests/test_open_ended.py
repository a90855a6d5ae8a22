"""Salary imputation (held-out accuracy), title clusters and industry families."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirescope import schema as S
from hirescope.operators import cleaning as C
from hirescope.operators import imputation as IM
from hirescope.operators import titles as TI
from hirescope.plans import catalog
from hirescope.plans.common import cleaned_postings
from hirescope.sources.tables import read_postings, read_table

from .conftest import data_root


@pytest.mark.parametrize("table,size,most", [
    ("partner_postings", "sf0.01", 0.5),  # labels tell much about pay
    ("job_postings", "sf0.1", 1.0),  # labels tell nothing, so no guess is much better than the overall mean
])
def test_imputation_error_on_held_out_rows(spark, table, size, most):
    postings = C.clean_postings(read_postings(spark, f"{data_root()}/{size}/{table}.parquet"))
    held_out = F.pmod(F.xxhash64("posting_id"), F.lit(5)) == 0
    test = postings.where(held_out & (F.col("salary_status") == "ok"))
    model = IM.fit_salary_model(postings.where(~held_out))
    mean = postings.where(~held_out & (F.col("salary_status") == "ok")).agg(
        F.avg((F.col("annual_min") + F.col("annual_max")) / 24)).first()[0]
    predicted = IM.predict_salary(model, test).join(
        test.select("posting_id", ((F.col("annual_min") + F.col("annual_max")) / 24).alias("actual")), "posting_id")
    errors = predicted.agg(
        F.avg(F.abs(F.col("predicted_salary") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("baseline"),
        F.count(F.lit(1)).alias("n")).first()
    assert errors.n == test.count()
    assert errors.model <= most * errors.baseline


def test_imputation_without_any_parsed_salary(spark):
    postings = C.clean_postings(spark.createDataFrame(
        [(1, "顾问", "IT", "上海", "招1人", "面议", "", "", "", None)], S.JOB_POSTINGS))
    assert [tuple(r) for r in IM.salary_imputation(postings).collect()] == [(1, 0, 0, 0)]


def test_imputation_covers_every_unparsed_posting(spark, sf_small):
    postings = cleaned_postings(spark, sf_small)
    got = catalog.run_salary_imputation(spark, sf_small)
    unparsed = postings.where("salary_status <> 'ok'").select("posting_id")
    assert got.count() == unparsed.count()
    assert got.select("posting_id").subtract(unparsed).count() == 0
    assert got.where("predicted_salary IS NULL OR predicted_salary < 0").count() == 0


def test_imputation_pulls_rare_labels_towards_typical_pay(spark):
    # Made-up postings: ten in one group, one rare variant, and two to predict.
    cols = "posting_id long, salary_status string, annual_min long, annual_max long, " \
           "city string, industry string, title string, experience string, education string"
    rows = [(i, "ok", pay, pay, "上海", "IT", "A", "1年", "本科") for i, pay in enumerate([108000, 132000] * 5)] + \
           [(100, "ok", 240000, 240000, "上海", "IT", "B", "1年", "本科"),
            (200, "malformed", None, None, "上海", "IT", "B", "1年", "本科"),
            (201, "default", 0, 0, "北京", "IT", "C", "1年", "本科")]
    df = spark.createDataFrame(rows, cols)
    out = {r.posting_id: r for r in IM.salary_imputation(df).collect()}
    assert set(out) == {200, 201}
    # One B posting at 20000 is pulled towards the typical salary of all.
    typical = (9001 ** 5 * 11001 ** 5 * 20001) ** (1 / 11) - 1
    assert typical < out[200].predicted_salary < 20000
    assert out[200].basis == 5 and out[200].support == 1
    # Neither city nor title were seen in training, and the other labels are the same everywhere.
    assert out[201].basis == 3 and out[201].support == 11 and out[201].predicted_salary == round(typical)


def test_title_clusters_join_spelling_variants(spark):
    # Made-up titles: variants of two jobs plus one distinct job.
    titles = ["Java开发", "JAVA开发(中级)", "【急招】java 开发", "Ｊａｖａ开发（双休）", "java-开发",
              "C++工程师", "c++ 工程师", "C#工程师"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "posting_id long, title_raw string")
    got = {r.title_raw: r.cluster for r in TI.title_clusters(df).collect()}
    java = {got[t] for t in titles[:5]}
    cpp = {got[t] for t in titles[5:7]}
    assert len(java) == 1 and len(cpp) == 1
    assert got["C#工程师"] not in java | cpp and java != cpp


def test_title_clusters_find_the_jobs_of_titles_sorted_by_hand(spark, sf_small):
    """A quarter of the sorted titles is held out: pairs of them in one cluster against pairs of one job."""
    titles = read_table(spark, sf_small, "title_jobs").where("job IS NOT NULL").withColumnRenamed("title", "title_raw")
    held_out = titles.where("crc32(title_raw) % 4 = 0")
    sample = titles.where("crc32(title_raw) % 4 != 0").withColumnRenamed("title_raw", "title")
    rows = TI.title_clusters(held_out, sample).join(held_out, "title_raw").collect()

    def pairs(*columns):
        return sum(n * (n - 1) // 2 for n in Counter(tuple(r[c] for c in columns) for r in rows).values())

    assert pairs("job") > 1000
    assert pairs("job", "cluster") >= 0.98 * pairs("cluster")  # precision
    assert pairs("job", "cluster") >= 0.95 * pairs("job")  # recall


def test_title_cores_keep_what_makes_the_job(spark):
    cores = {"急招高级Java开发岗位": "java开发", "招聘专员": "招聘专员", "高薪诚聘【双休】资深C++工程师人员": "c++工程师", "急招": "急招", "岗位": "岗位", "高级": "高级",
             "": "", None: None}
    got = spark.createDataFrame([(t,) for t in cores], "title string").select("title", TI.title_core("title").alias("core")).collect()
    assert {r.title: r.core for r in got} == cores


def test_title_clusters_keep_every_posting(spark, sf_small):
    got = catalog.run_title_clusters(spark, sf_small)
    totals = got.agg(F.sum("postings")).first()[0]
    assert totals == cleaned_postings(spark, sf_small).count()
    per_cluster = got.groupBy("cluster").agg(F.sum("postings").alias("p"), F.max("cluster_postings").alias("c"))
    assert per_cluster.where("p <> c").count() == 0


def test_family_report_counts_every_posting_with_industry(spark, sf_small):
    got = catalog.run_industry_family_report(spark, sf_small).collect()
    postings = cleaned_postings(spark, sf_small).where("industry_raw IS NOT NULL")
    with_terms = postings.where(F.size(F.filter(F.split("industry_raw", "[/,，、（）()']"),
                                                lambda x: x != "")) > 0)
    assert sum(r.postings for r in got) == with_terms.count()
    openings = defaultdict(int)
    for r in got:
        openings[r.family] += r.openings
    assert sum(openings.values()) == (with_terms.agg(F.sum("headcount")).first()[0] or 0)
