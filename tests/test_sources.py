"""Reading with declared schemas, the update script file and strict cleaning."""

from __future__ import annotations

import glob
import os

import pytest

from hirescope import schema as S
from hirescope.operators.cleaning import clean_postings
from hirescope.plans import cleaning as jobs
from hirescope.sources import sinks
from hirescope.sources.tables import SchemaMismatch, read_declared, read_postings


def test_read_postings_keeps_every_row(spark, sf_small):
    path = os.path.join(sf_small, "job_postings.parquet")
    df = read_postings(spark, path)
    assert df.schema.fieldNames() == S.JOB_POSTINGS.fieldNames()
    assert [f.dataType for f in df.schema] == [f.dataType for f in S.JOB_POSTINGS]
    assert df.count() == spark.read.parquet(path).count()


def test_read_rejects_missing_and_mistyped_columns(spark, tmp_path):
    wrong = spark.createDataFrame([("1", "t")], "posting_id string, title_raw string")
    target = str(tmp_path / "wrong")
    wrong.write.parquet(target)
    with pytest.raises(SchemaMismatch) as err:
        read_declared(spark, target, S.JOB_POSTINGS)
    assert "posting_id is string" in str(err.value) and "missing column crawled_at" in str(err.value)


@pytest.mark.parametrize("place", ["a", "z"])
def test_read_postings_checks_every_file(spark, sf_small, tmp_path, place):
    postings = spark.read.parquet(os.path.join(sf_small, "job_postings.parquet"))
    target = str(tmp_path / "delivery")
    postings.limit(20).write.parquet(f"{target}/part=m")
    postings.limit(20).drop("salary_raw").write.parquet(f"{target}/part={place}")
    with pytest.raises(SchemaMismatch, match="missing column salary_raw"):
        read_postings(spark, target)


def test_update_script_escapes_and_counts(spark, tmp_path):
    # Made-up postings with quotes, backslashes and NULLs in derived values.
    rows = [(1, "O'Neil顾问", "a\\b", "上海", "招3人", "1-2万/月", "", "", "", None),
            (2, None, None, None, None, None, None, None, None, None)]
    schema = "posting_id long, " + ", ".join(f"{c} string" for c in S.RAW_TEXT_COLUMNS) + ", crawled_at timestamp"
    cleaned = clean_postings(spark.createDataFrame(rows, schema))
    target = str(tmp_path / "script")
    assert sinks.export_update_script(cleaned, target) == 2
    lines = []
    for part in sorted(glob.glob(os.path.join(target, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert sorted(lines) == sorted([
        "UPDATE job SET `_最低工资`='10000.00',`_最高工资`='20000.00',`_招聘人数`='3',"
        "`_行业`='a\\\\b',`_城市`='上海',`_职位`='O''Neil顾问' where _ID='1';",
        "UPDATE job SET `_最低工资`=NULL,`_最高工资`=NULL,`_招聘人数`=NULL,"
        "`_行业`=NULL,`_城市`=NULL,`_职位`=NULL where _ID='2';",
    ])


def test_strict_cleaning_commits_nothing(spark, sf_small, tmp_path):
    target = str(tmp_path / "strict")
    with pytest.raises(Exception):
        jobs.clean_and_store(spark, sf_small, target, strict=True)
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))
    assert not glob.glob(os.path.join(target, "part-*"))
    # The folder that the failed run left does not stand in the way of the next run.
    assert jobs.clean_and_store(spark, sf_small, target).count() == read_postings(
        spark, os.path.join(sf_small, "job_postings.parquet")).count()
    with pytest.raises(FileExistsError):
        jobs.clean_and_store(spark, sf_small, target)
