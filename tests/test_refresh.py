"""The dashboard refresh: whole runs, stopped runs, and loads in parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope.operators import vocabulary as V
from hirescope.operators.measures import POSTINGS_SUMMARY_SQL
from hirescope.operators.profiles import MAINTAIN_PROFILES_SQL
from hirescope.operators.updates import INCREMENTAL_CLEAN_SQL
from hirescope.plans import refresh as R
from hirescope.sources.snapshots import LoadedTable
from hirescope.sources.tables import read_table

from .support import assert_same_rows, duck

INPUTS = ("job_postings", "posting_updates", "accounts", "signups", "profession_changes")


def check_tables(spark, tables, data_dir) -> None:
    con = duck(data_dir)
    assert_same_rows(tables.report.newest(), con, R.REFRESH_DASHBOARD_SQL)
    assert_same_rows(tables.current_postings(), con, INCREMENTAL_CLEAN_SQL)
    assert_same_rows(tables.current_summary(), con, R.REFRESH_SUMMARY_SQL)
    assert_same_rows(tables.profiles.newest(), con, MAINTAIN_PROFILES_SQL)
    con.execute(f"CREATE TEMP TABLE stored AS {INCREMENTAL_CLEAN_SQL}")
    con.execute("CREATE OR REPLACE TEMP VIEW job_postings AS SELECT * FROM stored")
    assert_same_rows(tables.vocabulary.newest(), con, V.INDUSTRY_VOCABULARY_SQL)


@pytest.mark.parametrize("job, sql", [(R.run_refresh_dashboard, R.REFRESH_DASHBOARD_SQL), (R.run_refresh_summary, R.REFRESH_SUMMARY_SQL)])
def test_whole_runs(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


def test_parts_and_repeats_leave_the_same_tables(spark, sf_small, tmp_path):
    """Half of every table first, late rows and old versions among the rest, then everything, twice."""
    whole = [read_table(spark, sf_small, name) for name in INPUTS]
    half = [t.where(F.xxhash64(t.columns[0]) % 2 == 0) for t in whole]
    tables = R.DashboardTables(spark, str(tmp_path))
    R.refresh_dashboard(tables, *half)
    R.refresh_dashboard(tables, *whole)
    check_tables(spark, tables, sf_small)
    stored = tables.postings.read().count()
    R.refresh_dashboard(tables, *whole)
    assert tables.postings.read().count() == stored  # nothing was cleaned again
    check_tables(spark, tables, sf_small)


@pytest.mark.parametrize("stopped", ["postings", "summary", "vocabulary", "profiles", "report"])
def test_a_stopped_run_is_completed_by_the_next(spark, sf_small, tmp_path, monkeypatch, stopped):
    """The second load stops while it writes one of the tables, some files written, the folder not marked as complete."""
    whole = [read_table(spark, sf_small, name) for name in INPUTS]
    tables = R.DashboardTables(spark, str(tmp_path))
    R.refresh_dashboard(tables, whole[0], whole[1].limit(0), *whole[2:])
    write = LoadedTable.write

    def stop(table, number, rows):
        write(table, number, rows)
        if table.root.endswith(stopped):
            (mark,) = (tmp_path / stopped / f"load={number}").glob("*/_SUCCESS")
            mark.unlink()
            raise KeyboardInterrupt

    monkeypatch.setattr(LoadedTable, "write", stop)
    with pytest.raises(KeyboardInterrupt):
        R.refresh_dashboard(tables, *whole)
    monkeypatch.setattr(LoadedTable, "write", write)
    R.refresh_dashboard(tables, *whole)
    check_tables(spark, tables, sf_small)


def test_an_untouched_text_keeps_its_summary(spark, tmp_path):
    """Made-up postings: one text loses its only posting, one its best-paid, and one is left alone."""
    texts = ("title_raw", "industry_raw", "location_raw", "headcount_raw", "salary_raw", "company_type", "education", "experience")
    columns = ", ".join(f"{c} string" for c in texts)

    def row(title, industry, salary):
        return title, industry, "上海", "招1人", salary, "", "", ""

    raw = spark.createDataFrame([(1, *row("a", "x", "2-3万/月")), (2, *row("A", "x", "1-2万/月")), (3, *row("b", "y", "")), (4, *row("c", "z", ""))],
                                f"posting_id long, {columns}").withColumn("crawled_at", F.lit("2026-05-01").cast("timestamp"))
    updates = spark.createDataFrame([(9, 1, *row("a", "w", "2-3万/月")), (10, 3, *row("b", "x", ""))], f"update_id long, posting_id long, {columns}") \
        .withColumn("fetched_at", F.lit("2026-05-02").cast("timestamp"))
    tables = R.DashboardTables(spark, str(tmp_path))
    for load in (updates.limit(0), updates):
        R.store_postings(tables, raw, load)
        R.refresh_summary(tables)
    titles = {(r.industry_raw, r.key): (r.name, r.postings, r.annual_max) for r in tables.current_summary().where("dimension = 'title'").collect()}
    assert titles == {("x", "a"): ("A", 1, 240000), ("x", "b"): ("b", 1, 0), ("w", "a"): ("a", 1, 360000), ("z", "c"): ("c", 1, 0)}
    assert {r.industry_raw for r in tables.summary.read().where("load = 1").collect()} == {"w", "x", "y"}


def test_summary_without_refetches_is_that_of_the_postings(spark, sf_small, tmp_path):
    tables = R.DashboardTables(spark, str(tmp_path))
    R.store_postings(tables, read_table(spark, sf_small, "job_postings"), read_table(spark, sf_small, "posting_updates").limit(0))
    R.refresh_summary(tables)
    assert_same_rows(tables.current_summary(), duck(sf_small), POSTINGS_SUMMARY_SQL)


def test_a_summary_moves_only_the_columns_it_reads(spark, sf_small, tmp_path):
    """Raw texts other than the industry's are as large as all the rest, and no measure needs them."""
    tables = R.DashboardTables(spark, str(tmp_path))
    R.store_postings(tables, *(read_table(spark, sf_small, name) for name in ("job_postings", "posting_updates")))
    columns = tables.summary_input().columns
    assert [c for c in columns if c.endswith(("_raw", "_status"))] == ["industry_raw"]
    assert_same_rows(tables.summary_input(), duck(sf_small), f"SELECT {', '.join(columns)} FROM ({INCREMENTAL_CLEAN_SQL})")


def test_a_first_summary_is_read_without_moving_it(spark, tmp_path):
    """One made-up text summarised once, then again: only rows of texts summarised again need a comparison."""
    tables = R.DashboardTables(spark, str(tmp_path))
    row = "SELECT '{}' AS industry_raw, 'title' AS dimension, 'a' AS key, CAST(NULL AS BIGINT) AS midpoint, 'a' AS name, {} AS postings, " \
          "0 AS openings, 0 AS annual_max, 0 AS salary_rows"
    tables.summary.write(0, spark.sql(f"{row.format('x', 1)} UNION ALL {row.format('y', 1)}"))
    assert "Exchange" not in tables.current_summary()._jdf.queryExecution().executedPlan().toString()
    tables.summary.write(1, spark.sql(row.format("x", 2)))
    assert {(r.industry_raw, r.postings) for r in tables.current_summary().collect()} == {("x", 2), ("y", 1)}
