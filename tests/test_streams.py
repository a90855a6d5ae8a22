"""Incremental and streaming jobs: final results, restarts and arrival order."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from hirescope.operators import cleaning as C
from hirescope.operators import dashboard as D
from hirescope.operators import profiles as PR
from hirescope.operators import trends as TR
from hirescope.operators import updates as U
from hirescope.operators.cleaning import clean_postings
from hirescope.plans import streams
from hirescope.sources.snapshots import AppendedTable
from hirescope.sources.tables import read_table
from hirescope.streaming import jobs as J

from .support import assert_same_rows, duck, spark_rows

CASES = [
    (streams.run_incremental_clean, U.INCREMENTAL_CLEAN_SQL),
    (streams.run_stream_clean_postings, C.CLEANED_POSTINGS_SQL),
    (streams.run_stream_city_openings, J.STREAM_CITY_OPENINGS_SQL),
    (streams.run_stream_daily_new_postings, TR.DAILY_NEW_POSTINGS_SQL),
    (streams.run_stream_profession_report, D.PROFESSION_REPORT_SQL),
    (streams.run_stream_profession_changes, PR.UPDATE_PROFESSIONS_SQL),
    (streams.run_stream_signups, PR.APPEND_NEW_PROFILES_SQL),
    (streams.run_stream_apply_updates, U.INCREMENTAL_CLEAN_SQL),
    (streams.run_stream_keyword_matches, J.STREAM_KEYWORD_MATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__.removeprefix("run_") for job, _ in CASES])
def test_stream_result_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)


def split_into_files(df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` Parquet files, rows spread out of ``order``."""
    df.orderBy(order).repartition(parts).write.parquet(folder)


def test_clean_stream_survives_restart(spark, sf_small):
    scratch = tempfile.mkdtemp(prefix="hirescope-stream-")
    landing = os.path.join(scratch, "landing")
    raw = read_table(spark, sf_small, "job_postings")
    split_into_files(raw, landing, 6, "crawled_at")
    files = sorted(f for f in os.listdir(landing) if f.endswith(".parquet"))
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    # Deliver the files in two runs of one file per batch, as if the job was stopped in between.
    for chunk in (files[:3], files[3:]):
        for name in chunk:
            os.link(os.path.join(landing, name), os.path.join(staged, name))
        stream = J.read_stream(spark, staged, J.SCHEMAS["job_postings"], max_files_per_trigger=1)
        J.clean_postings_stream(stream, target, checkpoint).awaitTermination()
    got = spark.read.parquet(target)
    assert got.count() == raw.count()
    assert spark_rows(got) == spark_rows(clean_postings(raw))


@pytest.fixture(scope="module")
def tables_in_folders(spark, sf_small, tmp_path_factory) -> str:
    """The tables that streams read, each stored as a folder of three files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("job_postings", "posting_updates", "keyword_searches"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_clean_stream_reads_a_table_of_several_files(spark, sf_small, tables_in_folders):
    assert_same_rows(streams.run_stream_clean_postings(spark, tables_in_folders), duck(sf_small), C.CLEANED_POSTINGS_SQL)


def test_keyword_stream_reads_a_table_of_several_files(spark, sf_small, tables_in_folders):
    assert_same_rows(streams.run_stream_keyword_matches(spark, tables_in_folders), duck(sf_small), J.STREAM_KEYWORD_MATCHES_SQL)


def test_keyword_stream_without_searches_gives_no_rows(spark, sf_small, tmp_path):
    for name in ("job_postings", "keyword_searches"):
        read_table(spark, sf_small, name).limit(0 if name == "keyword_searches" else 10).write.parquet(f"{tmp_path}/{name}.parquet")
    assert streams.run_stream_keyword_matches(spark, str(tmp_path)).collect() == []


def test_upsert_stream_ignores_arrival_order_and_replays(spark, sf_small, tmp_path):
    updates = read_table(spark, sf_small, "posting_updates")
    landing = str(tmp_path / "landing")
    # Newest deliveries first: files are written newest range first, and the
    # stream takes files in the order they appear, so older deliveries arrive
    # after newer ones.
    bounds = updates.agg(F.min("update_id"), F.max("update_id")).first()
    step = (bounds[1] - bounds[0]) // 4 + 1
    for i in reversed(range(4)):
        lo = bounds[0] + i * step
        chunk = updates.where((F.col("update_id") >= lo) & (F.col("update_id") < lo + step))
        chunk.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1)
    versions = AppendedTable(spark, str(tmp_path / "versions"), U.STORED_SCHEMA)
    streams.incremental_clean(versions, read_table(spark, sf_small, "job_postings"), updates.limit(0))
    # The second run has lost its progress, as after a stop between a batch's write and its record.
    for checkpoint in ("first", "second"):
        stream = J.read_stream(spark, landing, J.SCHEMAS["posting_updates"], max_files_per_trigger=1)
        J.apply_updates_stream(stream, versions, str(tmp_path / checkpoint)).awaitTermination()
        assert_same_rows(U.current_versions(versions.read()), duck(sf_small), U.INCREMENTAL_CLEAN_SQL)


@pytest.mark.parametrize("job,sql", [(streams.run_stream_profession_changes, PR.UPDATE_PROFESSIONS_SQL),
                                     (streams.run_stream_signups, PR.APPEND_NEW_PROFILES_SQL),
                                     (streams.run_stream_city_openings, J.STREAM_CITY_OPENINGS_SQL),
                                     (streams.run_stream_keyword_matches, J.STREAM_KEYWORD_MATCHES_SQL)])
def test_job_resumes_when_a_batch_was_written_but_not_recorded(spark, sf_small, tmp_path, job, sql):
    folder = str(tmp_path)
    job(spark, sf_small, folder)
    commits = tmp_path / "checkpoint" / "commits"
    for name in ("0", ".0.crc"):
        (commits / name).unlink(missing_ok=True)
    assert_same_rows(job(spark, sf_small, folder), duck(sf_small), sql)


def test_loads_add_new_and_newer_postings_only(spark, sf_small, tmp_path):
    postings = read_table(spark, sf_small, "job_postings")
    updates = read_table(spark, sf_small, "posting_updates")
    stored = AppendedTable(spark, str(tmp_path / "table"), U.STORED_SCHEMA)
    # The first load lacks a third of the postings and half of the re-fetches, late ones among both.
    streams.incremental_clean(stored, postings.where("posting_id % 3 != 0"), updates.where("update_id % 2 = 0"))
    first = stored.read().count()
    whole = streams.incremental_clean(stored, postings, updates)
    assert_same_rows(whole, duck(sf_small), U.INCREMENTAL_CLEAN_SQL)
    second = stored.read().count()
    assert first < second < first + whole.count()
    streams.incremental_clean(stored, postings, updates)
    assert stored.read().count() == second  # nothing changed, nothing stored
    compacted = streams.compact_versions(stored, str(tmp_path / "compacted"))
    assert_same_rows(compacted.read(), duck(sf_small), U.INCREMENTAL_CLEAN_SQL)


def test_load_completes_a_table_whose_write_was_cut_off(spark, sf_small, tmp_path):
    postings = read_table(spark, sf_small, "job_postings")
    updates = read_table(spark, sf_small, "posting_updates")
    stored = AppendedTable(spark, str(tmp_path / "table"), U.STORED_SCHEMA)
    (tmp_path / "table" / "_temporary").mkdir(parents=True)  # stopped before the first file was in place
    stored.append(U.versions_to_store(stored.read(), postings, updates).where("posting_id % 5 = 1"))  # stopped in between
    assert_same_rows(streams.incremental_clean(stored, postings, updates), duck(sf_small), U.INCREMENTAL_CLEAN_SQL)


def test_refetch_rules(spark, tmp_path):
    import datetime as dt
    # Made-up postings and re-fetches covering stale, tied, repeated and new deliveries.
    t = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(days=1)
    earlier = t - dt.timedelta(days=1)
    cols = "title_raw string, industry_raw string, location_raw string, headcount_raw string, " \
           "salary_raw string, company_type string, education string, experience string"
    raw = spark.createDataFrame(
        [(1, "a", "x", "上海", "招1人", "", "", "", "", t), (2, "b", "x", "北京", "招1人", "", "", "", "", t)],
        f"posting_id long, {cols}, crawled_at timestamp")
    updates = spark.createDataFrame([
        (10, 1, earlier, "old", "x", "上海", "招9人", "", "", "", ""),   # older than the stored row
        (11, 2, t, "tie", "x", "北京", "招2人", "", "", "", ""),         # equal stamp: update wins
        (12, 2, t, "tie2", "x", "北京", "招3人", "", "", "", ""),        # larger update_id wins the tie
        (12, 2, t, "tie2", "x", "北京", "招3人", "", "", "", ""),        # repeated delivery
        (13, 3, later, "new", "x", "广州", "招4人", "", "", "", ""),     # unknown posting: inserted
    ], f"update_id long, posting_id long, fetched_at timestamp, {cols}")
    stored = AppendedTable(spark, str(tmp_path), U.STORED_SCHEMA)
    got = {r.posting_id: (r.title_raw, r.headcount, r.update_id)
           for r in streams.incremental_clean(stored, raw, updates).collect()}
    assert got == {1: ("a", 1, None), 2: ("tie2", 3, 12), 3: ("new", 4, 13)}
    upserted = {r.posting_id: r.title_raw for r in U.upsert_posting_updates(raw, updates).collect()}
    assert upserted == {1: "a", 2: "tie2", 3: "new"}
