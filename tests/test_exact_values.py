"""Values worked out by hand: exact division, wildcards, bracketed titles, storage by city, re-fetches."""

from __future__ import annotations

import datetime as dt

from hirescope.functions.salary import avg_midpoint, percent_floor, percent_half_up
from hirescope.operators import matching, titles, updates
from hirescope.schema import CLEAN_POSTINGS, JOB_POSTINGS, POSTING_UPDATES
from hirescope.sources import sinks


def test_division_is_exact_beyond_two_million(spark):
    rows = spark.createDataFrame([(30_000, 3_000_001), (1_499_999_999, 300_000_000_000), (15_000_000_000, 3_000_000_000_000)], "n long, d long")
    assert [tuple(r) for r in rows.select(percent_floor("n", "d"), percent_half_up("n", "d")).collect()] == [(0, 1), (0, 0), (0, 1)]
    mean = spark.createDataFrame([(24 * 10_000 * 1_000_000 + 11_999_999, 1_000_000)], "s long, n long")
    assert mean.select(avg_midpoint("s", "n")).first()[0] == 10_000


def test_wildcards_match_any_part_of_a_text(spark):
    texts = spark.createDataFrame([("计算机软件,电商",), ("互联网",), (None,)], "industry_raw string")
    assert [r[0] for r in matching.filter_profession(texts, "算_软", pattern=True).collect()] == ["计算机软件,电商"]


def test_titles_of_nothing_but_a_note_stay_apart(spark):
    rows = spark.createDataFrame([("（客服）",), ("【司机】",), ("(会计)",), ("司机【急招】",)], "t string")
    assert [r[0] for r in rows.select(titles.title_key("t")).collect()] == ["客服", "司机", "会计", "司机"]


def test_any_city_text_comes_back_and_cities_prune_folders(spark, tmp_path):
    cities = ["上海", "x" * 100, "a/b=c", "", None]
    empty = {f.name: None for f in CLEAN_POSTINGS.fields}
    rows = [tuple((empty | {"posting_id": i, "city": city}).values()) for i, city in enumerate(cities)]
    sinks.write_postings(spark.createDataFrame(rows, CLEAN_POSTINGS), str(tmp_path / "cities"))
    stored = sinks.read_stored_postings(spark, str(tmp_path / "cities"))
    assert {r.posting_id: r.city for r in stored.collect()} == dict(enumerate(cities))
    one = sinks.read_stored_postings(spark, str(tmp_path / "cities"), ["上海"])
    assert [r.posting_id for r in one.collect()] == [0]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "city_hash" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_latest_fetch_wins(spark):
    """Made-up postings: an old re-fetch loses, ties go to the re-fetch, unknown postings are added."""
    def at(day):
        return dt.datetime(2026, 5, day, 12)

    text = ("t", "i", "c", "h", "s", "k", "e", "x")
    postings = spark.createDataFrame([(1, *text, at(5)), (2, *text, at(5))], JOB_POSTINGS)
    fetched = [(10, 1, at(4), "late", *text[1:]), (11, 2, at(5), "tie", *text[1:]), (12, 3, at(1), "new", *text[1:]),
               (12, 3, at(1), "new", *text[1:])]
    got = updates.upsert_posting_updates(postings, spark.createDataFrame(fetched, POSTING_UPDATES)).collect()
    assert {(r.posting_id, r.title_raw, r.update_id) for r in got} == {(1, "t", None), (2, "tie", 11), (3, "new", 12)}
    assert len(got) == 3
