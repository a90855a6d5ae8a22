"""Histories, report differences, searches and news around logins, and wildcards. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from hirescope.operators import dashboard as D
from hirescope.operators import history as H
from hirescope.operators import logins as L
from hirescope.operators.matching import filter_profession
from hirescope.operators.updates import postings_as_of
from hirescope.sources.tables import read_table
from .support import  spark_rows
TEXTS = "title_raw string, industry_raw string, location_raw string, headcount_raw string, salary_raw string, " \
        "company_type string, education string, experience string"


def moment(hours: float) -> dt.datetime:
    return dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def test_versions_in_time_order(spark):
    """Late, tied, repeated, unchanged and returning texts of one posting, and one posting never stored before."""
    def texts(title):
        return title, None, "", "", "", "", "", ""

    raw = spark.createDataFrame([(1, *texts("a"), moment(0))], f"posting_id long, {TEXTS}, crawled_at timestamp")
    updates = spark.createDataFrame([
        (10, 1, moment(5), *texts("b")), (10, 1, moment(5), *texts("b")),  # delivered twice
        (11, 1, moment(9), *texts("a")),                                   # the first text returns
        (12, 1, moment(3), *texts("a")),                                   # late and unchanged
        (13, 1, moment(7), *texts("c")), (14, 1, moment(7), *texts("b")),  # tied: the larger update_id counts, unchanged
        (15, 1, moment(0), *texts("z")),                                   # tied with the original row
        (16, 2, moment(1), *texts(None)),
    ], f"update_id long, posting_id long, fetched_at timestamp, {TEXTS}")
    got = H.posting_history(raw, updates).orderBy("posting_id", "valid_from").selectExpr(
        "posting_id", "title_raw", "timestampdiff(HOUR, timestamp'2026-05-01', valid_from)", "timestampdiff(HOUR, timestamp'2026-05-01', valid_to)")
    assert [tuple(r) for r in got.collect()] == [(1, "z", 0, 3), (1, "a", 3, 5), (1, "b", 5, 9), (1, "a", 9, None), (2, None, 1, None)]


@pytest.mark.parametrize("t", ["2026-03-20 07:00:00", "2026-06-01 00:00:00", "2027-01-01 00:00:00"])
def test_history_holds_the_postings_of_any_moment(spark, sf_small, t):
    tables = read_table(spark, sf_small, "job_postings"), read_table(spark, sf_small, "posting_updates")
    valid = H.posting_history(*tables).where(f"valid_from <= '{t}' AND (valid_to IS NULL OR valid_to > '{t}')").drop("valid_from", "valid_to")
    assert spark_rows(valid) == spark_rows(postings_as_of(*tables, t).drop("updated_at", "update_id"))


def test_report_entries_that_are_new_gone_moved_or_respelled(spark):
    columns = "profession string, metric string, rank int, name string, value long"
    before = [("p", "m", 1, "Java", 9), ("p", "m", 2, "gone", 5), ("p", "m", 3, "moved", 4), ("p", "m", 4, None, 1), ("q", "m", 1, "same", 1)]
    after = [("p", "m", 1, "java ", 9), ("p", "m", 2, "moved", 4), ("p", "m", 3, "new", 2), ("p", "m", 4, None, 2), ("q", "m", 1, "same", 1)]
    got = H.report_changes(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("p", "m", "gone", 2, 5, None, None), ("p", "m", "moved", 3, 4, 2, 4), ("p", "m", "new", None, None, 3, 2),
        ("p", "m", None, 4, 1, 4, 2)], key=str)


def test_searches_and_postings_around_logins_equal_plain_loops(spark):
    """Few accounts and moments, so that ties, empty hours and hours without a search all occur."""
    rng = random.Random(1)
    names = ["guest", "Guest ", "a", None]
    searches = [(i, rng.choice(names), rng.choice(["", "x", "y"]), moment(rng.randrange(40) / 4)) for i in range(60)]
    logins = [(i, rng.choice(names[:3] + ["b"]), rng.choice(["it", "IT", "", None, "软"]), moment(rng.randrange(60) / 4)) for i in range(60)]
    postings = [(i, rng.choice(["IT/软件", "it", "x", None]), moment(rng.randrange(60) / 4), rng.choice([None, 1, 2])) for i in range(80)]

    def key(account):
        return account and account.rstrip(" ").lower()

    pairs = {}
    for _, account, profession, at in logins:
        if profession:
            earlier = [(s[3], s[0], s[2]) for s in searches if s[1] and key(s[1]) == key(account) and s[3] <= at]
            pairs.setdefault((max(earlier)[2] if earlier else None, profession), []).append(key(account))
    changes = spark.createDataFrame(logins, "change_id long, account string, profession string, changed_at timestamp")
    typed = spark.createDataFrame(searches, "search_id long, account string, keyword string, searched_at timestamp")
    got = {(r.keyword, r.profession): (r.logins, r.accounts) for r in L.searches_before_login(typed, changes).collect()}
    assert got == {pair: (len(found), len(set(found))) for pair, found in pairs.items()}

    want = set()
    for name, spellings in (("Guest ", ["guest", "Guest "]), ("a", ["a"]), ("b", ["b"])):
        last = max((login[3], login[0], login[2]) for login in logins if login[1] in spellings and login[2])
        new = [p[3] or 0 for p in postings if p[1] and last[2].lower() in p[1].lower() and p[2] > last[0]]
        want.add((name, last[2], len(new), sum(new)))
    accounts = spark.createDataFrame([("guest",), ("Guest ",), ("a",), ("b",), ("never",)], "account string")
    crawled = spark.createDataFrame(postings, "posting_id long, industry_raw string, crawled_at timestamp, headcount int")
    assert {tuple(r) for r in L.new_since_last_login(crawled, accounts, changes).drop("last_login").collect()} == want


@pytest.mark.parametrize("p, found", [
    ("计算机_件%服务", ["计算机软件,外包服务"]), ("it_包", ["IT外包"]), ("\\", ["a\\b"]), ("A\\B", ["a\\b"]), ("%\\x", []), ("0\\%", ["100%"]),
    ("\\_", ["x_y"]), ("a\\", ["a\\b"]), ("\\\\%", []), ("[a-z]", []), (".", []), ("a_b", ["a\\b", "a\nb", "a😀b"]),
    ("_", ["计算机软件,外包服务", "计算机服务", "外包服务,计算机软件", "IT外包", "a\\b", "100%", "x_y", "a\nb", "a😀b"])])
def test_wildcards(spark, p, found):
    texts = ["计算机软件,外包服务", "计算机服务", "外包服务,计算机软件", "IT外包", "a\\b", "100%", "x_y", "a\nb", "a😀b", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "industry_raw string")
    assert [r.industry_raw for r in filter_profession(rows, p, pattern=True).collect()] == found
    assert filter_profession(rows, "", pattern=True).count() == filter_profession(rows, "%", pattern=True).count() == len(texts) - 1
