"""Jobs checked against brute force: sketches, term families and chart series."""

from __future__ import annotations

import json
import math
from collections import defaultdict

from hirescope.functions.text import TERM_SPLIT_PATTERN
from hirescope.operators import vocabulary as V
from hirescope.plans import catalog, reports
from hirescope.plans.common import cleaned_postings, raw_postings


def folded(value):
    return None if value is None else value.rstrip(" ").lower()


def test_salary_quantiles_within_rank_tolerance(spark, sf_mid):
    got = {r.city: r for r in catalog.run_salary_quantiles_by_city(spark, sf_mid).collect()}
    rows = cleaned_postings(spark, sf_mid).where("salary_status = 'ok' AND city IS NOT NULL").select(
        "city", "annual_min", "annual_max").collect()
    by_city = defaultdict(list)
    for r in rows:
        by_city[folded(r.city)].append((r.annual_min + r.annual_max) / 24)
    assert len(got) == len(by_city)
    for city, r in got.items():
        values = sorted(by_city[folded(city)])
        n = len(values)
        assert r.salary_rows == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, (city, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= slack, (city, q)


def test_distinct_titles_within_five_percent(spark, sf_mid):
    got = {r.industry: r for r in catalog.run_distinct_titles_by_industry(spark, sf_mid).collect()}
    rows = cleaned_postings(spark, sf_mid).where("industry IS NOT NULL").select("industry", "title").collect()
    titles, postings = defaultdict(set), defaultdict(int)
    for r in rows:
        postings[folded(r.industry)] += 1
        if r.title is not None:
            titles[folded(r.industry)].add(folded(r.title))
    assert len(got) == len(postings)
    for industry, r in got.items():
        key = folded(industry)
        assert r.postings == postings[key]
        exact = len(titles[key])
        assert abs(r.distinct_titles - exact) <= 0.05 * exact, (industry, r.distinct_titles, exact)


def test_industry_components_match_union_find(spark, sf_mid):
    import re
    texts = [r.industry_raw for r in raw_postings(spark, sf_mid).select("industry_raw").distinct().collect()
             if r.industry_raw is not None]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for text in texts:
        terms = sorted({t for t in re.split(TERM_SPLIT_PATTERN, text) if t})
        for t in terms:
            parent.setdefault(t, t)
        for t in terms[1:]:
            a, b = find(terms[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    want = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    got = {r.term: (r.component, r.size) for r in catalog.run_industry_components(spark, sf_mid).collect()}
    assert got == want


def test_components_of_a_path_need_many_rounds(spark):
    # A long chain of made-up terms: the answer must not depend on a round limit.
    chain = [f"t{i:03d}" for i in range(40)]
    vocab = spark.createDataFrame([(t, i + 1) for i, t in enumerate(chain)], "term string, position int")
    pairs = spark.createDataFrame([(a, b, 1, 1) for a, b in zip(chain, chain[1:])],
                                  "term_a string, term_b string, postings long, openings long")
    got = {r.term: (r.component, r.size) for r in V.connected_terms(vocab, pairs).collect()}
    assert got == {t: ("t000", 40) for t in chain}


def test_report_series_lists_report_rows_in_rank_order(spark, sf_small):
    report = reports.run_profession_report(spark, sf_small)
    series = {(r.profession, r.metric): json.loads(r.payload)
              for r in reports.D.report_series(report).collect()}
    expected = defaultdict(list)
    for r in report.orderBy("rank").collect():
        expected[(r.profession, r.metric)].append((r.name, r.value))
    assert set(series) == set(expected)
    for key, payload in series.items():
        assert list(zip(payload["names"], payload["values"])) == expected[key]


def test_heavy_hitters_are_the_exact_top_twenty(spark, sf_mid):
    got = [(r.rank, r.title, r.openings) for r in catalog.run_heavy_hitter_titles(spark, sf_mid).collect()]
    rows = cleaned_postings(spark, sf_mid).select("title", "headcount").collect()
    sums, names = defaultdict(int), {}
    for r in rows:
        k = folded(r.title)
        sums[k] += r.headcount or 0
        if k not in names or (r.title is not None and (names[k] is None or r.title < names[k])):
            names[k] = r.title
    ranked = sorted(sums, key=lambda k: (-sums[k], names[k] is None, names[k] or ""))[:20]
    assert [(i + 1, names[k], sums[k]) for i, k in enumerate(ranked)] == sorted(got)
