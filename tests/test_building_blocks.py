"""Substring-index matching and global positions against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirescope.operators.matching import match_texts
from hirescope.operators.ranking import with_position

alphabet = st.sampled_from(list("abAB计算机软件 %_'") + ["Ａ", "ａ"])
texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=40)
patterns = st.lists(st.text(alphabet, max_size=4), min_size=1, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts, patterns)
def test_match_texts_equals_brute_force(spark, text_values, pattern_values):
    t = spark.createDataFrame([(v,) for v in text_values], "industry_raw string")
    p = spark.createDataFrame([(v,) for v in pattern_values], "profession string")
    got = {(r.profession, r.industry_raw) for r in match_texts(t, "industry_raw", p, "profession").collect()}
    want = {(q, x) for q in set(pattern_values) for x in set(text_values)
            if x is not None and q.lower() in x.lower()}
    assert got == want


def test_positions_are_gapless_across_partitions(spark):
    values = [f"v{(i * 7919) % 5003:05d}" for i in range(5003)]
    df = spark.createDataFrame([(v,) for v in values], "term string").repartition(13)
    got = with_position(df, [F.col("term")]).collect()
    assert sorted((r.position, r.term) for r in got) == list(enumerate(sorted(values), start=1))


def test_positions_with_descending_order(spark):
    rows = [(f"n{i}", i % 17) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, n int")
    got = with_position(df, [F.desc("n"), F.asc("name")], "rank").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.name, r.n) for r in sorted(got, key=lambda r: r.rank)] == expected
    assert sorted(r.rank for r in got) == list(range(1, 301))
