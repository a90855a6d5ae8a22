"""Large sets of keys: rows outside the set are told apart without moving them."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirescope.operators import updates as U
from hirescope.operators.keys import split_by_keys


def test_split_loses_no_row_and_no_key(spark):
    rows = spark.range(4000).select(F.when(F.col("id") != 5, F.col("id") * 7919 - 3).alias("k"), "id")
    keys = rows.where("id % 10 = 0 OR k IS NULL").select("k")
    listed, others = ({r.id for r in part.collect()} for part in split_by_keys(rows, "k", keys))
    assert listed | others == set(range(4000)) and not listed & others
    assert {5, *range(0, 4000, 10)} <= listed
    assert len(listed) < 1000  # 401 keys, and few that share a bit


def test_split_by_no_keys_lists_nothing(spark):
    rows = spark.range(10)
    listed, others = split_by_keys(rows, "id", rows.limit(0))
    assert (listed.count(), others.count()) == (0, 10)


def test_only_postings_with_several_versions_are_grouped(spark, monkeypatch):
    stamp = F.timestamp_seconds("id")
    versions = spark.range(2000).select((F.col("id") % 1950).alias("posting_id"), stamp.alias("updated_at"), F.col("id").alias("update_id"))
    grouped, newest = [], U._newest
    monkeypatch.setattr(U, "_newest", lambda rows: grouped.append(rows.count()) or newest(rows))
    got = {r.posting_id: r.update_id for r in U.current_versions(versions).collect()}
    assert got == {i % 1950: i for i in range(2000)}
    assert 100 <= grouped[0] < 500
