"""Re-fetched postings: upserts, point-in-time views, merges and audits.

Original rows and re-fetches compete per posting_id: the latest stamp wins;
on equal stamps a re-fetch beats the original row and a larger update_id a
smaller one. Identical repeated deliveries carry equal keys and values, so
they count once. Winners are chosen with ``max_by`` in a grouped aggregation,
which Spark reduces map-side before the shuffle on posting_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..session import materialize
from .cleaning import CLEANED_POSTINGS_SQL, cleaned_sql, with_derived_columns
from .keys import repeated_keys, split_by_keys

VERSION_COLUMNS = ["posting_id", *S.RAW_TEXT_COLUMNS, "updated_at", "update_id"]


def _original_versions(postings_raw: DataFrame) -> DataFrame:
    return postings_raw.select(
        "posting_id", *S.RAW_TEXT_COLUMNS,
        F.col("crawled_at").alias("updated_at"), F.lit(None).cast("long").alias("update_id"),
        F.lit(0).alias("_origin"))


def _update_versions(updates: DataFrame) -> DataFrame:
    return updates.select(
        "posting_id", *S.RAW_TEXT_COLUMNS,
        F.col("fetched_at").alias("updated_at"), "update_id", F.lit(1).alias("_origin"))


def all_versions(postings_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Original rows and re-fetches together, columns as :data:`VERSION_COLUMNS`."""
    return _original_versions(postings_raw).unionByName(_update_versions(updates)).select(*VERSION_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per posting_id: the winning version, columns as :data:`VERSION_COLUMNS`."""
    order = F.struct("updated_at", "_origin", F.coalesce("update_id", F.lit(-(2 ** 63))))
    payload = F.struct(*[c for c in VERSION_COLUMNS if c != "posting_id"])
    winners = versions.groupBy("posting_id").agg(F.max_by(payload, order).alias("w"))
    return winners.select("posting_id", "w.*")


def _version_order(prefix: str = "") -> F.Column:
    """Order of versions: stamp, then re-fetch over original row, then update_id."""
    update_id = F.col(prefix + "update_id")
    return F.struct(F.col(prefix + "updated_at"), F.when(update_id.isNull(), 0).otherwise(1),
                    F.coalesce(update_id, F.lit(-(2 ** 63))))


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored versions with each posting's latest re-fetch applied where it wins.

    ``stored`` has one row per posting_id with the columns of
    :data:`VERSION_COLUMNS`. Each posting's latest re-fetch is computed from
    ``updates`` alone and meets the stored row in one full outer join: every
    row keeps its version or takes the re-fetch, and re-fetches of unknown
    postings are inserted. Applying the same updates twice gives the same table.
    """
    incoming = latest_versions(_update_versions(updates))
    offered = incoming.select(*[F.col(c).alias(f"_in_{c}") for c in stored.columns])
    joined = stored.join(offered, F.col("posting_id") == F.col("_in_posting_id"), "full")
    wins = F.col("posting_id").isNull() | (
        F.col("_in_posting_id").isNotNull() & (_version_order("_in_") > _version_order()))
    return joined.select(*[F.when(wins, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c) for c in stored.columns])


def upsert_posting_updates(postings_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Raw postings with re-fetches applied: newest version per posting, new postings inserted."""
    return merge_latest(_original_versions(postings_raw).drop("_origin"), updates)


def postings_as_of(postings_raw: DataFrame, updates: DataFrame, t) -> DataFrame:
    """The raw postings as they stood at instant ``t``: only versions stamped at or before it."""
    at = F.lit(t).cast("timestamp")
    original = _original_versions(postings_raw.where(F.col("crawled_at") <= at)).drop("_origin")
    return merge_latest(original, updates.where(F.col("fetched_at") <= at))


def clean_versions(versions: DataFrame) -> DataFrame:
    """Versions with the derived columns of cleaning computed from their raw text."""
    return with_derived_columns(versions).select(*VERSION_COLUMNS, *S.DERIVED_COLUMNS)


STORED_SCHEMA = T.StructType(
    [f for f in S.JOB_POSTINGS.fields if f.name != "crawled_at"]
    + [T.StructField("updated_at", T.TimestampType()), T.StructField("update_id", T.LongType()), *S.DERIVED_FIELDS])


def _newest(versions: DataFrame) -> DataFrame:
    """The winning version per posting, found by grouping all rows."""
    payload = F.struct(*[c for c in versions.columns if c != "posting_id"])
    return versions.groupBy("posting_id").agg(F.max_by(payload, _version_order()).alias("w")).select("posting_id", "w.*")


def current_versions(stored: DataFrame) -> DataFrame:
    """The winning version per posting of a table of versions.

    Most postings have one version. These rows stay where they are; only
    versions that share their posting_id are grouped.
    """
    several, single = split_by_keys(stored, "posting_id", repeated_keys(stored, "posting_id"))
    return single.unionByName(_newest(several))


def versions_to_store(stored: DataFrame, postings_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Cleaned versions that ``stored`` lacks: new postings, and versions that beat the stored ones.

    The stored rows' own stamps tell what was applied before, so late rows
    count and nothing that lost or is stored already is parsed again. Keys and
    stamps decide first, and texts are fetched only of postings that may have changed.
    """
    offered = all_versions(postings_raw, updates)
    if stored.isEmpty():
        return clean_versions(current_versions(offered))
    stamps = ["posting_id", "updated_at", "update_id"]
    both = offered.select(*stamps, F.lit(True).alias("_new")).unionByName(stored.select(*stamps, F.lit(False).alias("_new")))
    seen = both.groupBy("posting_id").agg(
        F.expr("max(updated_at) FILTER (WHERE _new)").alias("_newest"), F.expr("max(updated_at) FILTER (WHERE NOT _new)").alias("_known"),
        F.expr("count_if(_new)").alias("_offers"), F.expr("count(update_id) FILTER (WHERE _new)").alias("_refetches"))
    # An original row never beats a stored version of its own stamp; equal stamps of re-fetches are compared below.
    settled = F.expr("coalesce(_known > _newest OR (_known = _newest AND _refetches = 0), false)")
    open_keys = materialize(seen.where((F.col("_offers") > 0) & ~settled).select("posting_id"), "open-keys")
    candidates, _ = split_by_keys(offered, "posting_id", open_keys)
    rivals, _ = split_by_keys(stored.select(*stamps), "posting_id", open_keys)
    known = rivals.groupBy(F.col("posting_id").alias("_id")).agg(F.max(_version_order()).alias("_known"))
    beaten = F.col("posting_id").eqNullSafe(F.col("_id")) & (F.col("_known") >= _version_order())
    return clean_versions(_newest(candidates.join(known, beaten, "left_anti")))


def cleaned_refetches(updates: DataFrame) -> DataFrame:
    """Each posting's latest re-fetch as a cleaned version."""
    return clean_versions(latest_versions(_update_versions(updates)))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Each posting's latest re-fetch: greatest fetched_at, then greatest update_id."""
    payload = F.struct(*[c for c in S.POSTING_UPDATES.fieldNames() if c != "posting_id"])
    chosen = updates.groupBy("posting_id").agg(F.max_by(payload, F.struct("fetched_at", "update_id")).alias("w"))
    return chosen.select("posting_id", "w.*")


def merge_cleaned(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Cleaned postings whose derived columns are replaced by their latest re-fetch's.

    Raw columns and crawled_at stay; NULL derived values replace too; re-fetches
    of postings not in ``postings`` insert nothing. Only the latest re-fetches
    are cleaned, and only postings with a re-fetch are joined. ``postings`` is
    read twice and should be stored.
    """
    refetched = materialize(updates.select("posting_id").distinct(), "refetched-keys")
    postings, untouched = split_by_keys(postings, "posting_id", refetched)
    fresh = with_derived_columns(latest_updates(updates))
    fresh = fresh.select("posting_id", F.lit(True).alias("_hit"),
                         *[F.col(c).alias(f"_new_{c}") for c in S.DERIVED_COLUMNS])
    joined = postings.join(fresh, "posting_id", "left")
    replaced = {c: F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in S.DERIVED_COLUMNS}
    return joined.withColumns(replaced).select(*postings.columns).unionByName(untouched)


def pending_postings(postings: DataFrame) -> DataFrame:
    """Rows of a partly cleaned table that still need cleaning.

    A derived number is -1 (the "not cleaned yet" marker), or city or
    industry is NULL. A NULL headcount or salary alone is a parse result, not
    a pending row.
    """
    return postings.where(
        (F.col("headcount") == -1) | (F.col("salary_min") == -1)
        | F.col("city").isNull() | F.col("industry").isNull()
    )


AUDITED_FIELDS = ("headcount", "annual_min", "annual_max", "industry", "city", "title")


def update_field_changes(postings_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """(update_id, posting_id, field, old_value, new_value) for each cleaned field a re-fetch changes.

    Only re-fetches of stored postings; NULL differs from a value, NULL equals NULL.
    """
    distinct_updates = updates.dropDuplicates(["update_id"])
    new = with_derived_columns(distinct_updates).select(
        "update_id", "posting_id", *[F.col(f).alias(f"_new_{f}") for f in AUDITED_FIELDS])
    old = with_derived_columns(postings_raw).select(
        "posting_id", *[F.col(f).alias(f"_old_{f}") for f in AUDITED_FIELDS])
    joined = new.join(old, "posting_id")
    cells = [F.struct(F.lit(f).alias("field"), F.col(f"_old_{f}").cast("string").alias("old_value"),
                      F.col(f"_new_{f}").cast("string").alias("new_value"),
                      (~F.col(f"_old_{f}").eqNullSafe(F.col(f"_new_{f}"))).alias("differs"))
             for f in AUDITED_FIELDS]
    return joined.select("update_id", "posting_id", F.explode(F.array(*cells)).alias("c")).where(
        "c.differs").select("update_id", "posting_id", "c.field", "c.old_value", "c.new_value")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.


_RAW = "title_raw, industry_raw, location_raw, headcount_raw, salary_raw, company_type, education, experience"


def _versions_sql(original_filter: str = "TRUE", update_filter: str = "TRUE") -> str:
    return f"""
SELECT posting_id, {_RAW}, updated_at, update_id FROM (
  SELECT *, row_number() OVER (PARTITION BY posting_id
                               ORDER BY updated_at DESC, origin DESC, update_id DESC NULLS LAST) AS nth
  FROM (SELECT posting_id, {_RAW}, crawled_at AS updated_at, CAST(NULL AS BIGINT) AS update_id, 0 AS origin
        FROM job_postings WHERE {original_filter}
        UNION ALL
        SELECT DISTINCT posting_id, {_RAW}, fetched_at, update_id, 1
        FROM posting_updates WHERE {update_filter}))
WHERE nth = 1
"""


UPSERT_POSTING_UPDATES_SQL = _versions_sql()

POSTINGS_AS_OF_SQL = _versions_sql("crawled_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'",
                                   "fetched_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00'")

_UPDATE_COLUMNS = ("update_id, posting_id, fetched_at, title_raw, industry_raw, location_raw, headcount_raw, "
                   "salary_raw, company_type, education, experience")

MERGE_CLEANED_SQL = f"""
WITH base AS ({CLEANED_POSTINGS_SQL}),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY fetched_at DESC, update_id DESC) AS nth
  FROM posting_updates) WHERE nth = 1),
fresh AS ({cleaned_sql("latest", _UPDATE_COLUMNS)})
SELECT b.posting_id, b.title_raw, b.industry_raw, b.location_raw, b.headcount_raw, b.salary_raw,
       b.company_type, b.education, b.experience, b.crawled_at,
       CASE WHEN f.posting_id IS NULL THEN b.headcount ELSE f.headcount END AS headcount,\n       CASE WHEN f.posting_id IS NULL THEN b.headcount_status ELSE f.headcount_status END AS headcount_status,\n       CASE WHEN f.posting_id IS NULL THEN b.annual_min ELSE f.annual_min END AS annual_min,\n       CASE WHEN f.posting_id IS NULL THEN b.annual_max ELSE f.annual_max END AS annual_max,\n       CASE WHEN f.posting_id IS NULL THEN b.salary_min ELSE f.salary_min END AS salary_min,\n       CASE WHEN f.posting_id IS NULL THEN b.salary_max ELSE f.salary_max END AS salary_max,\n       CASE WHEN f.posting_id IS NULL THEN b.salary_status ELSE f.salary_status END AS salary_status,\n       CASE WHEN f.posting_id IS NULL THEN b.industry ELSE f.industry END AS industry,\n       CASE WHEN f.posting_id IS NULL THEN b.city ELSE f.city END AS city,\n       CASE WHEN f.posting_id IS NULL THEN b.title ELSE f.title END AS title
FROM base b LEFT JOIN fresh f ON f.posting_id = b.posting_id
"""

UPDATE_FIELD_CHANGES_SQL = f"""
WITH old AS ({CLEANED_POSTINGS_SQL}),
upd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS nth FROM posting_updates)
        WHERE nth = 1),
new AS ({cleaned_sql("upd", _UPDATE_COLUMNS)}),
pairs AS (SELECT k.update_id, k.posting_id,
                 [{{'f': 'headcount', 'o': CAST(o.headcount AS VARCHAR), 'n': CAST(k.headcount AS VARCHAR)}},
                  {{'f': 'annual_min', 'o': CAST(o.annual_min AS VARCHAR), 'n': CAST(k.annual_min AS VARCHAR)}},
                  {{'f': 'annual_max', 'o': CAST(o.annual_max AS VARCHAR), 'n': CAST(k.annual_max AS VARCHAR)}},
                  {{'f': 'industry', 'o': o.industry, 'n': k.industry}},
                  {{'f': 'city', 'o': o.city, 'n': k.city}},
                  {{'f': 'title', 'o': o.title, 'n': k.title}}] AS cells
          FROM new k JOIN old o ON o.posting_id = k.posting_id)
SELECT update_id, posting_id, c.f AS field, c.o AS old_value, c.n AS new_value
FROM (SELECT update_id, posting_id, unnest(cells) AS c FROM pairs)
WHERE c.o IS DISTINCT FROM c.n
"""

INCREMENTAL_CLEAN_SQL = cleaned_sql(
    f"(SELECT *, updated_at AS crawled_at FROM ({UPSERT_POSTING_UPDATES_SQL}))",
    "posting_id, " + _RAW + ", updated_at, update_id")
