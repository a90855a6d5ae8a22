"""How postings and reports changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.text import fold
from .cleaning import CLEANED_POSTINGS_SQL
from .dashboard import report_sql
from .updates import INCREMENTAL_CLEAN_SQL, all_versions


def posting_history(postings_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each posting's texts with the period in which it was valid: from valid_from, before valid_to.

    Versions are ordered by their own stamps, so late deliveries take their
    place. Neighbours with equal texts are one version; a text that returns
    after another is a new one. The last version has no valid_to. All steps
    share one shuffle on posting_id.
    """
    in_time = Window.partitionBy("posting_id").orderBy("updated_at", F.col("update_id").asc_nulls_first())
    following = F.lead("updated_at").over(in_time)
    # Of equal stamps the last one counts: a re-fetch after the original row, a larger update_id after a smaller.
    candidates = all_versions(postings_raw, updates).withColumn("next", following).where("next IS NULL OR next != updated_at")
    texts = F.struct(*S.RAW_TEXT_COLUMNS)
    versions = candidates.withColumn("same", F.lag(texts).over(in_time).eqNullSafe(texts)).where("NOT same")
    return versions.select("posting_id", *S.RAW_TEXT_COLUMNS, F.col("updated_at").alias("valid_from"), following.alias("valid_to"))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries of two reports that differ in rank or value, or that only one of them has.

    Entries belong together when their names differ in case and trailing
    spaces at most; a change of spelling alone gives no row.
    """
    old, new = (report.select(*(F.col(c).alias(f"{age}_{c}") for c in report.columns), fold("name").alias(f"{age}_key"))
                for age, report in (("old", before), ("new", after)))
    joined = old.join(new, F.expr("old_profession = new_profession AND old_metric = new_metric AND old_key <=> new_key"), "full")
    changed = joined.where("NOT (old_rank <=> new_rank AND old_value <=> new_value)")
    name = F.when(F.col("new_metric").isNull(), F.col("old_name")).otherwise(F.col("new_name"))
    return changed.select(F.coalesce("new_profession", "old_profession").alias("profession"), F.coalesce("new_metric", "old_metric").alias("metric"),
                          name.alias("name"), "old_rank", "old_value", "new_rank", "new_value")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.

_TEXTS = ", ".join(S.RAW_TEXT_COLUMNS)

POSTING_HISTORY_SQL = f"""
WITH candidates AS (
  SELECT posting_id, {_TEXTS}, crawled_at AS stamp, -1 AS update_id FROM job_postings
  UNION ALL SELECT posting_id, {_TEXTS}, fetched_at, update_id FROM posting_updates),
one AS (SELECT *, row({_TEXTS}) AS texts FROM candidates
        QUALIFY row_number() OVER (PARTITION BY posting_id, stamp ORDER BY update_id DESC) = 1),
started AS (SELECT * FROM one QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY posting_id ORDER BY stamp))
SELECT posting_id, {_TEXTS}, stamp AS valid_from, lead(stamp) OVER (PARTITION BY posting_id ORDER BY stamp) AS valid_to FROM started
"""

_REQUESTED = "SELECT profession FROM professions"

REPORT_CHANGES_SQL = f"""
WITH b AS (SELECT *, coalesce(lower(rtrim(name)), chr(1)) AS k FROM ({report_sql(_REQUESTED, CLEANED_POSTINGS_SQL)})),
a AS (SELECT *, coalesce(lower(rtrim(name)), chr(1)) AS k FROM ({report_sql(_REQUESTED, INCREMENTAL_CLEAN_SQL)}))
SELECT profession, metric, CASE WHEN a.rank IS NULL THEN b.name ELSE a.name END AS name,
       b.rank AS old_rank, b.value AS old_value, a.rank AS new_rank, a.value AS new_value
FROM b FULL JOIN a USING (profession, metric, k)
WHERE b.rank IS DISTINCT FROM a.rank OR b.value IS DISTINCT FROM a.value
"""
