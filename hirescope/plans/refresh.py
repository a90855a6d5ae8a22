"""Keeping a dashboard's stored tables current after each crawl.

A refresh runs in stages, and each stage stores a table under one folder:

    postings    cleaned postings; each run adds those that are new or changed
    summary     merged measures per industry text; each run adds the texts that it touched
    vocabulary  the industry terms of the stored postings
    profiles    accounts with the professions they last chose
    report      the dashboard of every profession in use

Texts are parsed in the first stage only; all others read stored columns. A
refresh can stop anywhere. Run again, it finds what is missing by comparing the
tables with each other, and leaves the same contents as a run without a stop.
How the input was split into runs makes no difference either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import updates as U
from ..operators.dashboard import profession_report_from_summary, report_sql
from ..operators.history import report_changes
from ..operators.keys import split_by_keys
from ..operators.measures import DIMENSIONS, SUMMARY_COLUMNS, SUMMARY_SCHEMA, postings_summary, summary_sql
from ..operators.profiles import MAINTAIN_PROFILES_SQL, maintain_profiles
from ..operators.vocabulary import industry_vocabulary
from ..session import fresh_folder, materialize
from ..sources.snapshots import LoadedTable
from ..sources.tables import read_table
from .common import raw_postings

REPORT_SCHEMA = "profession string, metric string, rank int, name string, value long, accounts long"


class DashboardTables:
    """The stored tables of one dashboard, all under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.postings = LoadedTable(spark, f"{folder}/postings", U.STORED_SCHEMA)
        self.summary = LoadedTable(spark, f"{folder}/summary", SUMMARY_SCHEMA)
        self.vocabulary = LoadedTable(spark, f"{folder}/vocabulary", "term string, position int")
        self.profiles = LoadedTable(spark, f"{folder}/profiles", "account string, profession string")
        self.report = LoadedTable(spark, f"{folder}/report", REPORT_SCHEMA)

    def current_postings(self) -> DataFrame:
        """One row per posting: its newest cleaned version."""
        return U.current_versions(self.postings.read().drop("load"))

    def summary_input(self) -> DataFrame:
        """The current postings with the columns that a summary reads, so no others are moved to find them."""
        return U.current_versions(self.postings.read().select(
            "posting_id", "industry_raw", "headcount", "annual_min", "annual_max", *DIMENSIONS, "updated_at", "update_id"))

    def current_summary(self) -> DataFrame:
        """The rows of each industry text's last summary."""
        stored = self.summary.read()
        if len(self.summary.loads()) > 1:
            # Only texts that were summarised again have rows to leave out.
            again = materialize(stored.groupBy(F.col("industry_raw").alias("text")).agg(F.min("load").alias("first"), F.max("load").alias("last"))
                                .where("first < last").select("text", "last"), "texts-summarised-again")
            several, single = split_by_keys(stored, "industry_raw", again.select("text"))
            replaced = F.col("industry_raw").eqNullSafe(F.col("text")) & (F.col("load") < F.col("last"))
            stored = single.unionByName(several.join(again, replaced, "left_anti"))
        return stored.where("dimension IS NOT NULL").select(*SUMMARY_COLUMNS)

    def stored_summary(self) -> DataFrame:
        """The current summary for several readers: the first load as it is stored, later ones put together once."""
        summary = self.current_summary()
        return materialize(summary, "summary") if len(self.summary.loads()) > 1 else summary


def store_postings(tables: DashboardTables, postings_raw: DataFrame, updates: DataFrame) -> None:
    """Clean and store the postings and re-fetches that are new or newer than the stored ones."""
    tables.postings.add(U.versions_to_store(tables.postings.read(), postings_raw, updates))


def refresh_summary(tables: DashboardTables) -> None:
    """Summarise again the industry texts that loads since the last summary touched.

    A load touches the texts of its postings, old and new. A maximum or a
    smallest spelling cannot be taken back, so these texts are summarised
    anew, from their own current postings. A text that lost its last posting
    gets a row without a dimension, which replaces its earlier rows.
    """
    loads = tables.postings.loads()
    summarised = max(tables.summary.loads(), default=-1)
    if not loads or max(loads) <= summarised:
        return
    versions = tables.postings.read()
    if summarised < 0:
        tables.summary.write(max(loads), postings_summary(tables.summary_input()))
        return
    changed = materialize(versions.where(F.col("load") > summarised).select("posting_id").distinct(), "changed-postings")
    theirs, _ = split_by_keys(versions.select("posting_id", "industry_raw"), "posting_id", changed)
    texts = materialize(theirs.join(changed, "posting_id", "left_semi").select(F.col("industry_raw").alias("text")).distinct(), "touched-texts")
    current = tables.summary_input().join(texts, F.col("industry_raw").eqNullSafe(F.col("text")), "left_semi")
    gone = texts.select(F.col("text").alias("industry_raw"))
    tables.summary.write(max(loads), postings_summary(current).unionByName(gone, allowMissingColumns=True))


def professions_in_use(profiles: DataFrame) -> DataFrame:
    """(profession, accounts): every profession text of the profiles, compared exactly."""
    return profiles.where("profession != ''").groupBy("profession").agg(F.count("*").alias("accounts"))


def refresh_dashboard(tables: DashboardTables, postings_raw: DataFrame, updates: DataFrame, accounts: DataFrame, signups: DataFrame,
                      changes: DataFrame) -> DataFrame:
    """Bring all stored tables up to date and return the report."""
    store_postings(tables, postings_raw, updates)
    refresh_summary(tables)
    summary = tables.stored_summary()
    tables.vocabulary.add(industry_vocabulary(summary))
    tables.profiles.add(maintain_profiles(accounts, signups, changes))
    used = materialize(professions_in_use(tables.profiles.newest()), "professions")
    tables.report.add(profession_report_from_summary(summary, used).join(used, "profession"))
    return tables.report.newest()


def run_refresh_dashboard(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Refresh the tables under ``folder`` from the stored input; by default new ones."""
    tables = DashboardTables(spark, folder or fresh_folder(spark, "dashboard"))
    return refresh_dashboard(tables, raw_postings(spark, data_dir), *(
        read_table(spark, data_dir, name) for name in ("posting_updates", "accounts", "signups", "profession_changes")))


def run_refresh_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The summary of the postings, brought up to date after a load of re-fetches."""
    tables = DashboardTables(spark, folder or fresh_folder(spark, "summary"))
    for updates in (spark.createDataFrame([], S.POSTING_UPDATES), read_table(spark, data_dir, "posting_updates")):
        store_postings(tables, raw_postings(spark, data_dir), updates)
        refresh_summary(tables)
    return tables.current_summary()


def run_report_changes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What a load of re-fetches changes on the dashboards of the requested professions."""
    tables = DashboardTables(spark, folder or fresh_folder(spark, "report_changes"))
    professions, reports = read_table(spark, data_dir, "professions"), []
    for updates in (spark.createDataFrame([], S.POSTING_UPDATES), read_table(spark, data_dir, "posting_updates")):
        store_postings(tables, raw_postings(spark, data_dir), updates)
        refresh_summary(tables)
        summary = tables.stored_summary()
        reports.append(profession_report_from_summary(summary, professions))
    return report_changes(*reports)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.

REFRESH_SUMMARY_SQL = summary_sql(U.INCREMENTAL_CLEAN_SQL)

REFRESH_DASHBOARD_SQL = f"""
WITH used AS (SELECT profession, CAST(count(*) AS BIGINT) AS accounts FROM ({MAINTAIN_PROFILES_SQL})
              WHERE profession <> '' GROUP BY profession)
SELECT r.*, u.accounts
FROM ({report_sql(f"SELECT profession FROM ({MAINTAIN_PROFILES_SQL}) WHERE profession <> ''", U.INCREMENTAL_CLEAN_SQL)}) r
JOIN used u USING (profession)
"""
