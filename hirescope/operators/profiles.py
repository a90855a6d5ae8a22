"""Dashboard accounts: registration, profession logins, tokens and popularity.

Account names compare folded (lower-cased, trailing spaces removed), so
``Guest`` and ``guest `` are the same account. Every step is a grouped
aggregation or an equi-join on that folded key; a heavily used account such
as ``guest`` is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold
from .ranking import with_position


def append_new_profiles(profiles: DataFrame, signups: DataFrame) -> DataFrame:
    """Profiles plus one row (account, '') per accepted sign-up.

    Attempts are decided in (signed_at, signup_id) order: an attempt is refused
    when its name is NULL or empty, or when its folded name is already taken by
    a profile or an earlier accepted attempt. So per new folded name exactly
    the earliest attempt is accepted.
    """
    taken = profiles.select(fold("account").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    attempts = (
        signups.where(F.col("account").isNotNull() & (F.col("account") != ""))
        .withColumn("_key", fold("account"))
        .join(taken, "_key", "left_anti")
    )
    accepted = attempts.groupBy("_key").agg(
        F.min_by("account", F.struct("signed_at", "signup_id")).alias("account"))
    added = accepted.select("account", F.lit("").alias("profession"))
    return profiles.select("account", "profession").unionByName(added)


def first_attempts(signups: DataFrame) -> DataFrame:
    """The earliest valid sign-up per folded name; all that registration needs of ``signups``."""
    valid = signups.where(F.col("account").isNotNull() & (F.col("account") != ""))
    earliest = F.min_by(F.struct(*signups.columns), F.struct("signed_at", "signup_id"))
    return valid.groupBy(fold("account")).agg(earliest.alias("s")).select("s.*")


def last_logins(changes: DataFrame) -> DataFrame:
    """The latest valid login per folded account; all that profiles need of ``changes``."""
    valid = changes.where(F.col("profession").isNotNull() & (F.col("profession") != ""))
    latest = F.max_by(F.struct(*changes.columns), F.struct("changed_at", "change_id"))
    return valid.groupBy(fold("account")).agg(latest.alias("c")).select("c.*")


def latest_professions(changes: DataFrame) -> DataFrame:
    """(_key, new_profession): each folded account's latest valid login.

    A login is valid when its profession is neither NULL nor empty; the latest
    has the greatest changed_at, then the greatest change_id.
    """
    valid = changes.where(F.col("profession").isNotNull() & (F.col("profession") != ""))
    return valid.groupBy(fold("account").alias("_key")).agg(
        F.max_by("profession", F.struct("changed_at", "change_id")).alias("new_profession"))


def update_professions(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every profile row, its profession replaced by its folded account's latest valid login.

    Logins of unknown accounts are ignored; late logins count by changed_at.
    """
    latest = latest_professions(changes)
    joined = profiles.withColumn("_key", fold("account")).join(latest, "_key", "left")
    return joined.withColumn("profession", F.coalesce("new_profession", "profession")).drop("_key", "new_profession")


def maintain_profiles(accounts: DataFrame, signups: DataFrame, changes: DataFrame) -> DataFrame:
    """Register sign-ups, then apply logins: the new profiles snapshot (account, profession)."""
    profiles = append_new_profiles(accounts, signups)
    return update_professions(profiles, changes).select("account", "profession")


def popular_professions(accounts: DataFrame) -> DataFrame:
    """(rank, name, accounts): professions by how many accounts chose them."""
    chosen = accounts.where(F.rtrim("profession") != "")
    groups = chosen.groupBy(fold("profession").alias("_key")).agg(
        F.min("profession").alias("name"), F.count(F.lit(1)).alias("accounts"))
    ranked = with_position(groups, [F.desc("accounts"), F.asc("name")], "rank")
    return ranked.select("rank", "name", "accounts")


def resolve_tokens(accounts: DataFrame) -> DataFrame:
    """(token, account, profession) for each non-empty token whose holder has a profession.

    When several accounts hold a token, the latest created wins, then the
    greatest account name.
    """
    holders = accounts.where(F.col("token").isNotNull() & (F.col("token") != ""))
    chosen = holders.groupBy("token").agg(
        F.max_by(F.struct("account", "profession"), F.struct("created_at", "account")).alias("w"))
    return chosen.select("token", "w.account", "w.profession").where(
        F.col("profession").isNotNull() & (F.col("profession") != ""))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.

APPEND_NEW_PROFILES_SQL = """
WITH taken AS (SELECT DISTINCT lower(rtrim(account)) AS k FROM accounts),
attempts AS (SELECT *, lower(rtrim(account)) AS k,
                    row_number() OVER (PARTITION BY lower(rtrim(account)) ORDER BY signed_at, signup_id) AS nth
             FROM signups WHERE account IS NOT NULL AND account <> '')
SELECT account, profession FROM accounts
UNION ALL
SELECT a.account, '' FROM attempts a WHERE a.nth = 1 AND a.k NOT IN (SELECT k FROM taken WHERE k IS NOT NULL)
"""

UPDATE_PROFESSIONS_SQL = """
WITH latest AS (
  SELECT k, profession FROM (
    SELECT lower(rtrim(account)) AS k, profession,
           row_number() OVER (PARTITION BY lower(rtrim(account)) ORDER BY changed_at DESC, change_id DESC) AS nth
    FROM profession_changes WHERE profession IS NOT NULL AND profession <> '') WHERE nth = 1)
SELECT a.account, a.created_at, coalesce(l.profession, a.profession) AS profession
FROM accounts a LEFT JOIN latest l ON l.k = lower(rtrim(a.account))
"""

MAINTAIN_PROFILES_SQL = f"""
WITH profiles AS ({APPEND_NEW_PROFILES_SQL}),
latest AS (
  SELECT k, profession FROM (
    SELECT lower(rtrim(account)) AS k, profession,
           row_number() OVER (PARTITION BY lower(rtrim(account)) ORDER BY changed_at DESC, change_id DESC) AS nth
    FROM profession_changes WHERE profession IS NOT NULL AND profession <> '') WHERE nth = 1)
SELECT p.account, coalesce(l.profession, p.profession) AS profession
FROM profiles p LEFT JOIN latest l ON l.k = lower(rtrim(p.account))
"""

POPULAR_PROFESSIONS_SQL = """
WITH g AS (SELECT min(profession) AS name, count(*) AS accounts FROM accounts
           WHERE rtrim(profession) <> '' GROUP BY lower(rtrim(profession)))
SELECT CAST(row_number() OVER (ORDER BY accounts DESC, name ASC) AS INTEGER) AS rank, name,
       CAST(accounts AS BIGINT) AS accounts
FROM g
"""

RESOLVE_TOKENS_SQL = """
SELECT token, account, profession FROM (
  SELECT token, account, profession,
         row_number() OVER (PARTITION BY token ORDER BY created_at DESC, account DESC) AS nth
  FROM accounts WHERE token IS NOT NULL AND token <> '')
WHERE nth = 1 AND profession IS NOT NULL AND profession <> ''
"""
