"""What accounts did before they logged in, and what is new since.

One account, such as a shared guest account, can hold a large part of all
logins and searches. Its events are therefore never gathered in one place:
they are grouped by account and hour, and only one row per hour, which the
calendar bounds, is carried on to later hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold
from ..session import materialize
from .cleaning import CLEANED_POSTINGS_SQL
from .matching import match_texts
from .profiles import last_logins


def valid_logins(changes: DataFrame) -> DataFrame:
    return changes.where("profession != ''")


def last_search_before(logins: DataFrame, searches: DataFrame) -> DataFrame:
    """(account, profession, keyword): each login with the last search its account made before it, NULL without any.

    Accounts compare folded. A search at the moment of the login counts as
    before it; of searches at one moment the one with the largest search_id is
    the last.
    """
    searched = searches.where("account IS NOT NULL").select(
        fold("account").alias("account"), F.col("searched_at").alias("at"), F.lit(0).alias("login"), "search_id",
        F.struct("keyword").alias("search"), F.lit(None).cast("string").alias("profession"))
    logged = logins.select(
        fold("account").alias("account"), F.col("changed_at").alias("at"), F.lit(1).alias("login"), F.lit(None).cast("long").alias("search_id"),
        F.lit(None).cast("struct<keyword:string>").alias("search"), "profession")
    events = searched.unionByName(logged).withColumn("hour", F.date_trunc("hour", "at"))

    within = Window.partitionBy("account", "hour").orderBy("at", "login", "search_id").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("search", F.last("search", True).over(within)).where("login = 1")
    # What each hour leaves to the later ones: its last search, or that of the last hour that had one.
    hours = events.groupBy("account", "hour").agg(F.max_by("search", F.when(F.col("login") == 0, F.struct("at", "search_id"))).alias("search"))
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(F.col("account").alias("of"), F.col("hour").alias("then"), F.last("search", True).over(earlier).alias("carried"))
    return found.join(carried, F.expr("account <=> of AND hour <=> then"), "left") \
        .select("account", "profession", F.coalesce("search", "carried").getField("keyword").alias("keyword"))


def searches_before_login(searches: DataFrame, changes: DataFrame) -> DataFrame:
    """(keyword, profession, logins, accounts): which typed searches lead to which professions."""
    return last_search_before(valid_logins(changes), searches).groupBy("keyword", "profession").agg(
        F.count("*").alias("logins"), F.count_distinct("account").alias("accounts"))


def count_later_postings(postings: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (needle, since) with the postings and openings of matching postings crawled after ``since``.

    Hours after the moment's own come from running totals per needle, over one
    row per hour. Inside its own hour the postings are counted one by one.
    """
    hour = F.date_trunc("hour", "crawled_at")
    crawled = postings.where("industry_raw IS NOT NULL AND crawled_at IS NOT NULL").select("industry_raw", "crawled_at", hour.alias("hour"), "headcount")
    pairs = materialize(match_texts(crawled, "industry_raw", moments, "needle"), "needle-texts")
    asked = moments.select("needle", "since", F.date_trunc("hour", "since").alias("hour"))

    per_text = crawled.groupBy("industry_raw", "hour").agg(F.count("*").alias("postings"), F.sum("headcount").alias("openings"))
    none = asked.select("needle", "hour", F.lit(0).alias("postings"), F.lit(0).alias("openings"))
    hours = per_text.join(pairs, "industry_raw").select("needle", "hour", "postings", "openings").unionByName(none) \
        .groupBy("needle", "hour").agg(F.sum("postings").alias("postings"), F.sum("openings").alias("openings"))
    later = Window.partitionBy("needle").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    after = hours.select("needle", "hour", F.sum("postings").over(later).alias("more_postings"), F.sum("openings").over(later).alias("more_openings"))

    same_hour = crawled.join(pairs, "industry_raw").join(asked.select("needle", "hour").distinct(), ["needle", "hour"], "left_semi") \
        .select("needle", "hour", F.col("crawled_at").alias("at"), F.lit(1).alias("posting"), "headcount")
    events = same_hour.unionByName(asked.select("needle", "hour", F.col("since").alias("at"), F.lit(0).alias("posting"),
                                                F.lit(None).cast("int").alias("headcount")))
    # From the latest on; a posting crawled at the very moment comes after it and doesn't count.
    down_to = Window.partitionBy("needle", "hour").orderBy(F.desc("at"), "posting").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumns({"postings": F.sum("posting").over(down_to), "openings": F.sum("headcount").over(down_to)}).where("posting = 0")
    return counted.join(after, ["needle", "hour"]).selectExpr(
        "needle", "at AS since", "postings + coalesce(more_postings, 0L) AS postings",
        "coalesce(openings, 0L) + coalesce(more_openings, 0L) AS openings")


def new_since_last_login(postings: DataFrame, accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """For each account that ever logged in: its profession and the cleaned postings for it since its last login.

    Postings meet the distinct professions and moments only, never the accounts.
    """
    names = accounts.groupBy(fold("account").alias("key")).agg(F.min("account").alias("account"))
    logins = last_logins(changes).select(fold("account").alias("key"), "profession", F.col("changed_at").alias("last_login"))
    last = materialize(names.join(logins, "key").drop("key").withColumn("needle", F.lower("profession")), "last-logins")
    counts = count_later_postings(postings, last.select("needle", F.col("last_login").alias("since")).distinct())
    return last.join(counts.withColumnRenamed("since", "last_login"), ["needle", "last_login"]) \
        .select("account", "profession", "last_login", "postings", "openings")


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.

SEARCHES_BEFORE_LOGIN_SQL = """
WITH found AS (
  SELECT c.change_id, lower(rtrim(c.account)) AS account, c.profession, s.keyword
  FROM profession_changes c LEFT JOIN keyword_searches s
    ON lower(rtrim(s.account)) = lower(rtrim(c.account)) AND s.searched_at <= c.changed_at
  WHERE c.profession <> ''
  QUALIFY row_number() OVER (PARTITION BY c.change_id ORDER BY s.searched_at DESC NULLS LAST, s.search_id DESC) = 1)
SELECT keyword, profession, CAST(count(*) AS BIGINT) AS logins, CAST(count(DISTINCT account) AS BIGINT) AS accounts
FROM found GROUP BY keyword, profession
"""

NEW_SINCE_LAST_LOGIN_SQL = f"""
WITH postings AS ({CLEANED_POSTINGS_SQL}),
names AS (SELECT lower(rtrim(account)) AS k, min(account) AS account FROM accounts GROUP BY 1),
logins AS (SELECT lower(rtrim(account)) AS k, profession, changed_at FROM profession_changes WHERE profession <> ''
           QUALIFY row_number() OVER (PARTITION BY lower(rtrim(account)) ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT n.account, l.profession, l.changed_at AS last_login, CAST(count(p.posting_id) AS BIGINT) AS postings,
       CAST(coalesce(sum(p.headcount), 0) AS BIGINT) AS openings
FROM names n JOIN logins l USING (k)
LEFT JOIN postings p ON contains(lower(p.industry_raw), lower(l.profession)) AND p.crawled_at > l.changed_at
GROUP BY n.account, l.profession, l.changed_at
"""
