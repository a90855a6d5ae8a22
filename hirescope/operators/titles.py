"""Title clusters: the many ways to write one job.

A title's core is what is left without the differences that never change the job:

1. full-width ASCII forms (U+FF01..U+FF5E) become their ASCII characters and
   the ideographic space a space (the mapping is generated from that rule);
2. letters are lower-cased;
3. bracketed segments (``【急招】``, ``(中级)``) are dropped, unless nothing
   else remains;
4. spaces and separator punctuation are dropped, keeping ``+`` and ``#``
   (``C++`` and ``C#`` are different jobs);
5. hiring words and levels at the start, and words for "post" at the end, are
   dropped, unless nothing else remains.

Different words for one role (``司机`` and ``驾驶员``, both "driver") cannot be
told from spelling, and similar ones (``经理``, "manager", and ``助理``,
"assistant") are different jobs. A sample of titles sorted into jobs by hand
decides: cores that it puts into one job are one cluster. Cores that the sample
does not hold are clusters of their own.

Variants are counted first per exact raw title (map-side partial
aggregation), then grouped by core, so a core held by a third of all postings
is no hot spot. Each cluster is named by its most frequent variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import col_of
from ..schema import TITLE_JOBS

FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "

# Bracketed notes: 【…】, […], (…) and, after width folding, (…) from （…）.
BRACKETED = r"【[^】]*】|\[[^\]]*\]|\([^)]*\)"
# Spaces and separator punctuation; + and # stay part of the title.
SEPARATORS = r"[\s\-_/\\|.,;:!?~*'\"`、，。：；！？·…]+"


def title_key(title: Column | str) -> Column:
    """The cluster key of a raw title."""
    t = F.lower(F.translate(col_of(title), FULL_WIDTH, HALF_WIDTH))
    bare = F.regexp_replace(F.regexp_replace(t, BRACKETED, ""), SEPARATORS, "")
    whole = F.regexp_replace(F.regexp_replace(t, r"[【】\[\]()]", ""), SEPARATORS, "")
    return F.when(bare == "", whole).otherwise(bare)


# "Urgently hiring", "hiring", "well paid"; then "junior", "middle", "senior", "expert"; then "post" and "staff".
# Something always remains of a title.
NO_PART_OF_THE_JOB = ("^(?:急招|急聘|诚聘|高薪)+(?=.)", "^(?:初级|中级|高级|资深)+(?=.)", "(?<=.)(?:岗位|岗|人员)$")


def title_core(title: Column | str) -> Column:
    """The title without spelling differences, hiring words, level and ending."""
    core = title_key(title)
    for words in NO_PART_OF_THE_JOB:
        core = F.regexp_replace(core, words, "")
    return core


def known_jobs(title_jobs: DataFrame) -> DataFrame:
    """(core, job): the job of each core in a sample of titles (title, job) sorted by hand.

    Titles without a job are left out. Where titles of one core were sorted
    into different jobs, most of them decide, then the smallest code.
    """
    votes = title_jobs.where("job IS NOT NULL").groupBy(title_core("title").alias("core"), "job").agg(F.count("*").alias("votes"))
    return votes.groupBy("core").agg(F.min_by("job", F.struct(-F.col("votes"), F.col("job"))).alias("job"))


def title_clusters(postings: DataFrame, title_jobs: DataFrame | None = None) -> DataFrame:
    """(cluster, title_raw, postings, cluster_postings, variants) per raw title.

    cluster is the cluster's most frequent raw title (ties: smallest text).
    Without a sample of sorted titles every core is a cluster.
    """
    if title_jobs is None:
        title_jobs = postings.sparkSession.createDataFrame([], TITLE_JOBS)
    variants = postings.groupBy("title_raw").agg(F.count(F.lit(1)).alias("postings")).withColumn("core", title_core("title_raw")) \
        .join(known_jobs(title_jobs), "core", "left") \
        .withColumn("_key", F.struct("job", F.when(F.col("job").isNull(), F.col("core")).alias("core")))
    clusters = variants.groupBy("_key").agg(
        F.min_by("title_raw", F.struct(-F.col("postings"), F.col("title_raw"))).alias("cluster"),
        F.sum("postings").alias("cluster_postings"),
        F.count(F.lit(1)).alias("variants"))
    return variants.join(clusters, "_key").select(
        "cluster", "title_raw", "postings", "cluster_postings", "variants")
