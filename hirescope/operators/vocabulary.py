"""Industry vocabulary: the terms users pick a profession from, and their use.

Raw industry text lists one to three industries, and a term may itself hold
``/`` or brackets; the vocabulary splits at / , ， 、 （ ） ( ) and the
apostrophe and keeps each non-empty piece exactly (case and spaces kept).
Distinct texts are split, not rows: the text holding a tenth of all postings
is split once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.salary import avg_midpoint
from ..functions.text import TERM_SPLIT_PATTERN, industry_terms
from ..session import materialize
from .matching import match_texts
from .ranking import with_position


def distinct_industry_texts(postings: DataFrame) -> DataFrame:
    """(industry_raw, postings): each distinct non-NULL raw industry text and its row count."""
    return (
        postings.where(F.col("industry_raw").isNotNull())
        .groupBy("industry_raw")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def industry_vocabulary(postings: DataFrame) -> DataFrame:
    """(term, position): distinct terms in code-point order, numbered 1..n."""
    texts = postings.select("industry_raw").where(F.col("industry_raw").isNotNull()).distinct()
    pieces = texts.select(F.explode(F.split("industry_raw", TERM_SPLIT_PATTERN)).alias("term"))
    terms = pieces.where(F.col("term") != "").distinct()
    return with_position(terms, [F.col("term")]).select("term", "position")


def search_vocabulary(vocabulary: DataFrame, keywords: DataFrame) -> DataFrame:
    """(keyword, term, position): terms that contain each distinct keyword, case ignored.

    The empty keyword matches nothing; blank keywords are ordinary text.
    """
    typed = keywords.select("keyword").where(F.col("keyword") != "").distinct()
    pairs = match_texts(vocabulary, "term", typed, "keyword")
    return pairs.join(vocabulary.select("term", "position"), "term").select("keyword", "term", "position")


def keyword_search_hits(searches: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(keyword, searches, searchers, terms) per distinct typed keyword."""
    usage = searches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("account").alias("searchers"),
    )
    found = search_vocabulary(vocabulary, searches).groupBy("keyword").agg(F.count(F.lit(1)).alias("terms"))
    return usage.join(found, "keyword", "left").select(
        "keyword", "searches", "searchers", F.coalesce("terms", F.lit(0)).cast("long").alias("terms"))


def industry_cooccurrence(postings: DataFrame) -> DataFrame:
    """(term_a, term_b, postings, openings): how often two terms are listed together.

    Postings are first reduced to one row per distinct industry text with its
    row count and openings, so the pairs of a text are generated once.
    """
    texts = (
        postings.where(F.col("industry_raw").isNotNull())
        .groupBy("industry_raw")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("headcount").alias("h"))
        .withColumn("_t", F.array_sort(industry_terms("industry_raw")))
        .where(F.size("_t") >= 2)
    )
    pairs = texts.select(
        "n", "h",
        F.explode(F.expr(
            "flatten(transform(sequence(1, size(_t) - 1), "
            "i -> transform(slice(_t, i + 1, size(_t) - i), b -> named_struct('a', _t[i - 1], 'b', b))))"
        )).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b")).agg(
        F.sum("n").cast("long").alias("postings"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"),
    )


def industry_links(postings: DataFrame) -> DataFrame:
    """(term_a, term_b): each industry text's first term with each of its others.

    Enough to connect all terms of a text, without all their pairs.
    """
    texts = postings.select("industry_raw").distinct().select(industry_terms("industry_raw").alias("_t"))
    return texts.where(F.size("_t") >= 2).select(
        F.col("_t")[0].alias("term_a"), F.explode(F.expr("slice(_t, 2, size(_t) - 1)")).alias("term_b")).distinct()


def connected_terms(vocabulary: DataFrame, links: DataFrame) -> DataFrame:
    """(term, component, size): terms that ``links`` joins into connected families.

    Label propagation: every term starts labelled with itself; each round a
    term takes the smallest label among itself and its neighbours, then the
    label of its label (pointer jumping), until no label changes. The result
    is the smallest term of each component, whatever the number of rounds.
    Each round's labels are written to the shared storage, which keeps the
    plan short and survives lost executors.
    """
    edges = links.select(F.col("term_a").alias("u"), F.col("term_b").alias("v"))
    edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    edges = materialize(edges, "term_edges")
    labels = vocabulary.select(F.col("term").alias("u"), F.col("term").alias("label"))
    while True:
        offered = edges.join(labels, "u").select(F.col("v").alias("u"), "label")
        relaxed = labels.unionByName(offered).groupBy("u").agg(F.min("label").alias("label"))
        jumped = relaxed.alias("x").join(relaxed.alias("y"), F.col("x.label") == F.col("y.u"), "left").select(
            F.col("x.u").alias("u"), F.least(F.col("x.label"), F.coalesce(F.col("y.label"), F.col("x.label"))).alias("label"))
        jumped = materialize(jumped, "term_labels")
        changed = jumped.join(labels, ["u", "label"], "left_anti").limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("u").alias("term"), F.col("label").alias("component"), F.col("size").cast("long"))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.

DISTINCT_INDUSTRY_TEXTS_SQL = """
SELECT industry_raw, CAST(count(*) AS BIGINT) AS postings FROM job_postings
WHERE industry_raw IS NOT NULL GROUP BY industry_raw
"""

INDUSTRY_VOCABULARY_SQL = r"""
WITH terms AS (
  SELECT DISTINCT term FROM (
    SELECT unnest(regexp_split_to_array(industry_raw, '[/,，、（）()'']')) AS term
    FROM (SELECT DISTINCT industry_raw FROM job_postings WHERE industry_raw IS NOT NULL))
  WHERE term <> '')
SELECT term, CAST(row_number() OVER (ORDER BY term) AS INTEGER) AS position FROM terms
"""

SEARCH_VOCABULARY_SQL = f"""
WITH v AS ({INDUSTRY_VOCABULARY_SQL}),
k AS (SELECT DISTINCT keyword FROM keyword_searches WHERE keyword <> '')
SELECT k.keyword, v.term, v.position FROM k JOIN v ON contains(lower(v.term), lower(k.keyword))
"""

KEYWORD_SEARCH_HITS_SQL = f"""
WITH hits AS (SELECT keyword, count(*) AS terms FROM ({SEARCH_VOCABULARY_SQL}) GROUP BY keyword),
usage AS (SELECT keyword, count(*) AS searches, count(DISTINCT account) AS searchers
          FROM keyword_searches GROUP BY keyword)
SELECT u.keyword, CAST(u.searches AS BIGINT) AS searches, CAST(u.searchers AS BIGINT) AS searchers,
       CAST(coalesce(h.terms, 0) AS BIGINT) AS terms
FROM usage u LEFT JOIN hits h ON h.keyword = u.keyword
"""

INDUSTRY_COOCCURRENCE_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, industry_raw,
         CAST(CASE WHEN headcount_raw IS NULL THEN NULL
                   WHEN NOT contains(headcount_raw, '招') THEN 1
                   WHEN regexp_matches(trim(replace(replace(replace(headcount_raw, '招', ''), '人', ''), '若干', '2')),
                                       '\A[0-9]{1,9}\z')
                   THEN CAST(trim(replace(replace(replace(headcount_raw, '招', ''), '人', ''), '若干', '2')) AS INTEGER)
              END AS INTEGER) AS headcount
  FROM job_postings WHERE industry_raw IS NOT NULL),
terms AS (SELECT DISTINCT rid, term FROM (
            SELECT rid, unnest(regexp_split_to_array(industry_raw, '[/,，、（）()'']')) AS term FROM rows)
          WHERE term <> '')
SELECT a.term AS term_a, b.term AS term_b, CAST(count(*) AS BIGINT) AS postings,
       CAST(coalesce(sum(r.headcount), 0) AS BIGINT) AS openings
FROM terms a JOIN terms b ON a.rid = b.rid AND a.term < b.term JOIN rows r ON r.rid = a.rid
GROUP BY a.term, b.term
"""


def industry_family_report(postings: DataFrame, components: DataFrame) -> DataFrame:
    """(family, size, postings, openings, salary_rows, avg_salary) per family of industry terms.

    All terms of one posting are linked to each other, so each posting with
    industry text belongs to exactly one family, found through its first
    term. Postings are reduced to one row per distinct industry text before
    the join; the components table has one row per vocabulary term.
    """
    s = (F.col("annual_min") + F.col("annual_max")).cast("decimal(38,0)")
    texts = postings.where(F.col("industry_raw").isNotNull()).groupBy("industry_raw").agg(
        F.count(F.lit(1)).alias("n"), F.sum("headcount").alias("h"),
        F.count(s).alias("rows"), F.sum(s).alias("s"))
    keyed = texts.withColumn("term", F.try_element_at(
        F.filter(F.split("industry_raw", TERM_SPLIT_PATTERN), lambda x: x != F.lit("")), F.lit(1)))
    joined = keyed.join(components.select("term", F.col("component").alias("family"), "size"), "term")
    per = joined.groupBy("family", "size").agg(
        F.sum("n").cast("long").alias("postings"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("openings"),
        F.sum("rows").cast("long").alias("salary_rows"),
        F.sum("s").alias("_s"))
    return per.select("family", "size", "postings", "openings", "salary_rows",
                      avg_midpoint("_s", "salary_rows").alias("avg_salary"))
