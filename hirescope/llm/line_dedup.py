"""Boilerplate lines, judged by how common they are within their own site.

Menus, cookie notices and footers stand on most pages of one site and nowhere
else, so a line's frequency is taken relative to its site: the pages of the
site that hold the line, divided by all pages of the site. Lines above a ratio
are dropped from every page of that site.

Pages with the same lines count once, in both numbers. Otherwise a text with
many copies would make all its own lines common and be cut to nothing.

Everything is a DataFrame expression. Pages are never shuffled whole for the
counts: only their 16-byte line keys are, once per distinct page and scan task.
Common lines are few by arithmetic: a site whose pages have L different lines
on average has at most L / ratio lines above the ratio. They are stored as one
short list per site and joined to the pages.

Lines compare without surrounding white space; blank lines are never dropped.
A null site is a site of its own. Null texts stay null and count, like blank
ones, as one page without lines. A site with fewer than ``min_pages`` distinct
pages holding the line keeps it. Pages whose URL is invalid have no host and
make up one site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

# Sections of a large site have menus and notices of their own, which a twentieth of its pages may hold.
MAX_RATIO = 0.05
# On small sites one page, or a page and its edited copy, would be enough for the ratio.
MIN_PAGES = 3


def _line_key(line: str) -> str:
    """SQL for a 128-bit key of a trimmed line."""
    return f"unhex(md5(trim(BOTH ' \t\r' FROM {line})))"


def common_lines(pages: DataFrame, site: str, text_column: str, max_ratio: float, min_pages: int) -> DataFrame:
    """(_site, _common): for each site with boilerplate, the keys of its common lines."""
    distinct = pages.select(F.expr(site).alias("_site"), F.expr(
        f"coalesce(array_distinct(transform(filter(split({text_column}, '\n'), l -> trim(BOTH ' \t\r' FROM l) != ''),"
        f" l -> {_line_key('l')})), array())").alias("_keys")).distinct()
    # Each page also counts under a null key, which makes the site's total, so texts are split once.
    counts = materialize(distinct.select("_site", F.explode(F.expr("array_append(_keys, CAST(NULL AS BINARY))")).alias("_key"))
                         .groupBy("_site", "_key").agg(F.count("*").alias("_holding"))
                         .where((F.col("_holding") >= min_pages) | F.col("_key").isNull()), "line-counts")
    totals = counts.where("_key IS NULL").select("_site", F.col("_holding").alias("_pages"))
    common = counts.where("_key IS NOT NULL").alias("h").join(totals.alias("t"), F.expr("h._site <=> t._site")) \
        .where(F.col("_holding") > F.lit(max_ratio) * F.col("_pages"))
    return common.groupBy("h._site").agg(F.collect_list("_key").alias("_common"))


def drop_common_lines(pages: DataFrame, site: str, text_column: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES, max_loss: float = 1.0) -> DataFrame:
    """``pages`` without the lines held by more than ``max_ratio`` of their site's distinct pages.

    ``site`` is a SQL expression. Rows and columns stay as they are but for
    the text, and a new column ``lines_dropped`` counts the lines taken out.

    A page that would lose more than ``max_loss`` of its characters stays as it
    is. So much in common with other pages makes it a copy of them with small
    changes, whose text would otherwise vanish from all copies.
    """
    common = materialize(common_lines(pages, site, text_column, max_ratio, min_pages), "common-lines")
    # The page travels as one value, so none of its columns can clash with those of the join.
    rows = pages.select(F.struct("*").alias("page"), F.expr(site).alias("page_site"), F.col(text_column).alias("text"))
    kept = rows.join(common, F.expr("page_site <=> _site"), "left").withColumn("kept", F.expr(
        f"filter(split(text, '\n'), l -> NOT array_contains(_common, {_line_key('l')}))"))
    rest = F.array_join("kept", "\n")
    changed = F.expr("_common IS NOT NULL AND text IS NOT NULL") & (F.length(rest) >= F.lit(1 - max_loss) * F.length("text"))
    text = F.when(changed, rest).otherwise(F.col("text")).alias(text_column)
    dropped = F.when(changed, F.size(F.split("text", "\n")) - F.size("kept")).otherwise(0).cast("long")
    return kept.select(*(text if c == text_column else F.col("page").getField(c).alias(c)
                         for c in pages.columns if c != "lines_dropped"), dropped.alias("lines_dropped"))


def page_lines(html: str) -> str:
    """SQL for the visible text of a page, one line per block: markup, scripts and styles removed."""
    blocks = r"(?i)</?(?:p|div|li|ul|ol|br|h[1-6]|tr|table|nav|article|section|header|footer|title|head|body)\\b[^>]*>"
    return (f"regexp_replace(regexp_replace(regexp_replace(regexp_replace({html},"
            r" '(?is)<(script|style)\\b.*?</\\1>', ''), '(?s)<!--.*?-->', ''),"
            f" '{blocks}', '\n'), '<[^>]*>', '')")


def drop_page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's visible text without the boilerplate of its host."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    visible = pages.select("page_id", F.expr("lower(try_parse_url(url, 'HOST'))").alias("host"),
                           F.expr(page_lines("html")).alias("text"))
    return drop_common_lines(visible, "host")
