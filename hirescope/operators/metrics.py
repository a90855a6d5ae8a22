"""The eleven dashboard metrics of a profession.

Each metric is computed from profession-keyed measures (see
:mod:`hirescope.operators.measures`), so one implementation serves a single
profession (measures of its matching postings) and a whole table of
professions (summary rows merged through the matching pairs).

Fixed parameters of the dashboard are default arguments below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import sql_string
from ..functions.salary import avg_midpoint, percent_floor, percent_half_up, salary_label

DEFAULT_PROFESSION = "计算机"

# Major cities of the city-share and average-salary charts, in chart order:
# Beijing, Shanghai, Guangzhou, Shenzhen, Chengdu.
MAJOR_CITIES = ("北京", "上海", "广州", "深圳", "成都")

# Cities compared by salary band: Beijing, then Shanghai.
BAND_CITIES = ("北京", "上海")

# Monthly salary bands (band_no, label, lower bound included, upper bound
# excluded), in chart order. They overlap, so a posting can fall in two.
SALARY_BANDS = (
    (1, "0.8-1万", 8000, 10000),
    (2, "1.5-2万", 15000, 20000),
    (3, "1-1.5万", 10000, 15000),
    (4, "2-2.5万", 20000, 25000),
    (5, "0.8-1.2万", 8000, 12000),
)

# Education levels counted by the education chart; 初中及以下 ("junior high
# or below") is shown as 初中 after ranking.
EDUCATION_LEVELS = ("大专", "本科", "中专", "高中", "中技", "初中及以下", "硕士", "博士")
EDUCATION_DISPLAY = {"初中及以下": "初中"}

TOP_K = {"top_titles": 5, "top_cities": 7, "top_industries": 7, "top_experience": 5,
         "company_type_share": 5, "education_share": 6}

RANKED_DIMENSIONS = {"top_titles": "title", "top_cities": "city", "top_industries": "industry",
                     "top_experience": "experience", "company_type_share": "company_type",
                     "education_share": "education"}


def _by_label(facts: DataFrame, dimension: str) -> DataFrame:
    """(profession, key, name, openings) of one dimension, merged over midpoints."""
    f = facts.where(F.col("dimension") == dimension)
    if dimension == "city":
        f = f.groupBy("profession", "key").agg(
            F.min("name").alias("name"), F.sum("openings").cast("long").alias("openings"))
    return f.select("profession", "key", "name", "openings")


def ranked(facts: DataFrame, dimension: str, k: int, keep=None, name_is_key: bool = False) -> DataFrame:
    """Top ``k`` labels per profession: (profession, rank, name, openings).

    Ranked by openings descending, then name ascending with NULL last. The
    row-number filter lets Spark cut each partition to ``k`` rows before the
    shuffle, so a profession with many labels never lands whole on one task.
    """
    f = _by_label(facts, dimension)
    if keep is not None:
        f = f.where(keep)
    if name_is_key:
        f = f.withColumn("name", F.col("key"))
    w = Window.partitionBy("profession").orderBy(F.desc("openings"), F.asc_nulls_last("name"))
    return (
        f.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("profession", F.col("rank").cast("int").alias("rank"), "name", "openings")
    )


def with_share(top: DataFrame) -> DataFrame:
    """Add pct: floor of each row's share of its profession's kept openings."""
    return top.withColumn("pct", percent_floor("openings", "sum(openings) OVER (PARTITION BY profession)"))


def company_types(facts: DataFrame, k: int = 5) -> DataFrame:
    """Top company types (non-empty after trailing spaces) with their share."""
    keep = F.col("key").isNotNull() & (F.col("key") != "")
    return with_share(ranked(facts, "company_type", k, keep))


def education_levels(facts: DataFrame, k: int = 6, levels: Sequence[str] = EDUCATION_LEVELS) -> DataFrame:
    """Top allow-listed education levels with their share; 初中及以下 shown as 初中.

    The levels hold no letters, so the folded key is the value with trailing
    spaces removed, which is what the chart shows.
    """
    top = with_share(ranked(facts, "education", k, F.col("key").isin(list(levels)), name_is_key=True))
    name = F.col("name")
    for long_name, short_name in EDUCATION_DISPLAY.items():
        name = F.when(F.col("name") == long_name, F.lit(short_name)).otherwise(name)
    return top.withColumn("name", name)


def city_measures(facts: DataFrame, professions: DataFrame,
                  cities: Sequence[str] = MAJOR_CITIES,
                  band_cities: Sequence[str] = BAND_CITIES,
                  bands=SALARY_BANDS) -> DataFrame:
    """One row per profession with the scalar measures of the city dimension.

    Columns: profession, total, max_annual, band_<c>_<b> for band cities and
    bands, n_<c>, s_<c> and rows_<c> for the major cities (matching openings,
    sum of midpoints and salary rows). All come from one aggregation.
    """
    aggs = ["sum(openings) AS total", "max(annual_max) AS max_annual"]
    for ci, city in enumerate(band_cities):
        for band_no, _, lo, hi in bands:
            inside = f"key = {sql_string(city)} AND midpoint >= {24 * lo} AND midpoint < {24 * hi}"
            aggs.append(f"sum(CASE WHEN {inside} THEN openings END) AS band_{ci}_{band_no}")
    for ci, city in enumerate(cities):
        here = f"key = {sql_string(city)}"
        aggs.append(f"sum(CASE WHEN {here} THEN openings END) AS n_{ci}")
        aggs.append(f"sum(CASE WHEN {here} AND midpoint IS NOT NULL "
                    f"THEN CAST(midpoint AS DECIMAL(38,0)) * salary_rows END) AS s_{ci}")
        aggs.append(f"sum(CASE WHEN {here} THEN salary_rows END) AS rows_{ci}")
    per = facts.where("dimension = 'city'").groupBy("profession").agg(*[F.expr(a) for a in aggs])
    return professions.select("profession").distinct().join(per, "profession", "left")


def scalar_rows(measures: DataFrame) -> DataFrame:
    """total_openings and max_annual_salary rows of the report."""
    return measures.selectExpr(
        "profession",
        "explode(array(named_struct('metric', 'total_openings', 'value', CAST(coalesce(total, 0) AS BIGINT)),"
        " named_struct('metric', 'max_annual_salary', 'value', CAST(coalesce(max_annual, 0) AS BIGINT)))) AS c",
    ).selectExpr("profession", "c.metric", "1 AS rank", "'' AS name", "c.value")


def band_rows(measures: DataFrame, band_cities: Sequence[str] = BAND_CITIES, bands=SALARY_BANDS) -> DataFrame:
    """(profession, slot, city, band_no, band, openings): the full city x band grid."""
    cells = []
    for ci, city in enumerate(band_cities):
        for band_no, band, _, _ in bands:
            cells.append(
                f"named_struct('slot', {ci * len(bands) + band_no}, 'city', {sql_string(city)}, "
                f"'band_no', {band_no}, 'band', {sql_string(band)}, "
                f"'openings', CAST(coalesce(band_{ci}_{band_no}, 0) AS BIGINT))")
    return measures.selectExpr("profession", f"explode(array({', '.join(cells)})) AS c").selectExpr(
        "profession", "c.slot", "c.city", "CAST(c.band_no AS INT) AS band_no", "c.band", "c.openings")


def share_rows(measures: DataFrame, totals: DataFrame, cities: Sequence[str] = MAJOR_CITIES) -> DataFrame:
    """(profession, city_no, city, pct, rest_pct) for the major cities.

    ``totals`` has (city, d): all openings per major city, matching or not;
    it holds at most one row per major city, so it is broadcast.
    """
    cells = [f"named_struct('city_no', {ci + 1}, 'city', {sql_string(city)}, 'n', n_{ci})"
             for ci, city in enumerate(cities)]
    rows = measures.selectExpr("profession", f"explode(array({', '.join(cells)})) AS c").selectExpr(
        "profession", "CAST(c.city_no AS INT) AS city_no", "c.city", "c.n")
    joined = rows.join(F.broadcast(totals), "city", "left")
    pct = percent_half_up("n", "d")
    return joined.select("profession", "city_no", "city", pct.alias("pct"),
                         (F.lit(100) - pct).cast("long").alias("rest_pct"))


def avg_rows(measures: DataFrame, cities: Sequence[str] = MAJOR_CITIES) -> DataFrame:
    """(profession, city_no, city, avg_salary, label) for major cities with salary rows."""
    cells = [f"named_struct('city_no', {ci + 1}, 'city', {sql_string(city)}, 's', s_{ci}, 'rows', rows_{ci})"
             for ci, city in enumerate(cities)]
    rows = measures.selectExpr("profession", f"explode(array({', '.join(cells)})) AS c").selectExpr(
        "profession", "CAST(c.city_no AS INT) AS city_no", "c.city", "c.s", "c.rows").where("rows > 0")
    with_avg = rows.select("profession", "city_no", "city", avg_midpoint("s", "rows").alias("avg_salary"))
    return with_avg.withColumn("label", salary_label("avg_salary"))


def city_totals(summary_or_facts: DataFrame, cities: Sequence[str] = MAJOR_CITIES) -> DataFrame:
    """(city, d): all openings of each major city, from measure rows of any grouping."""
    f = summary_or_facts.where((F.col("dimension") == "city") & F.col("key").isin(list(cities)))
    return f.groupBy(F.col("key").alias("city")).agg(F.sum("openings").cast("long").alias("d"))


def report(facts: DataFrame, professions: DataFrame, totals: DataFrame) -> DataFrame:
    """All eleven metrics per profession as rows (profession, metric, rank, name, value)."""
    measures = city_measures(facts, professions)
    parts = [scalar_rows(measures)]
    for metric in ("top_titles", "top_cities", "top_industries", "top_experience"):
        top = ranked(facts, RANKED_DIMENSIONS[metric], TOP_K[metric])
        parts.append(top.select("profession", F.lit(metric).alias("metric"), "rank", "name",
                                F.col("openings").alias("value")))
    for metric, top in (("company_type_share", company_types(facts, TOP_K["company_type_share"])),
                        ("education_share", education_levels(facts, TOP_K["education_share"]))):
        parts.append(top.select("profession", F.lit(metric).alias("metric"), "rank", "name",
                                F.col("pct").alias("value")))
    bands = band_rows(measures)
    parts.append(bands.select("profession", F.lit("salary_bands_by_city").alias("metric"),
                              F.col("slot").cast("int").alias("rank"),
                              F.concat_ws(":", "city", "band").alias("name"), F.col("openings").alias("value")))
    shares = share_rows(measures, totals)
    parts.append(shares.select("profession", F.lit("city_share").alias("metric"),
                               F.col("city_no").alias("rank"), F.col("city").alias("name"),
                               F.col("pct").alias("value")))
    avgs = avg_rows(measures)
    parts.append(avgs.select("profession", F.lit("avg_salary_by_city").alias("metric"),
                             F.col("city_no").alias("rank"), F.col("city").alias("name"),
                             F.col("avg_salary").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "profession", "metric", F.col("rank").cast("int").alias("rank"), "name",
        F.col("value").cast("long").alias("value"))
