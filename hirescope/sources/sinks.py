"""Writing cleaned postings and the SQL update script."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..operators.cleaning import CLEANED_POSTINGS_SQL

# Folder column: a hash of the city. Any text makes a short, valid folder name,
# and the exact city stays a data column, which also tells NULL from empty.
CITY_PARTITION = "city_hash"
CITY_FOLDERS = 1024


def city_hash(city) -> F.Column:
    """Number of the folder that holds a city's postings."""
    return F.pmod(F.xxhash64(city), F.lit(CITY_FOLDERS)).cast("int")


def arrange_by_city(df: DataFrame, city) -> DataFrame:
    """Range-partition rows on (city, posting_id).

    Each task then holds few cities, so a city-partitioned write produces few
    files, and a city with a large share of the rows is spread over many
    tasks instead of one. Raw postings can be arranged before cleaning, with
    the city expression of cleaning, so that the partitioner's sampling pass
    does not parse the rows.
    """
    return df.repartitionByRange(city, F.col("posting_id"))


def write_postings(postings: DataFrame, target: str, mode: str = "overwrite", arranged: bool = False) -> None:
    """Store cleaned postings as Parquet in folders by a hash of the city.

    Unless ``arranged`` says the rows are already range-partitioned on
    (city, posting_id), they are arranged first (see :func:`arrange_by_city`).
    """
    if not arranged:
        postings = arrange_by_city(postings, F.col("city"))
    (
        postings.withColumn(CITY_PARTITION, city_hash(F.col("city")))
        .write.mode(mode)
        .partitionBy(CITY_PARTITION)
        .parquet(target)
    )


def read_stored_postings(spark: SparkSession, source: str, cities: list[str] | None = None) -> DataFrame:
    """Cleaned postings stored by :func:`write_postings`, with their declared types.

    With ``cities`` only their postings are returned, and only the folders
    that can hold them are read.
    """
    schema = T.StructType(list(S.CLEAN_POSTINGS.fields) + [T.StructField(CITY_PARTITION, T.IntegerType())])
    stored = spark.read.schema(schema).parquet(source)
    if cities is not None:
        wanted = spark.range(1).select(F.explode(F.array(*map(F.lit, cities)).cast("array<string>")).alias("city"))
        folders = [r[0] for r in wanted.select(city_hash(F.col("city"))).distinct().collect()]
        stored = stored.where(F.col(CITY_PARTITION).isin(folders) & F.col("city").isin(cities))
    return stored.select(*S.CLEAN_POSTINGS.fieldNames())


# Target table and columns of the update script: the postings table `job`,
# its key `_ID`, and the derived columns for minimum and maximum monthly
# salary, headcount, industry, city and title.
UPDATE_TABLE = "job"
UPDATE_KEY = "_ID"
UPDATE_COLUMNS = (
    ("_最低工资", "salary_min"),
    ("_最高工资", "salary_max"),
    ("_招聘人数", "headcount"),
    ("_行业", "industry"),
    ("_城市", "city"),
    ("_职位", "title"),
)


def sql_literal(c) -> F.Column:
    """A quoted SQL literal of a value: ' and \\ doubled, NULL unquoted."""
    text = c.cast("string")
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    return F.when(text.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), escaped, F.lit("'")))


def update_statements(postings: DataFrame, table: str = UPDATE_TABLE, key: str = UPDATE_KEY,
                      columns=UPDATE_COLUMNS) -> DataFrame:
    """(posting_id, statement): one UPDATE per posting that stores its derived columns."""
    parts = [F.lit(f"UPDATE {table} SET ")]
    for i, (target, source) in enumerate(columns):
        parts.append(F.lit(("," if i else "") + f"`{target}`="))
        parts.append(sql_literal(F.col(source)))
    parts += [F.lit(f" where {key}="), sql_literal(F.col("posting_id")), F.lit(";")]
    return postings.select("posting_id", F.concat(*parts).alias("statement"))


def export_update_script(postings: DataFrame, path: str, **names) -> int:
    """Write the UPDATE statements as UTF-8 text, one per line; return how many.

    Each task writes its own part file in parallel; the lines of all parts
    together are the script, in any order. The count is observed while
    writing, without a second pass.
    """
    observation = Observation("update_script")
    statements = update_statements(postings, **names).select("statement")
    statements.observe(observation, F.count(F.lit(1)).alias("statements")) \
        .write.mode("errorifexists").text(path)
    return int(observation.get["statements"])


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the stored tables.


READ_POSTINGS_SQL = """
SELECT posting_id, title_raw, industry_raw, location_raw, headcount_raw, salary_raw,
       company_type, education, experience, crawled_at
FROM job_postings
"""


def _quoted_sql(value: str) -> str:
    return (f"CASE WHEN {value} IS NULL THEN 'NULL' ELSE '''' || "
            f"replace(replace(CAST({value} AS VARCHAR), '\\', '\\\\'), '''', '''''') || '''' END")


EXPORT_UPDATE_SCRIPT_SQL = (
    "SELECT posting_id, 'UPDATE job SET ' || "
    + " || ',' || ".join(f"'`{target}`=' || {_quoted_sql(source)}" for target, source in UPDATE_COLUMNS)
    + f" || ' where _ID=' || {_quoted_sql('posting_id')} || ';' AS statement FROM ({CLEANED_POSTINGS_SQL})"
)


def write_postings_jdbc(postings: DataFrame, url: str, table: str, properties: dict | None = None,
                        mode: str = "append", batch_size: int = 10_000) -> None:
    """Store cleaned postings in a database table, each task inserting its rows in batches."""
    (postings.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
