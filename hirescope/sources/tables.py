"""Reading stored tables with their declared schemas.

A table is read with the schema declared in :mod:`hirescope.schema`, never with
inferred types. Before the scan is planned the file footer is checked: a
missing column or a column of another type is an error rather than a silent
cast or a column of NULLs. Extra columns in the files are left unread.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S


FOOTER_READERS = 32  # files whose schema is read at once


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in types:
            problems.append(f"missing column {field.name}")
        elif types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


# Files that have the columns declared for them. Parquet files never change, so each is checked once per session's process.
_checked: set[tuple[str, str]] = set()


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``declared``, failing on missing or mistyped columns.

    A folder may hold files of several origins, so the footer of each file is
    checked: Spark itself would read a column that one file lacks as NULLs.
    """
    stored = spark.read.format(fmt).load(path)  # reads one footer, no data
    check_schema(stored.schema, declared, path)
    files = stored.inputFiles()
    new = [f for f in files if (f, declared.simpleString()) not in _checked] if len(files) > 1 else []
    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        for file, found in zip(new, readers.map(lambda f: spark.read.format(fmt).load(f).schema, new), strict=True):
            check_schema(found, declared, file)
            _checked.add((file, declared.simpleString()))
    return stored.select(*declared.fieldNames())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the stored tables of :data:`hirescope.schema.TABLES`."""
    return read_declared(spark, table_path(data_dir, name), S.TABLES[name])


def read_postings(spark: SparkSession, source: str) -> DataFrame:
    """Raw postings, every stored row unchanged, with the declared schema."""
    return read_declared(spark, source, S.JOB_POSTINGS)


# Column names of a dashboard database's postings table `job`: key, title,
# industry, location, headcount, salary, company type, education and
# experience.
DATABASE_POSTING_COLUMNS = {
    "posting_id": "_ID",
    "title_raw": "职位名称",
    "industry_raw": "所属行业",
    "location_raw": "工作地点",
    "headcount_raw": "招聘人数",
    "salary_raw": "工资",
    "company_type": "公司性质",
    "education": "学历",
    "experience": "工作经验",
}


def read_postings_jdbc(spark: SparkSession, url: str, table: str = "job", properties: dict | None = None,
                       num_partitions: int = 64, columns: dict[str, str] | None = None) -> DataFrame:
    """Raw postings from a database table, read in parallel ranges of the key.

    The key's bounds come from one small aggregate query; Spark then issues
    ``num_partitions`` range queries on the key, one per task. Columns are
    renamed to the declared names. Rows have no crawl time in the database,
    so ``crawled_at`` is NULL.
    """
    columns = columns or DATABASE_POSTING_COLUMNS
    props = dict(properties or {})
    key = columns["posting_id"]
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS b",
                             properties=props).first()
    select = ", ".join(f"`{source}`" for source in columns.values())
    source = f"(SELECT {select} FROM {table}) AS postings"
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, source, properties=props)
    else:
        df = spark.read.jdbc(url, source, column=key, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)
    renamed = df.select(*[df[src].alias(name) for name, src in columns.items()])
    out = renamed.withColumn("posting_id", renamed["posting_id"].cast("long"))
    return out.withColumn("crawled_at", F.lit(None).cast("timestamp")).select(*S.JOB_POSTINGS.fieldNames())
