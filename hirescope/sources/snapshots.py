"""Stored tables whose contents change.

:class:`AppendedTable` serves jobs that replace rows by key: each load appends
its rows, and readers choose the winner per key. Writing costs as much as the
load, not as the table. A load that was stopped half-way is simply run again,
since a row that is stored twice wins once.

:class:`LoadedTable` serves jobs that add results up, or replace them as a
whole. Each load is a folder of its own, written by Spark, and counts once
Spark has marked it as complete. A load that was stopped is written again under
the same number, and of several complete copies one counts. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows under ``path``; none when nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class AppendedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        """Every stored row, superseded and repeated ones included."""
        return read_if_stored(self.spark, self.root, self.schema)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.root)


class LoadedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema

    def loads(self) -> dict[int, str]:
        """Number and folder of every complete load, in order."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/load=*/copy=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        folders = sorted((mark.getPath().getParent() for mark in found), key=str)
        return dict(sorted((int(f.getParent().getName().removeprefix("load=")), f.toString()) for f in folders))

    def write(self, number: int, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/load={number}/copy=c{uuid.uuid4().hex}")

    def add(self, rows: DataFrame) -> None:
        """Write ``rows`` as the next load."""
        self.write(max(self.loads(), default=-1) + 1, rows)

    def read(self) -> DataFrame:
        """The rows of all loads, with the number of their load in the column ``load``."""
        return self._read([*self.loads().values()])

    def newest(self) -> DataFrame:
        """The rows of the last load; none when nothing has been written."""
        return self._read([*self.loads().values()][-1:]).drop("load")

    def _read(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders).select(*schema.fieldNames())
