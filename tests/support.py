"""Helpers for comparing Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.schema import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta // dt.timedelta(microseconds=1))
    if isinstance(v, decimal.Decimal):
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v))
    if isinstance(v, float):
        return ("float", round(v, 6)) if math.isfinite(v) else ("float", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        row = []
        for f, v in zip(df.schema.fields, r):
            if v is not None and isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                row.append(("ts", v))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=_sort_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_sort_key)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The Spark result and the DuckDB result hold the same rows, in any order."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
