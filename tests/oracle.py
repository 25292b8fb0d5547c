"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df: DataFrame, folder: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    sc, dc = Counter(s_rows), Counter(d_rows)
    missing = list((dc - sc).elements())[:5]
    extra = list((sc - dc).elements())[:5]
    assert sc == dc, f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; missing={missing} extra={extra}"
    return len(s_rows)
