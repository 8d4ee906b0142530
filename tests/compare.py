"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return str(v.date()) if v.time() == datetime.time(0) else str(v)
    if isinstance(v, datetime.date):
        return str(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    df = con.execute(sql).df()
    return list(df.columns), Counter(tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None))


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def assert_same(spark_df, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    only_spark, only_duck = s_rows - d_rows, d_rows - s_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:2]}; "
        f"{sum(only_duck.values())} only in SQL, e.g. {list(only_duck)[:2]}")
