"""Helpers for comparing DataFrames with expected rows and with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        v = float(v)
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None))
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return (1, dt.datetime(v.year, v.month, v.day))
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return (0, "")
    return (1, v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def duckdb_query(data_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.sql(sql).df()


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
