"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str, tables) -> pd.DataFrame:
    """Run SQL in DuckDB with each named Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "ndim") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def rows(df):
        out = []
        for rec in df.itertuples(index=False):
            out.append(tuple(_norm(v) for v in rec))
        return sorted(out, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))

    for a, e in zip(rows(actual), rows(expected)):
        for c, x, y in zip(cols, a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, a, e)
            else:
                assert x == y, (c, a, e)


def check_against_sql(spark_df, sql: str, data_dir: str, tables, rel: float = 1e-9, abs_tol: float = 1e-9):
    actual = spark_df.toPandas()
    expected = duck(sql, data_dir, tables)
    assert_frames_match(actual, expected, rel, abs_tol)
