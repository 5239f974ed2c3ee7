"""Comparison of a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-6,
                        abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, i, x, y, a.iloc[i].to_dict())
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                assert str(x)[:19] == str(y)[:19], (c, i, x, y)
            else:
                assert x == y, (c, i, x, y, a.iloc[i].to_dict())


def check_against_sql(spark_df, data_dir: str, sql: str, key: list[str], **tol) -> pd.DataFrame:
    actual = spark_df.toPandas()
    expected = duckdb_result(data_dir, sql)
    assert_frames_match(actual, expected, key, **tol)
    return actual
