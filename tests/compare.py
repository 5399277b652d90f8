"""Helpers comparing Spark results with DuckDB or with expected values."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if hasattr(v, "tolist") and not isinstance(v, (float, int)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _close(a, b, rel=1e-9, abs_=1e-12):
    a, b = _norm(a), _norm(b)
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and \
            all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and not hasattr(b, "date"):
        return a.date() == b if hasattr(b, "year") else False
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_=1e-12):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(list(keys)).reset_index(drop=True)
    expected = expected.sort_values(list(keys)).reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), expected[col].tolist())):
            if not _close(a, b, rel, abs_):
                bad.append((col, i, a, b, got.loc[i, list(keys)].tolist()))
                break
    assert not bad, bad[:5]
