"""Helpers to compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sensor_readings", "meter_readings", "retail_lines", "verdict_log")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, pd.Timestamp):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
    return out


def _is_null(x) -> bool:
    if x is None or x is pd.NA or x is pd.NaT:
        return True
    return isinstance(x, (float, np.floating)) and math.isnan(x)


def _same(a, b, tol: float) -> bool:
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9, check_nan_as_null: bool = True) -> None:
    """Multiset equality of two result tables on the Spark column order."""
    cols = list(spark_df.columns)
    left = _normalise(spark_df.toPandas()[cols])
    right = _normalise(duck_df[cols])
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    key = [c for c in cols if left[c].dtype != float and right[c].dtype != float]
    left = left.sort_values(key, kind="stable", na_position="first").reset_index(drop=True)
    right = right.sort_values(key, kind="stable", na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            if not _same(a, b, tol):
                raise AssertionError(f"column {c} row {i}: {a!r} != {b!r}\n{left.iloc[i].to_dict()}\n{right.iloc[i].to_dict()}")
