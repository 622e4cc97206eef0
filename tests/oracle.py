"""Compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb
import numpy as np
import pandas as pd

from cohortlens.plans.reference_sql import reference_sql


def duckdb_result(base_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        table = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(reference_sql(name)).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
            s = s.map(lambda v: None if v is None else float(v)).astype("float64")
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s).dt.tz_localize(None).astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(s) or s.dtype == object and \
                s.dropna().map(lambda v: isinstance(v, (bool, np.bool_))).all() and \
                len(s.dropna()):
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                      else bool(v)).astype(object)
        out[c] = s
    return out


def assert_frames_match(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame,
                        keys: list[str] | None = None, rtol: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(sql_pdf.columns), (
        list(spark_pdf.columns), list(sql_pdf.columns))
    assert len(spark_pdf) == len(sql_pdf), (len(spark_pdf), len(sql_pdf))
    a = _normalise(spark_pdf)
    b = _normalise(sql_pdf)
    sort_cols = keys or list(a.columns)
    a = a.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(sort_cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            same = np.isclose(xv, yv, rtol=rtol, atol=1e-9, equal_nan=True) | \
                (np.isinf(xv) & np.isinf(yv) & (np.sign(xv) == np.sign(yv)))
            assert same.all(), (c, a[~same].head(), b[~same].head())
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                       or v is pd.NaT else v)
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                       or v is pd.NaT else v)
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or
                    (p is None and q is None) or (str(p) == str(q)))]
            assert not diff, (c, a.iloc[diff[:5]], b.iloc[diff[:5]])
