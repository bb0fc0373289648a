"""Compare a job's DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["case_records", "flight_survey", "purchases", "myopia_study", "body_measures",
          "members", "member_signups", "classes", "sessions", "enrollments",
          "enrollment_changes", "source_files"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(cols)].itertuples(index=False, name=None)]


def compare(df, sql: str, folder: str, tol: float = 1e-6, ignore_order: bool = True) -> None:
    """Assert the DataFrame and the SQL result hold the same multiset of rows."""
    got_pdf = df.toPandas()
    exp_pdf = duck(folder).sql(sql).df()
    cols = list(got_pdf.columns)
    assert sorted(cols) == sorted(exp_pdf.columns), (cols, list(exp_pdf.columns))
    got, exp = rows(got_pdf, cols), rows(exp_pdf, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if ignore_order:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"\n got {g}\n exp {e}"
