"""Shared helpers: DuckDB reference runs and tolerant frame comparison."""

import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

import phraselab

SQL_DIR = Path(phraselab.__file__).resolve().parent / "plans"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, float) and v.is_integer() and abs(v) < 2 ** 53:
        return int(v)
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, bool) or isinstance(b, bool)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df: pd.DataFrame):
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=repr)


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, tol: float = 1e-9):
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for a, b in zip(rows_of(got), rows_of(exp)):
        assert _close(a, b, tol), f"{a} != {b}"
