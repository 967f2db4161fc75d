"""Comparison of Spark query results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm_value(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (
        list(spark_pdf.columns), list(duck_pdf.columns))
    left, right = normalise(spark_pdf), normalise(duck_pdf)
    assert len(left) == len(right), (len(left), len(right))
    for i, (a, b) in enumerate(zip(left, right)):
        assert _close(a, b), f"row {i}: spark={a} sql={b}"
