"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("archives", "archive_members", "accel_readings", "model_runs")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, max_report: int = 5) -> list[str]:
    """Problems found comparing a Spark DataFrame with expected rows (empty when equal)."""
    got = spark_df.toPandas()
    problems: list[str] = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: {list(got.columns)} vs {list(expected.columns)}"]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    rows_g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
    rows_e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    bad = 0
    for a, b in zip(rows_g, rows_e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs:\n  spark  {a}\n  duckdb {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems


def _sort_key(row):
    return tuple((v is None, _key(v)) for v in row)


def _key(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return f"{v:.6e}"
    return str(v)
