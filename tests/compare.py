"""Compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["box_scores", "active_players", "report_files", "api_keys", "signup_requests", "api_requests"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    cols = spark_df.columns
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for col, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (col, ra, rb)
            else:
                if hasattr(y, "date") and not hasattr(x, "hour") and hasattr(x, "year"):
                    y = y.date() if hasattr(y, "hour") else y
                assert x == y, (col, ra, rb)
