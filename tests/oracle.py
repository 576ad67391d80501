"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            if re.search(rf"\b{view}\b", sql):
                con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "tolist") or type(v).__module__ == "numpy" and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows(df: pd.DataFrame, digits: int = 9):
    out = []
    df = df.astype(object).where(df.notna(), None)
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _order(row):
    """Sort key of a row in which numbers weigh least and only by their leading digits."""
    numbers = [x for x in row if isinstance(x, float)]
    return [(x is None, str(x)) for x in row if not isinstance(x, float)], [float(f"{x:.6g}") for x in numbers]


def _alike(a, b, digits: int) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_alike(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** (1 - digits), abs_tol=1e-9)
    return a == b


def assert_same(spark_df, base_dir: str, sql: str, digits: int = 9):
    """Compare rows in any order; numbers may differ after ``digits`` digits, since sums
    depend on the order of addition."""
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = (sorted(rows(x, 17), key=_order) for x in (got, want))
    assert len(g) == len(w), (len(g), len(w))
    diffs = [(a, b) for a, b in zip(g, w) if not _alike(a, b, digits)]
    assert not diffs, diffs[:5]
    return len(g)
