"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{sf_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return str(sorted((str(k), _cell(x)) for k, x in v.items()))
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return str(bool(v))
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "dtype"):
        f = round(float(v), 3)
        return str(int(f)) if f.is_integer() else f"{f:.3f}"
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert(None)
        return t.isoformat()
    return str(v)


def canonical(df: pd.DataFrame, drop: set[str]) -> pd.DataFrame:
    df = df[[c for c in df.columns if c not in drop]]
    out = pd.DataFrame({c: [_cell(v) for v in df[c].tolist()] for c in df.columns})
    return out.fillna("<null>").sort_values(list(out.columns)).reset_index(drop=True)


def _alike(a: str, b: str) -> bool:
    """Equal, or numbers that rounding to three places sets apart."""
    try:
        return a == b or abs(float(a) - float(b)) < 0.0015
    except ValueError:
        return False


def assert_same(got: pd.DataFrame, want: pd.DataFrame, drop: set[str]) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = canonical(got, drop), canonical(want, drop)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = pd.Series([not all(map(_alike, x, y)) for x, y in zip(a.values, b.values)], dtype=bool)
    if diff.any():
        i = int(diff.idxmax())
        raise AssertionError(f"{int(diff.sum())} rows differ, e.g. {a.iloc[i].to_dict()} "
                             f"vs {b.iloc[i].to_dict()}")
