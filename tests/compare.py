"""Compare a Spark result with a reference result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _same(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, ref: pd.DataFrame, rel: float = 1e-9, columns: bool = True) -> None:
    got = spark_df.toPandas()
    if columns:
        assert list(got.columns) == list(ref.columns), f"columns differ:\n{list(got.columns)}\n{list(ref.columns)}"
    g = sorted(_rows(got), key=_sort_key)
    r = sorted(_rows(ref), key=_sort_key)
    assert len(g) == len(r), f"row counts differ: {len(g)} vs {len(r)}"
    bad = [(x, y) for x, y in zip(g, r) if not _same(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
