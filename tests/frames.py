"""Order-free comparison of result tables with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def norm(v, digits: int = 6):
    """A comparable, hashable form of one cell (nullable ints, dates and arrays unified)."""
    if v is None or (pd.api.types.is_scalar(v) and pd.isna(v)):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, cols: list[str], digits: int = 6) -> list[tuple]:
    return sorted((tuple(norm(r[c], digits) for c in cols) for _, r in df.iterrows()), key=repr)


def diff(got: pd.DataFrame, want: pd.DataFrame, digits: int = 6) -> list:
    """Empty when both tables hold the same multiset of rows (columns by name)."""
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return [("columns", cols, list(want.columns))]
    a, b = rows(got, cols, digits), rows(want, cols, digits)
    if len(a) != len(b):
        return [("rows", len(a), len(b))] + [x for x in a if x not in b][:2] + [("want",)] + [x for x in b if x not in a][:2]
    return [(x, y) for x, y in zip(a, b) if x != y][:3]
