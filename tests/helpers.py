"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and any(isinstance(v, dt.date) and not isinstance(v, dt.datetime)
                                          for v in out[c].dropna().head(5)):
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def rows_equal(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a relative tolerance."""
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    a, b = normalise(a), normalise(b)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _isnull(x) and _isnull(y):
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert not _isnull(x) and not _isnull(y), (c, i, x, y)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)


def _isnull(x) -> bool:
    try:
        return x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or pd.isna(x)
    except (TypeError, ValueError):
        return False
