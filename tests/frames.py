"""Row-set comparison of a Spark result with a reference pandas frame (order-free, float-tolerant)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat() if not isinstance(v, str) else v
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, float) else "")
                                           for x in r) + tuple(x if isinstance(x, float) else 0.0 for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b, rel, abs_), f"row {i}: {a} != {b}"
