"""Long-window extremes by lag doubling equal a brute-force scan of each window."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tickerlake.functions import windows as W


def brute(values, n):
    out = []
    for i in range(len(values)):
        span = values[max(0, i - n + 1): i + 1]
        full = len(span) == n and all(v is not None for v in span)
        out.append((max(span), min(span)) if full else (None, None))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 8, 13, 64, 100])
def test_long_extremes_match_brute_force(spark, n):
    rng = random.Random(n)
    rows, want = [], {}
    day0 = dt.date(2024, 1, 1)
    # Three made-up symbols: one with gaps (nulls) and ties, one shorter than most windows, one plain walk.
    series = {
        "AAA": [None if rng.random() < 0.05 else float(rng.randint(1, 6)) for _ in range(150)],
        "BBB": [float(rng.randint(1, 100)) for _ in range(7)],
        "CCC": [100.0 + rng.gauss(0, 3) for _ in range(130)],
    }
    for sym, values in series.items():
        for i, v in enumerate(values):
            rows.append((sym, day0 + dt.timedelta(days=i), v))
        for i, pair in enumerate(brute(values, n)):
            want[(sym, day0 + dt.timedelta(days=i))] = pair
    df = spark.createDataFrame(rows, "symbol string, time date, close double").repartition(3)
    got = {(r.symbol, r.time): (r._hi, r._lo) for r in W.with_long_extremes(df, "close", n).collect()}
    assert got == want
