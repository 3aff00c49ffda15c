"""The volatility squeeze against a plain loop over its definition."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta

import pytest

from tickerlake.operators.indicators import squeeze


def test_flags_and_momentum_by_bar(spark):
    rng, close, bars = random.Random(6), 50.0, []
    for n in range(90):
        close += rng.gauss(0, 0.1 if n % 60 < 35 else 2)
        bars.append((date(2024, 1, 1) + timedelta(days=n), close + rng.random() * 2, close - rng.random() * 2, close))
    rows = spark.createDataFrame([("AAA", *b) for b in bars], "symbol string, time date, high double, low double, close double")
    got = sorted(squeeze(rows).collect(), key=lambda r: r.time)
    ranges = [None if n == 0 else max(h, bars[n - 1][3]) - min(lo, bars[n - 1][3]) for n, (_, h, lo, _) in enumerate(bars)]
    assert all(r[2:6] == (None,) * 4 for r in got[:20])  # the first bar has no true range
    off = []
    for n in range(19, 90):
        own = slice(n - 19, n + 1)
        closes = [b[3] for b in bars[own]]
        mean, width = statistics.fmean(closes), 2 * statistics.pstdev(closes)
        if n > 19:
            assert got[n][2:6] == tuple(width < s * statistics.fmean(ranges[own]) for s in (1.5, 2.0, 1.5, 1.0))
        off.append(bars[n][3] - ((max(b[1] for b in bars[own]) + min(b[2] for b in bars[own])) / 2 + mean) / 2)
        if len(off) >= 20:
            slope, start = statistics.linear_regression(range(20), off[-20:])
            assert got[n].momentum == pytest.approx(start + 19 * slope)
    assert {r.squeeze_on for r in got} == {None, True, False}
