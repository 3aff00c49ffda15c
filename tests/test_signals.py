"""Crossover trades equal a per-symbol loop with exact decimal averages, including flat stretches."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest

from tickerlake.operators import signals as S
from tickerlake.plans import signals

from frames import assert_same_rows


def exact_means(closes, n):
    d = [Decimal(repr(c)) for c in closes]
    return [sum(d[i - n + 1:i + 1]) / n if i >= n - 1 else None for i in range(len(d))]


def brute_trades(bars: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sym, g in bars.sort_values(["symbol", "time"]).groupby("symbol"):
        c, t = list(g["close"]), list(g["time"])
        f, s = exact_means(c, 20), exact_means(c, 50)
        st = [0 if a is None or b is None or a == b else (1 if a > b else -1) for a, b in zip(f, s)]
        entry = None
        for i in range(1, len(c)):
            d = st[i] - st[i - 1]
            if d == 2:
                entry = (t[i], c[i])
            elif d == -2 and entry is not None:
                rows.append((sym, entry[0], entry[1], t[i], c[i], 100 * (c[i] / entry[1] - 1)))
                entry = None
    return pd.DataFrame(rows, columns=["symbol", "entry_date", "entry_price", "exit_date", "exit_price", "pnl_pct"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_crossover_trades_match_loop(spark, folder):
    bars = pd.read_parquet(f"{folder}/bars.parquet").sort_values("fetched_at")
    bars = bars.drop_duplicates(["symbol", "time"], keep="last")
    bars = bars[bars["close"].notna()]
    assert_same_rows(signals.crossover_trades(spark, folder).toPandas(), brute_trades(bars))


def test_flat_stretch_never_trades(spark):
    # Made-up closes: a rise, a long flat stretch, then a fall and a rise again.
    closes = [10 + 0.1 * i for i in range(60)] + [16.0] * 80 + [16 - 0.1 * i for i in range(60)] + \
             [10 + 0.2 * i for i in range(60)]
    pdf = pd.DataFrame({"symbol": "AAA", "time": pd.date_range("2020-01-01", periods=len(closes)).date,
                        "close": closes})
    got = S.crossover_trades(spark.createDataFrame(pdf)).toPandas()
    want = brute_trades(pdf)
    assert_same_rows(got, want)
