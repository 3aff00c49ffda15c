"""Rolling risk ratios equal a plain per-symbol loop over the merged bars."""

from __future__ import annotations

import math
import statistics

import pandas as pd
import pytest

from tickerlake.plans import risk

from frames import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_rolling_sharpe_matches_loop(spark, folder):
    n = 252
    bars = pd.read_parquet(f"{folder}/bars.parquet")
    bars = bars.sort_values("fetched_at").drop_duplicates(["symbol", "time"], keep="last")
    bars = bars[bars["close"].notna()].sort_values(["symbol", "time"])
    rows = []
    for sym, g in bars.groupby("symbol", sort=False):
        closes = g["close"].tolist()
        rets = [None] + [(b / a - 1.0) if a != 0 else None for a, b in zip(closes, closes[1:])]
        for i, t in enumerate(g["time"]):
            span = rets[max(0, i - n + 1): i + 1]
            value = None
            if len(span) == n and all(x is not None for x in span):
                sd = statistics.stdev(span)
                if sd > 0:
                    value = statistics.fmean(span) / sd * math.sqrt(252.0)
            rows.append((sym, t, value))
    want = pd.DataFrame(rows, columns=["symbol", "time", "sharpe"])
    got = risk.rolling_sharpe(spark, folder).toPandas()
    assert_same_rows(got, want, rel=1e-6, abs_=1e-9)


def shared_corr(bars: pd.DataFrame, symbols: list[str]) -> pd.DataFrame:
    bars = bars.sort_values("fetched_at").drop_duplicates(["symbol", "time"], keep="last")
    bars = bars[bars["close"].notna() & bars["symbol"].isin(symbols)].sort_values(["symbol", "time"])
    rets = {}
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        rets[sym] = {t: (b / a - 1.0) for t, a, b in zip(g["time"].iloc[1:], closes, closes[1:]) if a != 0}
    rows = []
    names = sorted(rets)
    for i, x in enumerate(names):
        for y in names[i + 1:]:
            common = sorted(set(rets[x]) & set(rets[y]))
            if len(common) < 2:
                continue
            xs, ys = [rets[x][t] for t in common], [rets[y][t] for t in common]
            sx, sy = statistics.stdev(xs), statistics.stdev(ys)
            value = statistics.covariance(xs, ys) / (sx * sy) if sx > 0 and sy > 0 else None
            rows.append((x, y, len(common), value))
    return pd.DataFrame(rows, columns=["symbol_a", "symbol_b", "n", "corr"])


def test_correlation_matrix_matches_pairwise_loop(spark, folder):
    listing = pd.read_parquet(f"{folder}/listing.parquet")
    members = [s for s, g in zip(listing["symbol"], listing["index_groups"]) if g is not None and "TOP30X" in list(g)]
    want = shared_corr(pd.read_parquet(f"{folder}/bars.parquet"), members)
    got = risk.correlation_matrix(spark, folder).toPandas()
    assert_same_rows(got, want, rel=1e-9, abs_=1e-9)


def test_correlation_matrix_across_blocks(spark, folder):
    from tickerlake.operators.risk import correlation_matrix
    from tickerlake.plans import common
    bars = pd.read_parquet(f"{folder}/bars.parquet")
    symbols = sorted(set(bars["symbol"]))
    want = shared_corr(bars, symbols)
    got = correlation_matrix(common.clean_bars(spark, folder), symbols, block=2).toPandas()
    assert_same_rows(got, want, rel=1e-9, abs_=1e-9)
