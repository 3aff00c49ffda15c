"""Indicator jobs equal straightforward per-symbol loops over the merged bars."""

from __future__ import annotations

import pandas as pd
import pytest

from tickerlake.plans import indicators

from frames import assert_same_rows


def merged_closes(folder: str) -> pd.DataFrame:
    bars = pd.read_parquet(f"{folder}/bars.parquet")
    bars = bars.sort_values("fetched_at").drop_duplicates(["symbol", "time"], keep="last")
    bars = bars[bars["close"].notna()]
    return bars.sort_values(["symbol", "time"])[["symbol", "time", "close"]]


def seeded(values, n, alpha):
    out, k, s, v = [], 0, 0.0, None
    for x in values:
        if x is None:
            out.append(None)
            continue
        if v is None:
            k, s = k + 1, s + x
            v = s / n if k == n else None
        else:
            v = v + alpha * (x - v)
        out.append(v)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_ema_and_smma(spark, folder):
    rows = []
    for sym, g in merged_closes(folder).groupby("symbol"):
        c = list(g["close"])
        rows += list(zip([sym] * len(c), g["time"], seeded(c, 14, 2 / 15), seeded(c, 7, 1 / 7)))
    want = pd.DataFrame(rows, columns=["symbol", "time", "ema", "smma"])
    assert_same_rows(indicators.ema_smma(spark, folder).toPandas(), want, rel=1e-9, abs_=1e-9)


def test_wilder_rsi(spark, folder):
    rows = []
    for sym, g in merged_closes(folder).groupby("symbol"):
        c = list(g["close"])
        ch = [None] + [b - a for a, b in zip(c, c[1:])]
        gs = seeded([None if x is None else max(x, 0.0) for x in ch], 14, 1 / 14)
        ls = seeded([None if x is None else max(-x, 0.0) for x in ch], 14, 1 / 14)
        r = [None if a is None or b is None or a + b == 0 else 100 * a / (a + b) for a, b in zip(gs, ls)]
        rows += list(zip([sym] * len(c), g["time"], r))
    want = pd.DataFrame(rows, columns=["symbol", "time", "rsi"])
    assert_same_rows(indicators.rsi(spark, folder).toPandas(), want, rel=1e-9, abs_=1e-9)


def test_macd(spark, folder):
    rows = []
    for sym, g in merged_closes(folder).groupby("symbol"):
        c = list(g["close"])
        e12, e26 = seeded(c, 12, 2 / 13), seeded(c, 26, 2 / 27)
        m = [None if a is None or b is None else a - b for a, b in zip(e12, e26)]
        s = seeded(m, 9, 0.2)
        h = [None if a is None or b is None else a - b for a, b in zip(m, s)]
        rows += list(zip([sym] * len(c), g["time"], m, s, h))
    want = pd.DataFrame(rows, columns=["symbol", "time", "macd", "signal", "hist"])
    assert_same_rows(indicators.macd(spark, folder).toPandas(), want, rel=1e-9, abs_=1e-9)


def test_beta_alpha_matches_least_squares(spark, folder):
    closes = merged_closes(folder)
    idx = pd.read_parquet(f"{folder}/index_bars.parquet")
    idx = idx[idx["index_code"] == "XALLIDX"].drop_duplicates("time").sort_values("time")
    idx = idx.assign(ir=idx["close"] / idx["close"].shift(1) - 1)[["time", "ir"]]
    closes = closes.assign(r=closes.groupby("symbol")["close"].transform(lambda c: c / c.shift(1) - 1))
    pairs = closes.merge(idx, on="time").dropna(subset=["r", "ir"]).sort_values(["symbol", "time"])
    rows = []
    for sym, g in pairs.groupby("symbol"):
        x, y = g["ir"].to_numpy(), g["r"].to_numpy()

        def fit(xs, ys):
            vx = ((xs - xs.mean()) ** 2).mean()
            if vx == 0:
                return None, None
            b = ((xs - xs.mean()) * (ys - ys.mean())).mean() / vx
            return b, ys.mean() - b * xs.mean()
        b_all, a_all = fit(x, y)
        for i, t in enumerate(g["time"]):
            b, a = fit(x[i - 251:i + 1], y[i - 251:i + 1]) if i >= 251 else (None, None)
            rows.append((sym, t, b, a, b_all, a_all))
    want = pd.DataFrame(rows, columns=["symbol", "time", "beta_252", "alpha_252", "beta_all", "alpha_all"])
    from tickerlake.plans import risk
    assert_same_rows(risk.beta_alpha(spark, folder).toPandas(), want, rel=1e-6, abs_=1e-9)
