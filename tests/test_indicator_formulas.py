"""Every indicator job against its formula, written as plain loops over one symbol's bars at a time."""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable
from datetime import timedelta

import pandas as pd
import pytest

from tickerlake.plans import indicators, quality, signals

from frames import assert_same_rows

Series = list[float | None]


def over(x: Series, n: int, f: Callable[[list], float | None]) -> Series:
    """``f`` of each value and the n - 1 before it, where all exist."""
    return [f(x[i - n + 1:i + 1]) if i >= n - 1 and None not in x[i - n + 1:i + 1] else None for i in range(len(x))]


def each(f: Callable, *xs: Series) -> Series:
    return [None if None in row else f(*row) for row in zip(*xs, strict=True)]


def back(x: Series, n: int = 1) -> Series:
    return ([None] * n + x)[:len(x)]


def ratio(a: float, b: float) -> float | None:
    return a / b if b else None


def smoothed(x: Series, n: int, alpha: float) -> Series:
    """An exponential average whose first value is the mean of the first n inputs."""
    out, first, value = [], [], None
    for v in x:
        if v is not None:
            first.append(v)
            value = value + alpha * (v - value) if value is not None else sum(first) / n if len(first) == n else None
        out.append(None if v is None else value)
    return out


def ema(x: Series, n: int) -> Series:
    return smoothed(x, n, 2 / (n + 1))


def rma(x: Series, n: int) -> Series:
    return smoothed(x, n, 1 / n)


def mean(x: Series, n: int) -> Series:
    return over(x, n, statistics.fmean)


def changes(x: Series) -> Series:
    return each(lambda a, b: a - b, x, back(x))


def roc(x: Series, n: int) -> Series:
    return each(lambda a, b: 100 * (a / b - 1), x, back(x, n))


def weighted(x: Series, n: int) -> Series:
    return over(x, n, lambda w: sum((i + 1) * v for i, v in enumerate(w)) / (n * (n + 1) / 2))


def spread(x: list) -> float:
    return statistics.fmean(abs(v - statistics.fmean(x)) for v in x)


class Bars:
    """One symbol's bars in time order."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.time = list(rows["time"])
        self.open, self.high, self.low, self.close = (list(rows[c].astype(float)) for c in ("open", "high", "low", "close"))
        self.volume = [None if pd.isna(v) else int(v) for v in rows["volume"]]
        self.mid = each(lambda h, lo: (h + lo) / 2, self.high, self.low)
        self.typical = each(lambda h, lo, c: (h + lo + c) / 3, self.high, self.low, self.close)
        self.range = each(lambda h, lo, p: max(h - lo, abs(h - p), abs(lo - p)), self.high, self.low, back(self.close))


def sma_family(b: Bars) -> list[Series]:
    c, weights = b.close, [math.exp(-((i - 0.85 * 9) ** 2) / (2 * (10 / 6) ** 2)) for i in range(10)]
    traded = each(lambda x, v: x * v, c, b.volume)
    return [mean(c, 14), weighted(c, 10), each(ratio, over(traded, 20, sum), over(b.volume, 20, sum)),
            weighted(each(lambda a, w: 2 * a - w, weighted(c, 5), weighted(c, 10)), 3),
            over(c, 10, lambda w: sum(k * v for k, v in zip(weights, w, strict=True)) / sum(weights))]


def adx_parts(b: Bars) -> list[Series]:
    up, down = changes(b.high), [None if v is None else -v for v in changes(b.low)]
    plus = each(lambda u, d: u if u > d and u > 0 else 0.0, up, down)
    minus = each(lambda u, d: d if d > u and d > 0 else 0.0, up, down)
    atr = rma(b.range, 14)
    di = [each(lambda m, a: 100 * m / a if a else None, rma(m, 14), atr) for m in (plus, minus)]
    dx = each(lambda p, m: 100 * abs(p - m) / (p + m) if p + m else None, *di)
    return [plus, minus, *di, rma(dx, 14)]


def ichimoku(b: Bars) -> list[Series]:
    def middle(n: int) -> Series:
        return each(lambda h, lo: (h + lo) / 2, over(b.high, n, max), over(b.low, n, min))
    turn, base = middle(9), middle(26)
    return [turn, base, back(each(lambda x, y: (x + y) / 2, turn, base), 26), back(middle(52), 26), (b.close + [None] * 26)[26:]]


def supertrend(b: Bars) -> list[Series]:
    line, direction, upper, lower, way, previous = [], [], None, None, 1, None
    for mid, atr, close in zip(b.mid, rma(b.range, 10), b.close, strict=True):
        if atr is not None:
            high, low = mid + 3 * atr, mid - 3 * atr
            if upper is None:
                upper, lower = high, low
            else:
                way = 1 if close > upper else -1 if close < lower else way
                upper, lower = (high if high < upper or previous > upper else upper), (low if low > lower or previous < lower else lower)
        line.append(None if atr is None else lower if way == 1 else upper)
        direction.append(None if atr is None else way)
        previous = close
    return [line, direction]


def linreg_aroon(b: Bars) -> list[Series]:
    def fitted(w: list) -> float:
        slope, start = statistics.linear_regression(range(14), w)
        return start + 13 * slope
    up = over(b.high, 15, lambda w: 100 * max(i for i, v in enumerate(w) if v == max(w)) / 14)
    down = over(b.low, 15, lambda w: 100 * max(i for i, v in enumerate(w) if v == min(w)) / 14)
    return [over(b.close, 14, fitted), up, down, each(lambda u, d: u - d, up, down)]


def rsi(b: Bars) -> Series:
    gains, losses = (rma(each(f, changes(b.close)), 14) for f in (lambda v: max(v, 0.0), lambda v: max(-v, 0.0)))
    return each(lambda g, x: 100 * g / (g + x) if g + x else None, gains, losses)


def stochastics(b: Bars) -> list[Series]:
    def place(x: Series, high: Series, low: Series) -> Series:
        return each(lambda v, h, lo: 100 * (v - lo) / (h - lo) if h != lo else None, x, over(high, 14, max), over(low, 14, min))
    out = []
    for raw in (place(b.close, b.high, b.low), place(rsi(b), rsi(b), rsi(b))):
        out += [mean(raw, 3), mean(mean(raw, 3), 3)]
    return out


def oscillators(b: Bars) -> list[Series]:
    moves = changes(b.close)
    return [roc(b.close, 9), each(lambda x, y: x - y, mean(b.mid, 5), mean(b.mid, 34)),
            over(moves, 9, lambda w: 100 * sum(w) / sum(map(abs, w)) if any(w) else None),
            each(lambda c, h, lo: -100 * (h - c) / (h - lo) if h != lo else None, b.close, over(b.high, 14, max), over(b.low, 14, min)),
            each(lambda v: int(v > 0), moves), each(lambda v: int(v < 0), moves)]


def cci_mad(b: Bars) -> list[Series]:
    cci = over(b.typical, 14, lambda w: (w[-1] - statistics.fmean(w)) / (0.015 * spread(w)) if len(set(w)) > 1 else None)
    return [cci, over(b.close, 30, spread)]


def tsi_kst(b: Bars) -> list[Series]:
    moves = changes(b.close)
    tsi = each(lambda m, a: 100 * m / a if a else None, ema(ema(moves, 25), 13), ema(ema(each(abs, moves), 25), 13))
    kst = each(lambda *parts: sum(k * p for k, p in zip((1, 2, 3, 4), parts, strict=True)),
               *(mean(roc(b.close, n), m) for n, m in ((10, 10), (15, 10), (20, 10), (30, 15))))
    return [tsi, ema(tsi, 13), kst, mean(kst, 9)]


def uo_cg(b: Bars) -> list[Series]:
    pressure = each(lambda c, lo, p: c - min(lo, p), b.close, b.low, back(b.close))
    reach = each(lambda h, lo, p: max(h, p) - min(lo, p), b.high, b.low, back(b.close))
    parts = [each(ratio, over(pressure, n, sum), over(reach, n, sum)) for n in (7, 14, 28)]
    centre = over(b.close, 10, lambda w: -sum((i + 1) * v for i, v in enumerate(reversed(w))) / sum(w))
    return [each(lambda x, y, z: 100 * (4 * x + 2 * y + z) / 7, *parts), centre]


def bands(b: Bars) -> list[Series]:
    middle, off = mean(b.close, 14), over(b.close, 14, lambda w: 2 * statistics.pstdev(w))
    low, high = each(lambda m, s: m - s, middle, off), each(lambda m, s: m + s, middle, off)
    return [low, middle, high, each(lambda lo, m, h: 100 * (h - lo) / m, low, middle, high),
            each(lambda c, lo, h: (c - lo) / (h - lo) if h - lo > 1e-12 else None, b.close, low, high)]


def keltner(b: Bars) -> list[Series]:
    middle, reach = ema(b.close, 20), ema(b.range, 20)
    return [b.range, rma(b.range, 14), each(lambda m, r: m - 2 * r, middle, reach), middle, each(lambda m, r: m + 2 * r, middle, reach)]


def dispersion(b: Bars) -> list[Series]:
    low, high = over(b.low, 20, min), over(b.high, 20, max)
    half = each(lambda x, y: (x + y) / 2, over(b.high, 14, max), over(b.low, 14, min))
    return [over(b.close, 14, statistics.stdev), over(b.close, 30, statistics.variance), low, each(lambda x, y: (x + y) / 2, low, high), high, half]


def mass_ulcer(b: Bars) -> list[Series]:
    once = ema(each(lambda h, lo: h - lo, b.high, b.low), 9)
    falls = each(lambda c, m: 100 * (c - m) / m, b.close, over(b.close, 14, max))
    return [over(each(ratio, once, ema(once, 9)), 25, sum), over(falls, 14, lambda w: math.sqrt(statistics.fmean(v * v for v in w)))]


def volume_flow(b: Bars) -> list[Series]:
    obv, ad, nvi, totals = [], [], [], [0, 0.0, 1000.0]
    place = each(lambda h, lo, c: (2 * c - h - lo) / (h - lo) if h != lo else 0.0, b.high, b.low, b.close)
    for i, (c, v) in enumerate(zip(b.close, b.volume, strict=True)):
        move = 1 if i == 0 else (c > b.close[i - 1]) - (c < b.close[i - 1])
        if i and v < b.volume[i - 1]:
            totals[2] *= c / b.close[i - 1]
        totals[0] += move * v
        totals[1] += place[i] * v
        for out, total in zip((obv, ad, nvi), totals, strict=True):
            out.append(total)
    flow = each(lambda t, p, v: (t * v if t > p else 0.0, t * v if t < p else 0.0), b.typical, back(b.typical), b.volume)
    mfi = over(flow, 14, lambda w: ratio(100 * sum(p for p, _ in w), sum(p + n for p, n in w)))
    return [obv, ad, each(ratio, over(each(lambda p, v: p * v, place, b.volume), 20, sum), over(b.volume, 20, sum)), mfi, nvi]


def volume_oscillators(b: Bars) -> list[Series]:
    pvo = each(lambda s, n: 100 * (s - n) / n, ema(b.volume, 12), ema(b.volume, 26))
    signal = ema(pvo, 9)
    ease = each(lambda m, h, lo, v: m * (h - lo) * 1e8 / v if v else None, changes(b.mid), b.high, b.low, b.volume)
    return [pvo, signal, each(lambda x, y: x - y, pvo, signal), ema(each(lambda m, v: m * v, changes(b.close), b.volume), 13), mean(ease, 14)]


def month_vwap(b: Bars) -> list[Series]:
    out, month, paid, volume = [], None, 0.0, 0
    for t, price, v in zip(b.time, b.typical, b.volume, strict=True):
        if (t.year, t.month) != month:
            month, paid, volume = (t.year, t.month), 0.0, 0
        paid, volume = paid + price * v, volume + v
        out.append(ratio(paid, volume))
    return [out]


def pivots(b: Bars) -> list[Series]:
    months: dict[tuple, list[int]] = {}
    for i, t in enumerate(b.time):
        months.setdefault((t.year, t.month), []).append(i)
    rows, before = [], None
    for own in months.values():
        rows += [before or (None,) * 5] * len(own)
        high, low, close = max(b.high[i] for i in own), min(b.low[i] for i in own), b.close[own[-1]]
        p = (high + low + close) / 3
        before = (p, 2 * p - low, 2 * p - high, p + high - low, p - high + low)
    return [b.mid, b.typical, each(lambda *x: sum(x) / 4, b.open, b.high, b.low, b.close), *map(list, zip(*rows, strict=True))]


def rsi_simple(b: Bars) -> list[Series]:
    moves = [0.0, *changes(b.close)[1:]]
    gains, losses = (mean([max(s * v, 0.0) for v in moves], 14) for s in (1, -1))
    return [each(lambda g, x: 100 - 100 / (1 + g / x) if x else 100.0 if g else None, gains, losses)]


def macd(b: Bars) -> tuple[Series, Series]:
    line = each(lambda x, y: x - y, ema(b.close, 12), ema(b.close, 26))
    return line, ema(line, 9)


def trend_flags(b: Bars) -> list[list[bool]]:
    # Rounded, because the means of equal closes over 20 and 50 bars may differ in the last bit.
    lead = each(lambda s, n: round(s - n, 9), mean(b.close, 20), mean(b.close, 50))
    rows = list(zip(lead, adx_parts(b)[-1], supertrend(b)[1], strict=True))
    return [[None not in (s, a) and s > 0 and a > 25 and d == 1 for s, a, d in rows], [(s is not None and s < 0) or d == -1 for s, _, d in rows]]


def momentum_flags(b: Bars) -> list[list[bool]]:
    above = [None not in pair and pair[0] > pair[1] for pair in zip(*macd(b), strict=True)]
    was, rates, obv = [False, *above[:-1]], roc(b.close, 9), volume_flow(b)[0]
    buy = [a and not w and r is not None and r > 0 and i > 0 and obv[i] > obv[i - 1] for i, (a, w, r) in enumerate(zip(above, was, rates, strict=True))]
    return [buy, [w and not a for a, w in zip(above, was, strict=True)]]


def regimes(b: Bars) -> list[list]:
    atr = rma(b.range, 14)
    q33, q67 = (pd.Series(atr, dtype=float).quantile(q) for q in (0.33, 0.67))
    return [atr, each(lambda a: "Low" if a <= q33 else "Medium" if a <= q67 else "High", atr),
            each(lambda c, a: c - 2 * a, b.close, atr), each(lambda c, a: c + 3 * a, b.close, atr)]


PRICES, ALL = ("high", "low", "close"), ("open", "high", "low", "close", "volume")
FORMULAS = {
    "sma_family": (indicators.sma_family, sma_family, ("close", "volume")),
    "adx_dm": (indicators.adx_dm, adx_parts, PRICES),
    "ichimoku": (indicators.ichimoku, ichimoku, PRICES),
    "supertrend": (indicators.supertrend, supertrend, PRICES),
    "linreg_aroon": (indicators.linreg_aroon, linreg_aroon, PRICES),
    "stoch_stochrsi": (indicators.stoch_stochrsi, stochastics, PRICES),
    "momentum_oscillators": (indicators.momentum_oscillators, oscillators, PRICES),
    "cci_mad": (indicators.cci_mad, cci_mad, PRICES),
    "tsi_kst": (indicators.tsi_kst, tsi_kst, ("close",)),
    "uo_cg": (indicators.uo_cg, uo_cg, PRICES),
    "bbands": (indicators.bbands, bands, ("close",)),
    "atr_keltner": (indicators.atr_keltner, keltner, PRICES),
    "dispersion_channels": (indicators.dispersion_channels, dispersion, PRICES),
    "mass_ulcer": (indicators.mass_ulcer, mass_ulcer, PRICES),
    "volume_flow": (indicators.volume_flow, volume_flow, (*PRICES, "volume")),
    "volume_oscillators": (indicators.volume_oscillators, volume_oscillators, (*PRICES, "volume")),
    "anchored_vwap": (indicators.anchored_vwap, month_vwap, (*PRICES, "volume")),
    "pivots_transforms": (indicators.pivots_transforms, pivots, ("open", *PRICES)),
    "rsi_simple": (indicators.rsi_simple, rsi_simple, ("close",)),
    "trend_signals": (signals.trend_signals, trend_flags, PRICES),
    "momentum_signals": (signals.momentum_signals, momentum_flags, ("close", "volume")),
    "volatility_regime": (signals.volatility_regime, regimes, PRICES),
}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def merged(folder) -> pd.DataFrame:
    bars = pd.read_parquet(f"{folder}/bars.parquet").sort_values("fetched_at", kind="stable")
    return bars.drop_duplicates(["symbol", "time"], keep="last").sort_values(["symbol", "time"])


@pytest.mark.parametrize("name", FORMULAS)
def test_job_follows_its_formula(spark, folder, merged, name):
    job, formula, needed = FORMULAS[name]
    got, parts = job(spark, folder).toPandas(), []
    for symbol, rows in merged.dropna(subset=list(needed)).groupby("symbol"):
        columns = formula(Bars(rows))
        parts.append(pd.DataFrame({"symbol": symbol, "time": rows["time"].to_numpy()} | {
            c: pd.Series(x, dtype=object) for c, x in zip(got.columns[2:], columns, strict=True)}))
    assert_same_rows(got.astype(object), pd.concat(parts).astype(object), rel=1e-7, abs_=1e-7)


def test_volume_at_ten_price_levels(spark, folder, merged):
    want = []
    for symbol, rows in merged.dropna(subset=["close", "volume"]).groupby("symbol"):
        low, high = rows["close"].min(), rows["close"].max()
        levels = ((rows["close"] - low) * 10 / (high - low)).astype(int).clip(upper=9) + 1 if high > low else rows["close"] * 0 + 1
        for level, own in rows.groupby(levels):
            volumes = [int(own["volume"][keep].sum()) for keep in (own["close"] > own["open"], own["close"] < own["open"], own["close"].notna())]
            want.append((symbol, int(level), low + (level - 1) * (high - low) / 10, low + level * (high - low) / 10, *volumes))
    got = indicators.volume_profile(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_alerts_of_last_bars(spark, folder, merged):
    want = []
    for symbol, rows in merged.dropna(subset=list(PRICES)).groupby("symbol"):
        b = Bars(rows)
        (line, signal), way, strength = macd(b), supertrend(b)[1], rsi(b)
        raised = {"rsi_oversold": strength[-1] is not None and strength[-1] < 30, "supertrend_up": way[-2:] == [-1, 1],
                  "macd_bullish": None not in (*line[-2:], *signal[-2:]) and line[-2] < signal[-2] and line[-1] > signal[-1]}
        want += [(symbol, b.time[-1], alert, b.close[-1]) for alert, on in raised.items() if on]
    got = signals.daily_alerts(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_returns_inside_the_fences(spark, folder, merged):
    rows = merged.assign(ret=merged.groupby("symbol")["close"].transform(lambda c: c / c.shift() - 1))
    fences = rows.groupby("symbol")["ret"].quantile([0.25, 0.75]).unstack()
    q1, q3 = rows["symbol"].map(fences[0.25]), rows["symbol"].map(fences[0.75])
    kept = rows[rows["ret"].isna() | rows["ret"].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    assert_same_rows(quality.iqr_filter(spark, folder).toPandas(), kept[["symbol", "time", "ret"]])


def test_sessions_without_a_bar(spark, folder, merged):
    index = pd.read_parquet(f"{folder}/index_bars.parquet")
    sessions = set(index[index["index_code"] == "XALLIDX"]["time"])
    want = []
    for symbol, rows in merged.groupby("symbol"):
        first, last = rows["time"].min(), rows["time"].max()
        days = (pd.Timestamp("2025-12-31") - pd.Timestamp(last)) // timedelta(days=1)
        want.append((symbol, first, last, len({s for s in sessions if first <= s <= last} - set(rows["time"])), days, days > 5))
    got = quality.gap_audit(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))
