"""Recurrence kernels for one symbol's time-ordered series (numpy/pandas).

These run inside ``groupBy(symbol).applyInPandas`` tasks: Spark hash-partitions
and sorts the bars, each task receives whole symbols.  A symbol's daily series
is bounded by the trading calendar, so a group always fits in memory.

Seeded averages follow one rule: the first value is the plain mean of the
first ``n`` non-missing inputs, placed on the ``n``-th of them; afterwards
``y = y_prev + alpha * (x - y_prev)``.  Missing inputs are skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def seeded_ewm(x: np.ndarray, n: int, alpha: float) -> np.ndarray:
    """Seeded exponential average over the non-NaN entries of ``x`` (NaN elsewhere)."""
    x = np.asarray(x, dtype="float64")
    out = np.full(x.shape, np.nan)
    idx = np.flatnonzero(~np.isnan(x))
    if len(idx) < n:
        return out
    v = x[idx]
    tail = v[n - 1:].copy()
    tail[0] = v[:n].mean()
    y = pd.Series(tail).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    out[idx[n - 1:]] = y
    return out


def ema(x: np.ndarray, n: int) -> np.ndarray:
    return seeded_ewm(x, n, 2.0 / (n + 1))


def rma(x: np.ndarray, n: int) -> np.ndarray:
    return seeded_ewm(x, n, 1.0 / n)


def diff(x: np.ndarray) -> np.ndarray:
    d = np.full(len(x), np.nan)
    if len(x) > 1:
        d[1:] = x[1:] - x[:-1]
    return d


def lagged(x: np.ndarray, k: int = 1) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) > k:
        out[k:] = x[:-k]
    return out


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
    pc = lagged(close)
    tr = np.fmax(high - low, np.fmax(np.abs(high - pc), np.abs(low - pc)))
    tr[np.isnan(pc)] = np.nan
    return tr


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        r = a / b
    r[~np.isfinite(r)] = np.nan
    return r


def rsi(close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder RSI: RMA of gains and losses; 100 when only gains; NaN when flat or before the seed."""
    d = diff(close)
    g = rma(np.where(np.isnan(d), np.nan, np.maximum(d, 0.0)), n)
    lo = rma(np.where(np.isnan(d), np.nan, np.maximum(-d, 0.0)), n)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = 100.0 * g / (g + lo)
    r[(g + lo) == 0] = np.nan
    return r


def macd(close: np.ndarray, fast: int = 12, slow: int = 26, signal: int = 9):
    line = ema(close, fast) - ema(close, slow)
    sig = ema(line, signal)
    return line, sig, line - sig


def directional(high, low, close, n: int = 14):
    """+DM, -DM, +DI, -DI and ADX (Wilder smoothing)."""
    up = diff(high)
    down = -diff(low)
    first = np.isnan(up)
    plus = np.where((up > down) & (up > 0), up, 0.0)
    minus = np.where((down > up) & (down > 0), down, 0.0)
    plus[first] = np.nan
    minus[first] = np.nan
    atr = rma(true_range(high, low, close), n)
    di_p = 100.0 * _ratio(rma(plus, n), atr)
    di_m = 100.0 * _ratio(rma(minus, n), atr)
    s = di_p + di_m
    with np.errstate(divide="ignore", invalid="ignore"):
        dx = 100.0 * np.abs(di_p - di_m) / s
    dx[~(s != 0)] = np.nan
    adx = rma(dx, n)
    return plus, minus, di_p, di_m, adx


def supertrend(high, low, close, length: int = 10, mult: float = 3.0):
    """Ratcheting ATR bands around hl2; returns (line, direction)."""
    atr = rma(true_range(high, low, close), length)
    hl2 = (high + low) / 2.0
    bu, bd = hl2 + mult * atr, hl2 - mult * atr
    m = len(close)
    line = np.full(m, np.nan)
    direction = np.full(m, np.nan)
    upper = lower = np.nan
    d = np.nan
    for i in range(m):
        if np.isnan(atr[i]):
            continue
        if np.isnan(d):
            upper, lower, d = bu[i], bd[i], 1.0
        else:
            pc = close[i - 1]
            new_upper = bu[i] if (bu[i] < upper or pc > upper) else upper
            new_lower = bd[i] if (bd[i] > lower or pc < lower) else lower
            if close[i] > upper:
                d = 1.0
            elif close[i] < lower:
                d = -1.0
            upper, lower = new_upper, new_lower
        direction[i] = d
        line[i] = lower if d == 1.0 else upper
    return line, direction


def psar(high, low, af0: float = 0.02, step: float = 0.02, max_af: float = 0.2):
    """Parabolic SAR (Wilder): returns (sar, direction +1 long / -1 short); NaN on the first bar."""
    m = len(high)
    sar = np.full(m, np.nan)
    direction = np.full(m, np.nan)
    if m < 2:
        return sar, direction
    long = high[1] >= high[0]
    ep = high[1] if long else low[1]
    s = low[0] if long else high[0]
    af = af0
    sar[1], direction[1] = s, 1.0 if long else -1.0
    for i in range(2, m):
        s = s + af * (ep - s)
        if long:
            s = min(s, low[i - 1], low[i - 2])
            if low[i] < s:
                long, s, ep, af = False, ep, low[i], af0
            elif high[i] > ep:
                ep, af = high[i], min(af + step, max_af)
        else:
            s = max(s, high[i - 1], high[i - 2])
            if high[i] > s:
                long, s, ep, af = True, ep, high[i], af0
            elif low[i] < ep:
                ep, af = low[i], min(af + step, max_af)
        sar[i], direction[i] = s, 1.0 if long else -1.0
    return sar, direction


def fisher(high, low, n: int = 9):
    """Fisher transform of hl2's position in its n-bar range; returns (fisher, signal)."""
    hl2 = (high + low) / 2.0
    s = pd.Series(hl2)
    hi = s.rolling(n, min_periods=n).max().to_numpy()
    lo = s.rolling(n, min_periods=n).min().to_numpy()
    m = len(hl2)
    f = np.full(m, np.nan)
    v_prev, f_prev = 0.0, 0.0
    for i in range(m):
        if np.isnan(hi[i]):
            continue
        rng = hi[i] - lo[i]
        p = 0.5 if rng == 0 else (hl2[i] - lo[i]) / rng
        v = 0.66 * (p - 0.5) + 0.67 * v_prev
        v = min(max(v, -0.999), 0.999)
        fi = 0.5 * np.log((1 + v) / (1 - v)) + 0.5 * f_prev
        f[i] = fi
        v_prev, f_prev = v, fi
    return f, lagged(f)


def bracket_trades(time, high, low, close, rsi_v, atr_v, entry_below: float = 30.0,
                   sl_mult: float = 2.0, tp_mult: float = 3.0):
    """RSI entries with ATR stop-loss and take-profit exits; the stop is checked first."""
    rows = []
    holding = False
    entry_i, entry_p, stop, target = -1, np.nan, np.nan, np.nan
    for i in range(len(close)):
        if holding and i > entry_i:
            if low[i] <= stop:
                rows.append((time[entry_i], entry_p, time[i], stop, "stop"))
                holding = False
                continue
            if high[i] >= target:
                rows.append((time[entry_i], entry_p, time[i], target, "target"))
                holding = False
                continue
        if not holding and rsi_v[i] < entry_below and not np.isnan(atr_v[i]):
            holding = True
            entry_i, entry_p = i, close[i]
            stop, target = close[i] - sl_mult * atr_v[i], close[i] + tp_mult * atr_v[i]
    return rows
