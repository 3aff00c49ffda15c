"""Per-symbol state machines for ``applyInPandasWithState``.

The alerts function receives the last trade of one symbol's minutes (``ws_us``
the minute and ``t_us`` the trade's time in epoch microseconds, ``id``,
``price``) and keeps only:

* the last trades of the minutes that may still change (a minute is final once
  the symbol has a trade later than its end by the lateness limit, because no
  trade on time can then belong to it), and
* a fixed-size summary of the finalised past (indicator averages).

On every call it emits a versioned snapshot of the symbol's open region (see
``tickerlake.streaming.sinks.snapshot_view``): rows for every bar still open or
finalised in this call, plus one header row.  State is JSON in a single string
column, so its size is visible and bounded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd

MINUTE_US = 60_000_000
LATENESS_US = 10 * MINUTE_US
NO_HORIZON = 2 ** 62
HEADER = -1


# ---------------------------------------------------------------- seeded averages, one step at a time
def seeded_step(st: dict, x: float, n: int, alpha: float) -> float | None:
    """Seeded exponential average: the mean of the first ``n`` inputs, then ``y += alpha * (x - y)``."""
    if st.get("v") is None:
        st["k"] = st.get("k", 0) + 1
        st["s"] = st.get("s", 0.0) + x
        if st["k"] == n:
            st["v"] = st["s"] / n
        return st.get("v")
    st["v"] = st["v"] + alpha * (x - st["v"])
    return st["v"]


# ---------------------------------------------------------------- minute closes
def merge_closes(bars: dict, closes: pd.DataFrame) -> dict:
    """Keep the last trade of each minute, ``[t_us, id, price]``, by time and id."""
    for minute, *trade in closes[["ws_us", "t_us", "id", "price"]].itertuples(index=False, name=None):
        bars[str(minute)] = max(bars.get(str(minute), trade), trade, key=lambda t: t[:2])
    return bars


def _split_final(bars: dict, watermark_us: int) -> tuple[list[int], list[int]]:
    keys = sorted(int(k) for k in bars)
    final = [k for k in keys if k + MINUTE_US <= watermark_us]
    return final, [k for k in keys if k + MINUTE_US > watermark_us]


def _set_timeout(state, open_keys: list[int], watermark_ms: int, width_us: int = MINUTE_US) -> None:
    if open_keys:
        state.setTimeoutTimestamp(max((open_keys[0] + width_us) // 1000, watermark_ms + 1))


def _load(state, default: dict) -> dict:
    return json.loads(state.get[0]) if state.exists else default


# ---------------------------------------------------------------- RSI / MACD alerts
def _indicator_step(ind: dict, close: float) -> list[tuple[str, float]]:
    """Advance RSI(14) and MACD(12, 26, 9) by one bar close; return the alerts of this bar."""
    rsi = None
    if ind.get("prev_close") is not None:
        change = close - ind["prev_close"]
        g = seeded_step(ind["g"], max(change, 0.0), 14, 1 / 14)
        lo = seeded_step(ind["l"], max(-change, 0.0), 14, 1 / 14)
        if g is not None and lo is not None and g + lo != 0:
            rsi = 100.0 * g / (g + lo)
    ind["prev_close"] = close
    e12 = seeded_step(ind["e12"], close, 12, 2 / 13)
    e26 = seeded_step(ind["e26"], close, 26, 2 / 27)
    macd = e12 - e26 if e12 is not None and e26 is not None else None
    signal = seeded_step(ind["sig"], macd, 9, 0.2) if macd is not None else None
    alerts = []
    pr, pm, ps = ind.get("rsi"), ind.get("macd"), ind.get("signal")
    if rsi is not None and pr is not None:
        if rsi < 30 <= pr:
            alerts.append(("rsi_below_30", rsi))
        if rsi > 70 >= pr:
            alerts.append(("rsi_above_70", rsi))
    if None not in (macd, signal, pm, ps):
        if macd > signal and pm <= ps:
            alerts.append(("macd_cross_up", macd))
        if macd < signal and pm >= ps:
            alerts.append(("macd_cross_down", macd))
    ind["rsi"], ind["macd"], ind["signal"] = rsi, macd, signal
    return alerts


ALERT_SCHEMA = ("symbol string, ws_us long, alert string, close double, value double, "
                "_version long, _horizon long")


def alert_state(key, pdfs, state) -> Iterator[pd.DataFrame]:
    symbol = key[0]
    st = _load(state, {"v": 0, "bars": {}, "ind": {"g": {}, "l": {}, "e12": {}, "e26": {}, "sig": {}}})
    previously_open = sorted(int(k) for k in st["bars"])
    if not state.hasTimedOut:
        for closes in pdfs:
            merge_closes(st["bars"], closes)
    wm_ms = state.getCurrentWatermarkMs()
    latest = max((bar[0] for bar in st["bars"].values()), default=0)
    final, still_open = _split_final(st["bars"], max(wm_ms * 1000, latest - LATENESS_US))
    rows = []
    for k in final:
        close = st["bars"].pop(str(k))[2]
        rows += [(symbol, k, a, close, v) for a, v in _indicator_step(st["ind"], close)]
    trial = json.loads(json.dumps(st["ind"]))
    for k in still_open:
        close = st["bars"][str(k)][2]
        rows += [(symbol, k, a, close, v) for a, v in _indicator_step(trial, close)]
    st["v"] += 1
    emitted = previously_open + final + still_open
    horizon = min(emitted) if emitted else NO_HORIZON
    state.update((json.dumps(st),))
    _set_timeout(state, still_open, wm_ms)
    rows.append((symbol, HEADER, "", 0.0, 0.0))
    out = pd.DataFrame(rows, columns=["symbol", "ws_us", "alert", "close", "value"]).astype({"ws_us": "int64"})
    out["_version"] = st["v"]
    out["_horizon"] = horizon
    yield out


# ---------------------------------------------------------------- news: one emission per url key per window
NEWS_SCHEMA = "url_key string, url string, title string, fetched_us long"


def news_once_fn(window_us: int):
    def news_once(key, pdfs, state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["fetched_us", "url"], kind="mergesort")
        last = state.get[0] if state.exists else None
        out = []
        for r in rows.itertuples(index=False):
            if last is None or r.fetched_us - last > window_us:
                out.append((key[0], r.url, r.title, int(r.fetched_us)))
                last = int(r.fetched_us)
        state.update((last,))
        state.setTimeoutTimestamp(max((last + window_us) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=["url_key", "url", "title", "fetched_us"])
    return news_once
