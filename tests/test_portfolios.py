"""Portfolios, industries, holders, quotes and warrants against plain loops over the sample tables with odd rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import NormalDist

import pyarrow.parquet as pq
import pytest

from tickerlake.operators.portfolio import Purse
from tickerlake.plans import breadth, derivatives, market, portfolio, quotes, risk, studies

@pytest.fixture
def folder(data_dir) -> str:
    return f"{data_dir}/odd"


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def latest(rows: list[dict], *keys: str) -> list[dict]:
    return list({tuple(r[k] for k in keys): r for r in sorted(rows, key=lambda r: r["fetched_at"])}.values())


def series(folder: str) -> dict[str, list[tuple]]:
    """Per symbol, (time, close, volume) of its bars with a finite close above 0."""
    out = defaultdict(list)
    for r in sorted(latest(table(folder, "bars"), "symbol", "time"), key=lambda r: r["time"]):
        if r["close"] is not None and 0 < r["close"] < math.inf:
            out[r["symbol"]].append((r["time"], r["close"], r["volume"]))
    return out


def index_closes(folder: str) -> dict[date, float]:
    return {r["time"]: r["close"] for r in table(folder, "index_bars") if r["index_code"] == "XALLIDX"}


def shares(folder: str) -> dict[str, int]:
    return {r["symbol"]: r["outstanding_shares"] for r in latest(table(folder, "profiles"), "symbol") if (r["outstanding_shares"] or 0) > 0}


def same(got, want) -> bool:
    return got is want or (None not in (got, want) and got == pytest.approx(want, rel=1e-9, abs=1e-9))


def test_back_test_of_one_purse(spark, folder, scratch):
    universe = {r.symbol for r in breadth.universe_filter(spark, folder).collect()}
    days, signals = defaultdict(dict), defaultdict(dict)
    for symbol, bars in series(folder).items():
        if symbol in universe:
            exact, before = [Fraction(repr(close)) for _, close, _ in bars], 0
            for n, (time, close, volume) in enumerate(bars):
                gap = sum(exact[n - 19:n + 1]) / 20 - sum(exact[n - 49:n + 1]) / 50 if n >= 49 else 0
                state = (gap > 0) - (gap < 0)
                if state * before == -1:
                    signals[time][symbol] = state, -math.inf if volume is None else close * volume
                days[time][symbol], before = close, state
    cash, peak, held, closes, trades, want, index = 1e6, 0.0, {}, {}, [], {}, index_closes(folder)
    for time in sorted(days):
        closes.update(days[time])
        for symbol in [s for s in held if signals[time].get(s, (0,))[0] == -1]:
            trades.append((symbol, time, "sell"))
            cash += held.pop(symbol) * closes[symbol]
        equity = cash + sum(n * closes[s] for s, n in held.items())
        for symbol in sorted((s for s, (k, _) in signals[time].items() if k == 1 and s not in held), key=lambda s: (-signals[time][s][1], s)):
            spent = min(equity / 10, cash)
            if len(held) < 10 and spent >= equity / 100:
                trades.append((symbol, time, "buy"))
                cash, held[symbol] = cash - spent, spent / closes[symbol]
        worth = sum(n * closes[s] for s, n in held.items())
        peak = max(peak, cash + worth)
        want[time] = cash + worth, len(held), 100 * worth / (cash + worth), (cash + worth) / peak - 1, index.get(time)
    got = {r.time: r[1:] for r in portfolio.portfolio_backtest(spark, folder, f"{scratch}/run").collect()}
    assert set(got) == set(want) and all(same(a, b) for t in want for a, b in zip(got[t], want[t], strict=True))
    written = {(r.symbol, r.session, r.side) for r in spark.read.parquet(f"{scratch}/run/trades").collect()}
    assert written == set(trades)


def test_purse_is_never_overdrawn():
    purse = Purse(1000.0)
    day = [{"symbol": f"S{k:02}", "close": 10.0, "signal": 1, "rank": k} for k in range(12)]
    first = purse.trade(date(2024, 1, 1), day)
    assert [t["symbol"] for t in first["trades"]] == [f"S{k:02}" for k in range(10)] and first["exposure"] == pytest.approx(100)
    rise = [{"symbol": "S00", "close": 100.0, "signal": None, "rank": None}, {"symbol": "S01", "close": 1.0, "signal": -1, "rank": None},
            {"symbol": "S11", "close": 5.0, "signal": 1, "rank": 1}]
    second = purse.trade(date(2024, 1, 2), rise)  # 10 in cash is under 1 % of 1810
    assert [(t["symbol"], t["side"]) for t in second["trades"]] == [("S01", "sell")] and second["equity"] == pytest.approx(1810)


def test_losses_of_index_groups(spark, folder):
    bars, owned, groups = series(folder), shares(folder), defaultdict(set)
    for r in table(folder, "listing"):
        for group in r["index_groups"] or []:
            if group is not None and r["symbol"] in bars and r["symbol"] in owned:
                groups[group].add(r["symbol"])
    days = sorted({t for own in bars.values() for t, *_ in own})[-500:]
    moves = {s: {b[0]: b[1] / a[1] - 1 for a, b in zip(own, own[1:])} for s, own in bars.items()}
    got = {r.index_group: r for r in portfolio.portfolio_risk(spark, folder).collect()}
    assert set(got) == set(groups) and groups
    for group, members in groups.items():
        value = {s: bars[s][-1][1] * 1000 * owned[s] for s in members}
        total = sum(value.values())
        losses = sorted(((-100 * sum(value[s] * moves[s].get(t, 0) for s in members) / total, t) for t in days), key=lambda x: (-x[0], x[1]))
        for percent in (5, 1):
            k = math.ceil(Fraction(percent * len(days), 100))
            assert same(got[group][f"var_{100 - percent}"], losses[k - 1][0])
            assert same(got[group][f"es_{100 - percent}"], sum(x for x, _ in losses[:k]) / k)
        assert (got[group].members, got[group].worst_session) == (len(members), losses[0][1]) and same(got[group].market_value, total)
        assert same(got[group].worst_loss, losses[0][0])


def test_industries_against_the_market(spark, folder):
    owned, index = shares(folder), index_closes(folder)
    codes = {r["symbol"]: r["icb_code"] for r in table(folder, "listing") if r["icb_code"] is not None}
    sums = defaultdict(lambda: defaultdict(lambda: [0, 0.0, 0.0]))
    for symbol, own in series(folder).items():
        if symbol in owned and symbol in codes:
            for a, b in zip(own, own[1:]):
                day = sums[codes[symbol]][b[0]]
                day[0] += 1
                day[1] += owned[symbol] * b[1]
                day[2] += owned[symbol] * a[1]
    want = {}
    for industry, days in sums.items():
        levels = []
        for time in sorted(days):
            levels.append((time, (levels[-1][1] if levels else 1000) * days[time][1] / days[time][2]))
            change = excess = None
            if len(levels) > 60:
                change = 100 * (levels[-1][1] / levels[-61][1] - 1)
                now, then = index.get(time), index.get(levels[-61][0])
                excess = change - 100 * (now / then - 1) if now and then else None
            want[time, industry] = days[time][0], levels[-1][1], change, excess
    got = {(r.time, r.industry): r for r in studies.sector_rotation(spark, folder).collect()}
    assert set(got) == set(want) and all(same(a, b) for k in want for a, b in zip(got[k][2:6], want[k], strict=True))
    for (time, _), row in got.items():
        better = [r for (t, _), r in got.items() if t == time and (r.change_60 or -math.inf) > (row.change_60 or -math.inf)] if time.day == 7 else None
        if better is not None:
            assert row["rank"] == (None if row.change_60 is None else 1 + len(better))


def test_stakes_between_snapshots(spark, folder):
    snapshots = defaultdict(lambda: defaultdict(set))
    for r in table(folder, "profiles"):
        if r["holders"]:
            snapshots[r["symbol"]][r["fetched_at"]] |= {tuple(h.values()) for h in r["holders"]}
    want = {}
    for symbol, own in snapshots.items():
        totals = []
        for _, holders in sorted(own.items()):
            totals.append(defaultdict(int))
            for name, owned, *_ in holders:
                if name is not None and owned is not None:
                    totals[-1][name] += owned
        for time, a, b in zip(sorted(own)[1:], totals, totals[1:]):
            for name in {*a, *b}:
                x, y = a.get(name, 0), b.get(name, 0)
                if x != y:
                    want[symbol, time.replace(tzinfo=None), name] = (x, y, y - x, "entered" if not x else "left" if not y else "raised" if y > x else "cut")
    got = {(r.symbol, r.fetched_at, r.name): r[3:] for r in market.holder_changes(spark, folder).collect()}
    assert got == want and want


def test_time_weighted_quotes(spark, folder):
    sessions, updates = defaultdict(list), {tuple(r.values()): r for r in table(folder, "book_events")}.values()
    for r in updates:
        if r["side"] in ("B", "S") and r["price_1"] is not None and 0 < r["price_1"] < math.inf:
            local = r["time"].replace(tzinfo=None) + timedelta(hours=7)
            sessions[r["symbol"], local.date()].append((local, r["side"], r["price_1"], r["volume_1"] or 0))
    got = {(r.symbol, r.session_date): r for r in quotes.quoted_liquidity(spark, folder).collect()}
    assert set(got) == set(sessions)
    for (symbol, day), events in sessions.items():
        noon = [[(h * 60 + m) * 60.0 for h, m in part] for part in (((9, 0), (11, 30)), ((13, 0), (14, 45)))]
        # Rising bids, falling asks and rising volumes: the last update of a side and time is the one that counts.
        events.sort(key=lambda e: (e[0], e[1], e[2] if e[1] == "B" else -e[2], e[3]))
        standing, totals = {}, [0.0] * 5
        for k, (at, side, price, volume) in enumerate(events):
            standing[side] = price, volume
            start, end = ((t - t.replace(hour=0, minute=0, second=0, microsecond=0)).total_seconds() if t else 86400.0
                          for t in (at, events[k + 1][0] if k + 1 < len(events) else None))
            seconds = sum(max(0.0, min(end, b) - max(start, a)) for a, b in noon)
            if len(standing) == 2:
                (bid, bids), (ask, asks) = standing["B"], standing["S"]
                if bid < ask:
                    for i, x in enumerate((1, 20000 * (ask - bid) / (ask + bid), bid * bids * 1000, ask * asks * 1000)):
                        totals[i] += seconds * x
                else:
                    totals[4] += seconds
        row, quoted = got[symbol, day], totals[0]
        assert row.updates == len(events) and row.quoted_seconds == pytest.approx(quoted, abs=1e-3) and row.crossed_seconds == pytest.approx(totals[4], abs=1e-3)
        for name, total in zip(("spread_bps", "bid_value", "ask_value"), totals[1:4]):
            assert row[name] == (pytest.approx(total / quoted, rel=1e-6) if quoted > 1e-6 else None)


def call_value(spot: float, strike: float, years: float, v: float) -> float:
    d = (math.log(spot / strike) + v * v * years / 2) / (v * math.sqrt(years))
    return spot * NormalDist().cdf(d) - strike * NormalDist().cdf(d - v * math.sqrt(years))


def test_warrants_beside_their_shares(spark, folder):
    terms = {r["symbol"]: r for r in table(folder, "derivatives") if r["kind"] == "warrant"}
    spots = {(r["symbol"], r["time"]): r["close"] for r in latest(table(folder, "bars"), "symbol", "time")}
    shown = {(r.symbol, r.time): r.vol for r in risk.rolling_volatility(spark, folder).collect()}
    bars = {(r["symbol"], r["time"]): r["close"] for r in latest(table(folder, "derivative_bars"), "symbol", "time")
            if r["symbol"] in terms and r["close"] is not None and 0 < r["close"] < math.inf}
    got = {(r.symbol, r.time): r for r in derivatives.warrant_volatility(spark, folder).collect()}
    assert set(got) == set(bars)
    solved = 0
    for (symbol, time), close in bars.items():
        row, t = got[symbol, time], terms[symbol]
        spot = spots.get((t["underlying_symbol"], time))
        spot = None if spot is None or math.isnan(spot) else spot
        assert (row.close, row.underlying_close, row.realised_vol) == (close, spot, shown.get((t["underlying_symbol"], time)))
        years = (t["maturity_date"] - time).days / 365 if t["maturity_date"] else None
        parts = [spot, t["exercise_price"], years]
        price = close * t["exercise_ratio"] if t["exercise_ratio"] else None
        usable = price is not None and all(x is not None and x > 0 for x in parts) and price - max(spot - t["exercise_price"], 0) >= 1e-6
        if usable and call_value(*parts, 5.0) >= price:
            v, solved = row.implied_vol, solved + 1
            assert call_value(*parts, max(v - 1e-7, 1e-9)) <= price <= call_value(*parts, v + 1e-7)
            assert same(row.vol_ratio, v / row.realised_vol if row.realised_vol else None)
        else:
            assert row.implied_vol is None and row.vol_ratio is None
    assert solved
