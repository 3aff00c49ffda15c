"""The per-trade trailing window equals a brute-force scan over each trade's span."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tickerlake.operators.trades import first_arrivals, rolling_trade_stats

UTC = dt.timezone.utc


def made_up_trades(seed: int):
    """Made-up trades: a busy symbol with repeated timestamps and edge times, and a sparse one."""
    rng = random.Random(seed)
    t0 = dt.datetime(2025, 3, 3, 2, 0, tzinfo=UTC)
    rows, n = [], 0
    for sym, count, spread in (("AAA", 400, 120.0), ("BBB", 40, 600.0)):
        for _ in range(count):
            sec = round(rng.uniform(0, spread), rng.choice([0, 1, 6]))
            rows.append((f"t{n}", sym, t0 + dt.timedelta(seconds=sec), float(rng.randint(95, 105)) / 4,
                         rng.randint(1, 50) * 10))
            n += 1
    for k in range(0, 130, 7):
        rows.append((f"t{n}", "AAA", t0 + dt.timedelta(seconds=k), 25.0, 100))
        n += 1
    return rows


def brute(rows, span):
    out = {}
    for tid, sym, t, _, _ in rows:
        inside = [r for r in rows if r[1] == sym and t - span < r[2] <= t]
        v = sum(r[4] for r in inside)
        out[tid] = (sum(r[3] * r[4] for r in inside) / v, v, len(inside),
                    max(r[3] for r in inside), min(r[3] for r in inside))
    return out


@pytest.mark.parametrize("span_s,bucket_s", [(5, 20), (7, 20), (30, 30), (60, 3600)])
def test_rolling_trade_stats_match_brute_force(spark, span_s, bucket_s):
    rows = made_up_trades(span_s)
    df = spark.createDataFrame(rows, "id string, symbol string, time timestamp, price double, volume long")
    got = {r.id: r for r in rolling_trade_stats(df.repartition(4), span_s, bucket_s).collect()}
    want = brute(rows, dt.timedelta(seconds=span_s))
    assert set(got) == set(want)
    for tid, (vwap, vol, n, hi, lo) in want.items():
        r = got[tid]
        assert (r.volume, r.trades, r.high, r.low) == (vol, n, hi, lo), tid
        assert r.vwap == pytest.approx(vwap, rel=1e-12), tid


def test_first_arrivals_sorts_only_what_it_dealt_out(spark, capsys):
    t0 = dt.datetime(2025, 3, 3, 2, 0, tzinfo=UTC)
    rows = [(1, "AAA", t0 + dt.timedelta(seconds=5), 2.0), (1, "AAA", t0, 1.0), (2, "BBB", t0, 3.0)]
    first = first_arrivals(spark.createDataFrame(rows, "id long, symbol string, received_at timestamp, price double"))
    assert {(r.id, r.symbol, r.price) for r in first.collect()} == {(1, "AAA", 1.0), (2, "BBB", 3.0)}
    capsys.readouterr()
    first.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.index("Exchange"):plan.index("Scan")]
