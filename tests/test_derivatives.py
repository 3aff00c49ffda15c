"""Futures and warrants on small built contracts and closes."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tickerlake.operators.derivatives import derivative_metrics, futures_front_month

CONTRACTS = ("symbol string, kind string, underlying_symbol string, issuer string, exercise_price double, exercise_ratio double, "
             "first_trading_date date, last_trading_date date, maturity_date date")
BARS = "symbol string, time date, close double, volume long, open_interest long"
DAY = date(2024, 1, 1)


def day(n: int) -> date:
    return DAY + timedelta(days=n)


def future(symbol: str, first: int, last: int, underlying: str = "IDX") -> tuple:
    return symbol, "future", underlying, None, None, None, day(first), day(last), day(last)


def test_prices_beside_the_underlying(spark):
    def warrant(symbol: str, share: str, price: float | None, ratio: float | None) -> tuple:
        return symbol, "warrant", share, "issuer", price, ratio, DAY, day(90), day(92)

    contracts = spark.createDataFrame(
        [future("F1", 0, 30), warrant("CW1", "ABC", 20.0, 2.0), warrant("CW2", "ABC", 30.0, 4.0), warrant("CW3", "NOP", 10.0, 1.0),
         warrant("CW4", "ABC", None, 0.0), future("F2", 0, 30)], CONTRACTS)
    bars = spark.createDataFrame(
        [("F1", day(1), 1300.0, 1, 1), ("F1", day(20), 1250.0, 1, 1), ("F1", day(21), None, 1, 1), ("CW1", day(2), 2.0, 1, None),
         ("CW2", day(3), 1.0, 1, None), ("CW3", day(3), 1.0, 1, None), ("CW4", day(3), 1.0, 1, None)], BARS)
    stocks = spark.createDataFrame([("ABC", day(1), 26.0), ("ABC", day(3), None), ("ABC", day(4), 99.0)], "symbol string, time date, close double")
    index = spark.createDataFrame([("IDX", day(20), 1240.5), ("IDX", day(21), 1.0)], "index_code string, time date, close double")
    got = {r.symbol: r for r in derivative_metrics(contracts, bars, stocks, index).collect()}
    assert set(got) == {"F1", "CW1", "CW2", "CW3", "CW4"}
    assert got["F1"].basis == pytest.approx(9.5) and got["F1"].break_even is None and got["F1"].days_left == 10
    assert got["F1"].basis_yearly_pct == pytest.approx(100 * 9.5 / 1240.5 * 36.5)
    assert got["CW1"].break_even == pytest.approx(24.0) and got["CW1"].intrinsic == pytest.approx(3.0)
    assert got["CW1"].time_value == pytest.approx(-1.0) and got["CW1"].gearing == pytest.approx(6.5)
    assert got["CW2"].intrinsic == 0.0 and got["CW2"].spot == 26.0 and got["CW2"].spot_time == day(1)
    assert got["CW3"].spot is None and got["CW3"].intrinsic is None
    assert got["CW4"].break_even is None and got["CW4"].intrinsic is None


def test_rolls_with_and_without_a_shared_session(spark):
    contracts = spark.createDataFrame(
        [future("A", 0, 3), future("B", 0, 6), future("C", 5, 9), future("D", 0, 9, "OTHER"), future("E", 0, 9)], CONTRACTS)
    closes = {"A": {0: 10.0, 1: 11.0, 3: 12.0}, "B": {1: 14.0, 2: 50.0, 3: 15.5, 4: 16.0, 6: 17.0}, "C": {7: 30.0, 8: None, 9: 31.0},
              "D": {2: 5.0}, "E": {0: 1.0}}
    bars = spark.createDataFrame([(s, day(n), c, n, None) for s, own in closes.items() for n, c in own.items()], BARS)
    rows = sorted((r.underlying_symbol, (r.time - DAY).days, r.contract, r.adj_close) for r in futures_front_month(contracts, bars).collect())
    # A rolls to B with a gap of 3.5 on day 3; B and C share no session; B's bar of day 2 does not stand in for A.
    assert rows == [("IDX", 0, "A", 13.5), ("IDX", 1, "A", 14.5), ("IDX", 3, "A", 15.5), ("IDX", 4, "B", 16.0), ("IDX", 6, "B", 17.0),
                    ("IDX", 7, "C", 30.0), ("IDX", 9, "C", 31.0), ("OTHER", 2, "D", 5.0)]
