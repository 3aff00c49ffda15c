"""News, past returns, dividends and peers on small built tables."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import quotes, studies

CLOSES = "symbol string, time date, close double"


def test_articles_meet_the_next_session(spark):
    days = [date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10, 11)]
    bars = spark.createDataFrame([("ABC", d, 10.0 + i) for i, d in enumerate(days)] + [("ABC", date(2024, 1, 6), 0.0), ("XYZ", days[0], 5.0)], CLOSES)
    index = spark.createDataFrame([(d, 100.0 + i) for i, d in enumerate(days) if i != 7], "time date, index_close double")
    fetched = datetime(2024, 1, 20, tzinfo=timezone.utc)
    # Made-up articles: title, publish time, url, fetched that many hours late.
    articles = [("  ABC rises", "2024-01-03T00:10:00+07:00", "a?x=1", 2), ("ABC: copy", "2024-01-05T10:00:00+07:00", "a", 1),
                ("ABC up", "2024-01-05T23:59:00+07:00", "b", 0), ("ABC weekend", "2024-01-06T09:00:00+07:00", "c", 0),
                ("ABC sunday", "2024-01-07 20:00:00", "d", 0), ("ABCD other", "2024-01-04T09:00:00+07:00", "e", 0),
                ("abc lower", "2024-01-04T09:00:00+07:00", "f", 0), ("ABC unread", "soon", "g", 0), ("ABC too late", "2024-02-01T09:00:00+07:00", "h", 0),
                (None, "2024-01-04T09:00:00+07:00", "i", 0), ("ABC first", "2024-01-01T09:00:00+07:00", "j", 0), ("XYZ", "2024-01-02T09:00:00+07:00", "k", 0)]
    rows = spark.createDataFrame([(u, t, p, fetched + timedelta(hours=h)) for t, p, u, h in articles],
                                 "url string, title string, publish_time string, fetched_at timestamp")
    got = {(r.symbol, r.session_date): r[2:] for r in studies.news_event_study(rows, bars, index).collect()}
    assert set(got) == {("ABC", days[3]), ("ABC", days[4]), ("ABC", days[0]), ("XYZ", days[0])}
    # The copy fetched first counts for article a; two weekend articles meet on Monday, which lacks five later bars.
    assert got["ABC", days[3]] == (2, None, None, None) and got["ABC", days[4]] == (2, None, None, None)
    assert got["ABC", days[0]] == (1, None, None, None) and got["XYZ", days[0]][0] == 1
    short = {r.session_date: r for r in studies.news_event_study(rows, bars, index, after=3).collect() if r.symbol == "ABC"}
    assert short[days[3]].stock_return == pytest.approx(100 * (16 / 12 - 1)) and short[days[3]].index_return == pytest.approx(100 * (106 / 102 - 1))
    assert short[days[4]].stock_return == pytest.approx(100 * (17 / 13 - 1)) and short[days[4]].abnormal_return is None


def test_momentum_groups_of_many_stocks(spark):
    rng, months = random.Random(2), [date(2020 + m // 12, m % 12 + 1, 1) for m in range(20)]
    prices = {f"S{k:02}": {m: rng.uniform(5, 50) for m in range(20) if rng.random() < 0.95} for k in range(33)}
    prices["S01"] = prices["S00"]  # equal scores are ranked by symbol
    rows = [(s, months[m] + timedelta(days=d), p if d == 20 else 1.0) for s, own in prices.items() for m, p in own.items() for d in (3, 20)]
    index = [(d, 100.0 + m) for m, d in enumerate(months) if m != 15]
    got = {(r.month, r.decile): r for r in studies.momentum_deciles(
        spark.createDataFrame(rows, CLOSES), spark.createDataFrame(index, "time date, index_close double")).collect()}
    growth, seen = {}, 0
    for m in range(12, 19):
        scored = sorted((p[m - 1] / p[m - 12], s) for s, p in prices.items() if all(k in p for k in (m - 12, m - 1, m, m + 1)))
        groups: dict[int, list[float]] = {}
        for rank, (_, s) in enumerate(scored):
            groups.setdefault(10 * rank // len(scored) + 1, []).append(prices[s][m + 1] / prices[s][m] - 1)
        for decile, returns in groups.items():
            r, mean = got[months[m + 1], decile], statistics.fmean(returns)
            growth[decile] = growth.get(decile, 1.0) * (1 + mean)
            assert (r.stocks, r.mean_return, r.cum_return) == (len(returns), pytest.approx(mean), pytest.approx(growth[decile] - 1))
            assert r.index_return == (None if m in (14, 15) else pytest.approx((101 + m) / (100 + m) - 1))
            seen += 1
    assert seen == len(got)


def test_dividends_leave_after_a_year(spark):
    start = date(2023, 1, 1)
    bars = spark.createDataFrame([(s, start + timedelta(days=n), c) for s in ("PAY", "NEW", "NOT") for n, c in ((0, 10.0), (1, 20.0), (365, None), (366, 20.0))],
                                 CLOSES)
    kind = "array<struct<event_type:string,ex_right_date:date,value:double>>"
    events = [("cash_dividend", start + timedelta(days=1), 0.1), ("cash_dividend", start + timedelta(days=1), 0.1), ("cash_dividend", start, 0.2),
              ("cash_dividend", None, 9.0), ("cash_dividend", start, None), ("split", start, 2.0)]
    profiles = spark.createDataFrame([("PAY", events), ("NOT", None)], f"symbol string, events {kind}")
    got = {(r.symbol, (r.time - start).days): (r.dividends_12m, r.dividend_yield) for r in studies.dividend_yield(bars, profiles).collect()}
    assert got["PAY", 0] == (0.2, pytest.approx(0.002)) and got["PAY", 1] == (0.3, pytest.approx(0.0015))
    assert got["PAY", 365] == (0.1, None) and got["PAY", 366] == (0.0, 0.0)
    assert got["NOT", 1] == (0.0, 0.0) and got["NEW", 1] == (None, None)


def test_quotes_carry_over_minutes_but_not_sessions(spark):
    rng, open_time = random.Random(4), datetime(2024, 1, 2, 2, tzinfo=timezone.utc)
    book, ticks = [], []
    for n in range(400):
        at = open_time + timedelta(days=rng.randrange(2), seconds=rng.choice([0, 30, 59, 60, 61, 600, 3601]), milliseconds=rng.randrange(3))
        price, symbol = rng.choice([18.8, 18.85, 18.9, None]), rng.choice("AB")
        if n % 2:
            book.append((at, symbol, rng.choice(["B", "S", None]), price))
        else:
            ticks.append((n, symbol, at, price or 18.95, 100, "U", "PT" if n % 20 == 0 else "LO", at + timedelta(seconds=1)))
    ticks += [(*t[:3], 1.0, *t[4:7], t[7] + timedelta(seconds=5)) for t in ticks[:50]]  # delivered again with another price
    got = {r.id: r for r in quotes.trade_quote_match(
        spark.createDataFrame(ticks, "id long, symbol string, time timestamp, price double, volume long, side string, match_type string, received_at timestamp"),
        spark.createDataFrame(book, "time timestamp, symbol string, side string, price_1 double")).collect()}
    first = {t[0]: t for t in reversed(ticks) if t[6] == "LO"}
    assert set(got) == set(first)
    for i, symbol, at, price, *_ in first.values():
        standing = [(t, p, side) for t, s, side, p in book if s == symbol and p and t <= at and t.date() == at.date()]
        bid = max(((t, p) for t, p, side in standing if side == "B"), default=(None, None))[1]
        ask = min(((-t.timestamp(), p) for t, p, side in standing if side == "S"), default=(None, None))[1]
        assert (got[i].bid, got[i].ask, got[i].price) == (bid, ask, price)
        if bid and ask:
            off = round(2 * price - bid - ask, 6)
            assert got[i].inferred_side == ("B" if off > 0 else "S" if off < 0 else None)
            assert math.isclose(got[i].effective_spread_bps, 20000 * abs(off) / (bid + ask), abs_tol=1e-6)
        else:
            assert got[i].mid is None and got[i].inferred_side is None
    assert {r.effective_spread_bps for r in got.values()} >= {0.0}
    assert quotes.reference_prices(spark.createDataFrame([("A", date(2024, 1, 5))], "symbol string, session_date date"), spark.createDataFrame(
        [("A", date(2024, 1, 3), 7.0), ("A", date(2024, 1, 4), 0.0), ("A", date(2024, 1, 5), 9.0)], CLOSES)).select(F.first("reference_price")).first()[0] == 7.0
