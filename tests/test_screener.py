"""Screening features against plain arithmetic; signals on flat prices; numeric entities. All rows are made up for the test."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import news, signals
from tickerlake.operators.screener import screener_features

START = date(2024, 1, 1)


def test_features_of_the_last_bar(spark):
    closes = {"AAA": [10 + k * 0.1 for k in range(220)], "BBB": [40 - k * 0.1 for k in range(220)], "NEW": [5.0] * 3}
    rows = [(s, START + timedelta(k), c + 0.5, c - 0.5, c, 100 + k) for s, own in closes.items() for k, c in enumerate(own)]
    rows.append(("AAA", START + timedelta(220), None, None, None, 7))
    bars = spark.createDataFrame(rows, "symbol string, time date, high double, low double, close double, volume long")
    index = spark.createDataFrame([(START + timedelta(k), 100.0 + k) for k in range(221)], "time date, index_close double")
    got = {r["symbol"]: r.asDict() for r in screener_features(bars, index).collect()}
    a, own = got["AAA"], closes["AAA"]
    volumes = range(290, 320)
    assert a["time"] == START + timedelta(219)
    assert a["mean_volume"] == pytest.approx(sum(volumes) / 30)
    assert a["mean_value"] == pytest.approx(sum(c * v for c, v in zip(own[-30:], volumes, strict=True)) / 30 * 1000)
    assert a["volume_surprise"] == pytest.approx(100 * (319 / (sum(volumes) / 30) - 1))
    assert a["period_return"] == pytest.approx(100 * (own[219] / own[156] - 1))
    assert a["excess_return"] == pytest.approx(100 * (own[219] / own[156] - 319 / 256))
    assert a["price_range"] == pytest.approx(100 * ((own[219] + 0.5) / (own[190] - 0.5) - 1))
    for n, m, name in ((20, 50, "ema20_to_ema50"), (50, 200, "ema50_to_ema200")):
        ends = []
        for length in (n, m):
            mean = sum(own[:length]) / length
            for c in own[length:]:
                mean += (c - mean) * 2 / (length + 1)
            ends.append(mean)
        assert a[name] == pytest.approx(100 * (ends[0] / ends[1] - 1))
    assert (a["rsi"], a["ao_sign"], a["rs_rank"]) == (pytest.approx(100), 1, 100)
    assert (got["BBB"]["rsi"], got["BBB"]["ao_sign"], got["BBB"]["rs_rank"]) == (pytest.approx(0), -1, 0)
    assert a["macd"] > 0 > got["BBB"]["macd"] and a["adx"] == pytest.approx(100)
    assert {k for k, v in got["NEW"].items() if v is not None} == {"symbol", "time", "close"}


def test_flat_close_is_at_its_mean(spark):
    bars = spark.createDataFrame([("AAA", START + timedelta(k), 18.85) for k in range(60)], "symbol string, time date, close double")
    rows = signals.mean_reversion_signals(bars).orderBy("time").collect()
    assert [r["sell"] for r in rows] == [False] * 19 + [True] * 41


def test_numeric_entities(spark):
    texts = {"gi&#225; v&#xE0;ng &#7843; &#39;x&#39; &#128200;": "giá vàng ả 'x' 📈", "&amp;#225; &#38;lt; &lt;b&gt;": "&#225; &lt; <b>",
             "&#0; &#xD800; &#99999999999;": "&#0; &#xD800; &#99999999999;", "": "", "plain & simple": "plain & simple"}
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    assert {r[0]: r[1] for r in df.select("text", news.decode_entities(F.col("text"))).collect()} == texts | {None: None}
