"""Streaming jobs equal their batch definitions for any batch split, including after a restart.

The trade table is replayed as several files in arrival order (one file per
micro-batch); the first half is streamed, the query stops, the rest lands
and the query resumes from its checkpoint.  Results are compared with
brute-force pandas computations of the same definitions.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickerlake.operators import breadth as B
from tickerlake.schemas import BARS, BOOK_EVENTS, TICKS
from tickerlake.sources.bars import merged_bars
from tickerlake.streaming import book as BK
from tickerlake.streaming import breadth as SB
from tickerlake.streaming import state as ST
from tickerlake.streaming import trades as T
from tickerlake.streaming.sources import folder_stream

from frames import assert_same_rows

PARTS = 6


def split_files(pdf: pd.DataFrame, folder: str, parts: int = PARTS) -> list[str]:
    """Write ``pdf`` (already in arrival order) as ``parts`` Parquet files with increasing mtimes.

    Column types follow ``pdf.attrs["arrow_schema"]`` when present (integer columns with nulls).
    """
    os.makedirs(folder, exist_ok=True)
    schema = pdf.attrs.get("arrow_schema")
    paths = []
    for i, chunk in enumerate(np.array_split(np.arange(len(pdf)), parts)):
        p = f"{folder}/part-{i:03d}.parquet"
        table = pa.Table.from_pandas(pdf.iloc[chunk], schema=schema, preserve_index=False)
        pq.write_table(table, p, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return paths


def replay(spark, pdf, scratch, schema, run, parts=PARTS):
    """Stream the first half of the files, stop, land the rest, resume; return the final result."""
    src, staged = f"{scratch}/src", f"{scratch}/staged"
    files = split_files(pdf, staged, parts)
    os.makedirs(src)
    half = len(files) // 2
    for p in files[:half]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    run(folder_stream(spark, src, schema, max_files_per_trigger=1), f"{scratch}/run")
    for p in files[half:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    return run(folder_stream(spark, src, schema, max_files_per_trigger=1), f"{scratch}/run")


@pytest.fixture(scope="module")
def ticks(spark, sf001):
    return pd.read_parquet(f"{sf001}/ticks.parquet")


def counted(ticks: pd.DataFrame) -> pd.DataFrame:
    on_time = ticks[(ticks["received_at"] - ticks["time"]) <= pd.Timedelta(minutes=10)]
    return on_time.drop_duplicates("id")


def brute_bars(ticks: pd.DataFrame) -> pd.DataFrame:
    t = counted(ticks).sort_values(["time", "id"])
    t = t.assign(window_start=t["time"].dt.floor("min"))
    g = t.groupby(["symbol", "window_start"])
    return g.agg(open=("price", "first"), high=("price", "max"), low=("price", "min"), close=("price", "last"),
                 volume=("volume", "sum"), trades=("id", "size")).reset_index()


def test_minute_bars_survive_split_and_restart(spark, ticks, scratch):
    got = replay(spark, ticks, scratch, TICKS, lambda s, f: T.minute_bars(s, f)[0])
    want = brute_bars(ticks)
    cols = ["symbol", "window_start", "open", "high", "low", "close", "volume", "trades"]
    assert_same_rows(got.select(*cols).toPandas(), want[cols])


def test_lateness_is_counted(spark, ticks, scratch):
    split_files(ticks, f"{scratch}/src", 2)
    stream = folder_stream(spark, f"{scratch}/src", TICKS)
    _, report = T.minute_bars(stream, f"{scratch}/run")
    late = int(((ticks["received_at"] - ticks["time"]) > pd.Timedelta(minutes=10)).sum())
    assert report == {"rows": len(ticks), "late": late}


def test_lateness_is_counted_over_restarts(spark, ticks, scratch):
    reports = []
    replay(spark, ticks, scratch, TICKS, lambda s, f: reports.append(T.minute_bars(s, f)[1]))
    late = int(((ticks["received_at"] - ticks["time"]) > pd.Timedelta(minutes=10)).sum())
    assert reports[-1] == {"rows": len(ticks), "late": late} and reports[0]["rows"] < len(ticks)


def brute_runs(ticks: pd.DataFrame, gap=pd.Timedelta(minutes=5)) -> pd.DataFrame:
    out = []
    for sym, g in counted(ticks).sort_values("time").groupby("symbol"):
        start = last = None
        n = vol = 0
        for t, v in zip(g["time"], g["volume"]):
            if last is not None and t - last > gap:
                out.append((sym, start, last + gap, n, vol))
                start, n, vol = t, 0, 0
            if start is None:
                start = t
            last = t
            n += 1
            vol += int(v)
        out.append((sym, start, last + gap, n, vol))
    return pd.DataFrame(out, columns=["symbol", "run_start", "run_end", "trades", "volume"])


def test_activity_runs_match_batch(spark, ticks, scratch):
    got = replay(spark, ticks, scratch, TICKS, T.activity_runs)
    assert_same_rows(got.toPandas(), brute_runs(ticks))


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


def brute_alerts(ticks: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sym, g in brute_bars(ticks).sort_values("window_start").groupby("symbol"):
        closes = list(g["close"])
        ch = [None] + [b - a for a, b in zip(closes, closes[1:])]
        gs = seeded([None if c is None else max(c, 0.0) for c in ch], 14, 1 / 14)
        ls = seeded([None if c is None else max(-c, 0.0) for c in ch], 14, 1 / 14)
        rsi = [None if a is None or b is None or a + b == 0 else 100 * a / (a + b) for a, b in zip(gs, ls)]
        e12, e26 = seeded(closes, 12, 2 / 13), seeded(closes, 26, 2 / 27)
        macd = [None if a is None or b is None else a - b for a, b in zip(e12, e26)]
        sig = seeded(macd, 9, 0.2)
        for i in range(1, len(closes)):
            ws, c = g["window_start"].iloc[i], closes[i]
            if rsi[i] is not None and rsi[i - 1] is not None:
                if rsi[i] < 30 <= rsi[i - 1]:
                    rows.append((sym, ws, "rsi_below_30", c, rsi[i]))
                if rsi[i] > 70 >= rsi[i - 1]:
                    rows.append((sym, ws, "rsi_above_70", c, rsi[i]))
            if None not in (macd[i], sig[i], macd[i - 1], sig[i - 1]):
                if macd[i] > sig[i] and macd[i - 1] <= sig[i - 1]:
                    rows.append((sym, ws, "macd_cross_up", c, macd[i]))
                if macd[i] < sig[i] and macd[i - 1] >= sig[i - 1]:
                    rows.append((sym, ws, "macd_cross_down", c, macd[i]))
    return pd.DataFrame(rows, columns=["symbol", "window_start", "alert", "close", "value"])


def test_indicator_alerts_match_batch(spark, ticks, scratch):
    got = replay(spark, ticks, scratch, TICKS, T.indicator_alerts)
    assert_same_rows(got.toPandas(), brute_alerts(ticks), rel=1e-7, abs_=1e-7)


def test_alert_state_keeps_only_minutes_that_may_change():
    class State:
        exists, hasTimedOut = False, False

        def getCurrentWatermarkMs(self):
            return 0

        def update(self, value):
            self.kept = json.loads(value[0])

        def setTimeoutTimestamp(self, at):
            pass

    state, minutes = State(), np.arange(600) * 60_000_000
    closes = pd.DataFrame({"ws_us": minutes, "t_us": minutes + 5, "id": np.arange(600), "price": np.sin(np.arange(600)) + 9})
    list(ST.alert_state(("AAA",), iter([closes]), state))
    assert len(state.kept["bars"]) == 11


def test_rolling_stats_match_windows(spark, ticks, scratch):
    got = replay(spark, ticks, scratch, TICKS, T.rolling_stats)
    t = counted(ticks)
    shifted = [t.assign(window_start=t["time"].dt.floor("min") - pd.Timedelta(minutes=k)) for k in range(5)]
    t = pd.concat(shifted).assign(value=lambda x: x["price"] * x["volume"])
    g = t.groupby(["symbol", "window_start"])
    want = g.agg(trades=("id", "size"), volume=("volume", "sum"), vwap=("value", "sum"), high=("price", "max"), low=("price", "min")).reset_index()
    want["vwap"] /= want["volume"]
    want["price_std"] = g["price"].std(ddof=0).to_numpy()
    assert_same_rows(got.drop("window_end").toPandas(), want, rel=1e-7, abs_=1e-7)
    assert got.filter("high = low and price_std != 0").isEmpty()
    parts = spark.read.parquet(f"{scratch}/run/parts")
    assert parts.groupBy("_batch", "symbol", "start").count().filter("count > 1").isEmpty()


def test_only_ids_that_may_return_on_time_are_kept(spark, ticks, scratch):
    replay(spark, ticks, scratch, TICKS, T.activity_runs)
    kept = spark.read.parquet(f"{scratch}/run/ids/{(PARTS - 1) % 2}").toPandas()
    recent = counted(ticks)
    recent = recent[recent["time"] >= recent["time"].max() - pd.Timedelta(minutes=10)]
    assert sorted(kept["id"]) == sorted(recent["id"])


def test_events_are_split_by_type_and_date_once(spark, sf001, ticks, scratch):
    book = spark.readStream.schema(BOOK_EVENTS).parquet(f"{sf001}/book_events.parque[t]")
    got = replay(spark, ticks, scratch, TICKS, lambda s, f: T.sink_events(s, book, f)).toPandas()
    frames = {"trade": ticks, "book": pd.read_parquet(f"{sf001}/book_events.parquet")}
    want = {(kind, d): n for kind, df in frames.items() for d, n in (df["time"] + pd.Timedelta(hours=7)).dt.date.value_counts().items()}
    assert {(r.event_type, r.session_date): r.rows for r in got.itertuples()} == want


def test_volume_spikes_match_batch(spark, ticks, scratch):
    got = replay(spark, ticks, scratch, TICKS, T.volume_spikes)
    rows = []
    for sym, g in brute_bars(ticks).sort_values("window_start").groupby("symbol"):
        vols = list(g["volume"])
        for i in range(20, len(vols)):
            m = sum(vols[i - 20:i]) / 20
            if vols[i] > 3 * m:
                rows.append((sym, g["window_start"].iloc[i], vols[i], m, vols[i] / m))
    want = pd.DataFrame(rows, columns=["symbol", "window_start", "volume", "mean_prev", "ratio"])
    assert_same_rows(got.toPandas(), want)


def test_tick_landing_keeps_each_id_once(spark, ticks, scratch):
    got = replay(spark, ticks, scratch, TICKS, T.land_ticks).toPandas()
    assert got["id"].is_unique
    first = ticks.sort_values("received_at").drop_duplicates("id")
    assert set(got["id"]) == set(first["id"])
    merged = got.merge(first, on="id", suffixes=("", "_w"))
    want_received = merged["received_at_w"].dt.tz_convert("UTC").dt.tz_localize(None)
    assert (merged["received_at"] == want_received).all()


def test_order_book_latest_sides(spark, sf001, scratch):
    book = pd.read_parquet(f"{sf001}/book_events.parquet")
    book.attrs["arrow_schema"] = pq.read_schema(f"{sf001}/book_events.parquet")
    got = replay(spark, book, scratch, BOOK_EVENTS, BK.order_book).toPandas()
    sided = book[book["side"].isin(["B", "S"])].copy()
    sided["rank"] = np.where(sided["side"] == "B", sided["price_1"], -sided["price_1"])
    last = sided.sort_values(["time", "rank"]).groupby(["symbol", "side"]).tail(1)
    assert set(got["symbol"]) == set(sided["symbol"])
    for r in last.itertuples():
        row = got[got["symbol"] == r.symbol].iloc[0]
        prefix = "bid" if r.side == "B" else "ask"
        assert row[f"{prefix}_price_1"] == r.price_1 or (pd.isna(row[f"{prefix}_price_1"]) and pd.isna(r.price_1))


def test_stream_breadth_equals_batch(spark, sf001, scratch):
    bars = pd.read_parquet(f"{sf001}/bars.parquet").sort_values("fetched_at", kind="mergesort")
    bars.attrs["arrow_schema"] = pq.read_schema(f"{sf001}/bars.parquet")
    universe = B.universe_filter(spark.read.parquet(f"{sf001}/listing.parquet"))
    got = replay(spark, bars, scratch, BARS, lambda s, f: SB.breadth_stream(s, universe, f), parts=4)
    batch = B.market_breadth(B.in_universe(merged_bars(spark.read.parquet(f"{sf001}/bars.parquet")
                                                       .withColumn("close", F.nanvl("close", F.lit(None))), ),
                                           universe))
    assert_same_rows(got.select(*batch.columns).toPandas(), batch.toPandas())


def test_breadth_batches_touch_only_what_they_change(spark, scratch):
    """Late symbols, corrected old bars and an outdated fetch, in batches over several years."""
    rng = np.random.default_rng(8)
    sessions = pd.bdate_range("2019-06-03", periods=640)
    fetches = []
    for k, symbol in enumerate(["AAA", "BBB", "CCC"]):
        own = sessions[40 * k:][rng.random(len(sessions) - 40 * k) < 0.9]
        fetches += [(symbol, d.date(), float(c), 1) for d, c in zip(own[:-15], rng.integers(10, 20, len(own)))]
        fetches += [(symbol, d.date(), float(c), 3) for d, c in zip(own[-20:], rng.integers(10, 20, 20))]
    fetches += [("AAA", sessions[300].date(), 99.0, 4), ("BBB", sessions[0].date(), 15.0, 5), ("BBB", sessions[500].date(), float("nan"), 5),
                ("AAA", sessions[300].date(), 1.0, 2), ("ZZZ9", sessions[3].date(), 1.0, 5)]
    at = pd.Timestamp("2022-01-01", tz="UTC")
    pdf = pd.DataFrame([(s, d, c, c, c, c, 1, at + pd.Timedelta(weeks=w)) for s, d, c, w in fetches], columns=[f.name for f in BARS])
    pdf = pd.concat([pdf[pdf["fetched_at"] != at + pd.Timedelta(weeks=2)].sort_values("fetched_at", kind="stable"),
                     pdf[pdf["fetched_at"] == at + pd.Timedelta(weeks=2)]])
    universe = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    got = replay(spark, pdf, scratch, BARS, lambda s, f: SB.breadth_stream(s, universe, f), parts=7)
    whole = spark.createDataFrame(pdf, BARS).withColumn("close", F.nanvl("close", F.lit(None)))
    batch = B.market_breadth(B.in_universe(merged_bars(whole), universe))
    assert_same_rows(got.select(*batch.columns).toPandas(), batch.toPandas())
    read = SB.first_year(spark.read.parquet(f"{scratch}/run/counts"), spark.createDataFrame([("CCC", sessions[-1].date())], "symbol string, time date"))
    assert read == 2020
