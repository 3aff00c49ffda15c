"""Matched trades (ticks): session statistics, rolling stats, volume by price, bars.

Ticks are the largest table and one symbol may hold a large share of them, so
nothing here partitions by symbol alone: aggregates group by (symbol,
session) or finer and rely on map-side partial aggregation, and the per-trade
rolling window runs on incremental frames inside (symbol, time bucket) groups.
Redelivered trades (same id) are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W

C = F.col
MICROS = 1_000_000
MARKET_OFFSET_HOURS = 7


def session_date(ts: str = "time", offset_hours: int = MARKET_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in the market's fixed UTC offset (independent of the session zone)."""
    micros = F.unix_micros(C(ts)) + F.lit(offset_hours * 3600 * MICROS)
    return F.date_from_unix_date(F.floor(micros / F.lit(86400 * MICROS)).cast("int"))


def unique_trades(ticks: DataFrame) -> DataFrame:
    """One row per trade id: its earliest-received delivery (deterministic even when deliveries differ)."""
    return first_arrivals(ticks)


def first_arrivals(ticks: DataFrame) -> DataFrame:
    """One row per trade id: the columns of its earliest-received copy.

    Rows equal in (id, received_at) are copies, so the arrival time alone orders
    them, for each column alike.  Few ids repeat, so trades are dealt out by id
    first: aggregating before that would sort whole input splits and save nothing.
    """
    cols = [c for c in ticks.columns if c != "id"]
    return ticks.repartition("id").groupBy("id").agg(*(F.min_by(c, "received_at").alias(c) for c in cols))


def _order_key() -> Column:
    return F.struct(C("time"), C("id"))


def session_stats(trades: DataFrame) -> DataFrame:
    df = trades.withColumn("session_date", session_date())
    g = df.groupBy("symbol", "session_date").agg(
        F.min_by("price", _order_key()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", _order_key()).alias("last"), F.sum("volume").alias("volume"),
        F.sum(C("price") * C("volume")).alias("_pv"), F.count("*").alias("trades"))
    g = g.withColumn("change", C("last") - F.lag("last").over(W.ordered("symbol", "session_date")))
    return g.select("symbol", "session_date", "open", "high", "low", "last", "change",
                    F.try_divide(C("_pv"), C("volume").cast("double")).alias("vwap"), "volume",
                    (C("_pv") * 1000.0).alias("value"), "trades")


def rolling_trade_stats(trades: DataFrame, span_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Per trade, statistics of the same symbol's trades with time in (time - span, time].

    A sliding frame is re-aggregated over all of its rows for every trade, so a
    busy symbol would cost trades x trades-per-span.  Here time is cut into
    cells one span long: a trade's window is a prefix of its own cell plus a
    suffix of the previous cell.  The prefix comes from an ascending running
    frame; the suffix from a descending running frame read at a probe row
    placed at ``time - span`` in the previous cell.  Running frames grow
    incrementally, the two parts only add (sums, counts) or compare (high,
    low), and a window over (trade id, time) puts them back together.

    All frames run inside (symbol, bucket) groups of ``bucket_seconds``
    (rounded to whole cells); each bucket also receives a copy of the previous
    bucket's last cell, so a busy symbol is spread over many tasks and the rows
    are hash-partitioned once.
    """
    span = span_seconds * MICROS
    per_bucket = max(1, bucket_seconds // span_seconds)
    base = trades.select("id", "symbol", "time", "price", "volume", F.unix_micros("time").alias("_us"))
    base = base.withColumn("_c", F.floor(C("_us") / F.lit(span)))
    base = base.withColumn("_b", F.floor(C("_c") / F.lit(per_bucket)))
    # _k: 0 = the trade itself, 1 = copy of a bucket's last cell into the next bucket, 2 = probe of a window's start.
    # One pass over the trades emits all three, so the trade table is scanned and de-duplicated once.
    def row(b, c, us, p, v, k):
        return F.struct(b.alias("_b"), c.alias("_c"), us.alias("_us"), p.alias("_p"), v.alias("_v"), F.lit(k).alias("_k"))

    last_cell = C("_c") % F.lit(per_bucket) == F.lit(per_bucket - 1)
    variants = F.array(
        row(C("_b"), C("_c"), C("_us"), C("price"), C("volume"), 0),
        F.when(last_cell, row(C("_b") + 1, C("_c"), C("_us"), C("price"), C("volume"), 1)),
        row(C("_b"), C("_c") - 1, C("_us") - F.lit(span - 1), F.lit(None).cast("double"), F.lit(None).cast("long"), 2))
    rows = (base.select("symbol", "id", "time", C("_us").alias("_t"),
                        F.inline(F.filter(variants, lambda x: x.isNotNull())))
            .repartition("symbol", "_b"))
    cell = W.Window.partitionBy("symbol", "_b", "_c")
    upto = cell.orderBy("_us").rangeBetween(W.Window.unboundedPreceding, 0)
    from_ = cell.orderBy(C("_us").desc()).rangeBetween(W.Window.unboundedPreceding, 0)
    pv = C("_p") * C("_v")

    def part(f, x):
        return F.when(C("_k") == 0, f(x).over(upto)).when(C("_k") == 2, f(x).over(from_))

    rows = rows.withColumns({"_sv": part(F.sum, C("_v")), "_spv": part(F.sum, pv), "_sn": part(F.count, C("_p")),
                             "_hi": part(F.max, C("_p")), "_lo": part(F.min, C("_p"))}).filter(C("_k") != 1)
    pair = W.Window.partitionBy("symbol", "_b", "id", "_t")
    out = rows.withColumns({"_v": F.sum("_sv").over(pair), "_pv": F.sum("_spv").over(pair),
                            "trades": F.sum("_sn").over(pair), "high": F.max("_hi").over(pair),
                            "low": F.min("_lo").over(pair)}).filter(C("_k") == 0)
    return out.select("id", "symbol", "time", F.try_divide(C("_pv"), C("_v").cast("double")).alias("vwap"),
                      C("_v").alias("volume"), "trades", "high", "low")


def volume_by_price(trades: DataFrame) -> DataFrame:
    df = trades.withColumn("session_date", session_date())
    side = C("side")
    g = df.groupBy("symbol", "session_date", "price").agg(
        F.sum(F.when(side == "B", C("volume")).otherwise(0)).alias("buy_volume"),
        F.sum(F.when(side == "S", C("volume")).otherwise(0)).alias("sell_volume"),
        F.sum(F.when(side.isNull() | ~side.isin("B", "S"), C("volume")).otherwise(0)).alias("unknown_volume"),
        F.sum("volume").alias("total_volume"))
    tot = F.sum("total_volume").over(W.whole(["symbol", "session_date"]))
    return g.withColumn("share", F.try_divide(100.0 * C("total_volume"), tot.cast("double")))


def aggregate_trades(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol", "time", "price", "side").agg(
        F.sum("volume").alias("volume"), F.count("*").alias("fills"), F.min("id").alias("first_id"))


def trading_summary(trades: DataFrame) -> DataFrame:
    """Per symbol over all sessions: matched and block (PT) volumes, counts and means.

    A first aggregate per (symbol, session) keeps a busy symbol's work spread
    over its sessions; the per-symbol totals then combine at most one row per session.
    """
    pt = C("match_type") == "PT"
    daily = trades.withColumn("session_date", session_date()).groupBy("symbol", "session_date").agg(
        F.sum(F.when(~pt, C("volume")).otherwise(0)).alias("mv"), F.sum(F.when(pt, C("volume")).otherwise(0)).alias("bv"),
        F.count_if(~pt).alias("mt"), F.count_if(pt).alias("bt"))
    g = daily.groupBy("symbol").agg(F.count("*").alias("sessions"), F.sum("mv").alias("matched_volume"),
                                    F.sum("bv").alias("block_volume"), F.sum("mt").alias("matched_trades"),
                                    F.sum("bt").alias("block_trades"))
    return g.select("symbol", "sessions", "matched_volume", "block_volume",
                    (C("matched_volume") / C("sessions")).alias("avg_matched_volume"), "matched_trades", "block_trades",
                    F.try_divide(C("matched_volume").cast("double"), C("matched_trades").cast("double")).alias("avg_trade_size"))


def execution_slippage(trades: DataFrame) -> DataFrame:
    """Signed gap between each block (PT) trade and its symbol's session VWAP of other trades."""
    df = trades.withColumn("session_date", session_date())
    vwap = df.filter(C("match_type") != "PT").groupBy("symbol", "session_date").agg(
        F.try_divide(F.sum(C("price") * C("volume")), F.sum("volume").cast("double")).alias("vwap"))
    blocks = df.filter(C("match_type") == "PT").join(vwap, ["symbol", "session_date"]).filter(C("vwap").isNotNull())
    return blocks.select("id", "symbol", "session_date", "price", "vwap", (C("price") - C("vwap")).alias("slippage"),
                         (10000.0 * (C("price") / C("vwap") - 1.0)).alias("slippage_bps"))


TICK_INTERVALS = {"1m": "1 minute", "5m": "5 minutes", "15m": "15 minutes", "30m": "30 minutes", "1H": "1 hour"}


def tick_bars(trades: DataFrame, interval: str = "1m") -> DataFrame:
    """OHLCV bars from trades over tumbling windows aligned to the hour (UTC and UTC+7 agree)."""
    g = trades.groupBy("symbol", F.window("time", TICK_INTERVALS[interval]).alias("_w")).agg(
        F.min_by("price", _order_key()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", _order_key()).alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("trades"))
    return g.select("symbol", C("_w.start").alias("period_start"), "open", "high", "low", "close", "volume", "trades")


def _midnight_utc(d: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def daily_bars_resampled(bars: DataFrame, interval: str = "1W") -> DataFrame:
    """Coarser bars from merged daily bars: 1D, 1W (Monday weeks) or 1M; null closes ignored for prices."""
    if interval == "1D":
        start = C("time")
    elif interval == "1W":
        start = F.date_sub(C("time"), (F.dayofweek("time") + 5) % 7)
    elif interval == "1M":
        start = F.trunc("time", "month")
    else:
        raise ValueError(f"unknown interval {interval!r}")
    df = bars.withColumn("_p", start)
    ok = C("close").isNotNull()
    t = F.when(ok, C("time"))
    g = df.groupBy("symbol", "_p").agg(
        F.min_by(F.when(ok, C("open")), t).alias("open"), F.max(F.when(ok, C("high"))).alias("high"),
        F.min(F.when(ok, C("low"))).alias("low"), F.max_by(F.when(ok, C("close")), t).alias("close"),
        F.sum("volume").alias("volume"))
    return g.select("symbol", _midnight_utc(C("_p")).alias("period_start"), "open", "high", "low", "close", "volume")


def approx_trade_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based quantiles (rank error about 1/accuracy) of trade size and price per symbol and session."""
    df = trades.withColumn("session_date", session_date())
    g = df.groupBy("symbol", "session_date").agg(
        F.count("*").alias("n"),
        F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy).alias("_vq"),
        F.percentile_approx("price", 0.5, accuracy).alias("price_median"))
    return g.select("symbol", "session_date", "n", C("_vq")[0].alias("vol_q50"), C("_vq")[1].alias("vol_q90"),
                    C("_vq")[2].alias("vol_q99"), "price_median")
