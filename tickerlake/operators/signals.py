"""Trading signals and strategy evaluation over the whole bar panel.

Signals are boolean columns (a comparison with a missing value is false).
Back-tests are derived as tables: crossover trades are paired with window
functions; the bracket strategy, whose exits depend on the open position, is a
per-symbol scan.  Grid search evaluates every moving-average pair as columns
of one aggregate per symbol, so the bar table is never multiplied by the
number of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import recurrences as R
from tickerlake.functions import windows as W
from tickerlake.functions.scan import arr, emit, scan
from tickerlake.operators import indicators as I

C = F.col
SHORTS = (5, 10, 15, 20, 25)
LONGS = (50, 100, 150, 200)


def _flag(cond):
    return F.coalesce(cond, F.lit(False))


def trend_signals(bars: DataFrame, fast: int = 20, slow: int = 50, adx_min: float = 25.0) -> DataFrame:
    def k(p):
        h, lo, c = arr(p, "high"), arr(p, "low"), arr(p, "close")
        adx = R.directional(h, lo, c, 14)[4]
        _, d = R.supertrend(h, lo, c, 10, 3.0)
        return {"_adx": adx, "_dir": d}
    df = scan(bars.select("symbol", "time", "high", "low", "close"), k, {"_adx": "double", "_dir": "double"})
    df = W.with_exact_windows(df, "close", sorted({fast, slow}), above=False, prefix="_sma")
    df = df.withColumns({"_f": C(f"_sma{fast}"), "_s": C(f"_sma{slow}")})
    return df.select("symbol", "time",
                     _flag((C("_f") > C("_s")) & (C("_adx") > adx_min) & (C("_dir") == 1)).alias("buy"),
                     _flag((C("_f") < C("_s")) | (C("_dir") == -1)).alias("sell"))


def mean_reversion_signals(bars: DataFrame, n: int = 20, k: float = 2.0, low_rsi: float = 30, high_rsi: float = 70) -> DataFrame:
    df = scan(bars.select("symbol", "time", "close"), lambda p: {"_rsi": R.rsi(arr(p, "close"), 14)}, {"_rsi": "double"})
    df = W.with_exact_windows(I.bbands_columns(df, n, k), "close", [n], above=False, prefix="_mean")
    return df.select("symbol", "time",
                     _flag((C("close") <= C("lower")) & (C("_rsi") < low_rsi)).alias("buy"),
                     _flag((C("close") >= C(f"_mean{n}")) | (C("_rsi") > high_rsi)).alias("sell"))


def momentum_signals(bars: DataFrame, roc_n: int = 9) -> DataFrame:
    def k(p):
        m, s, _ = R.macd(arr(p, "close"), 12, 26, 9)
        return {"_m": m, "_s": s}
    df = scan(bars.select("symbol", "time", "close", "volume"), k, {"_m": "double", "_s": "double"})
    chg = C("close") - W.prev("close")
    df = df.withColumns({
        "_above": _flag(C("_m") > C("_s")),
        "_roc": 100.0 * (F.try_divide(C("close"), W.prev("close", roc_n)) - 1.0),
        "_step": F.when(chg.isNull(), C("volume")).otherwise(F.signum(chg).cast("long") * C("volume")),
    })
    df = df.withColumn("_obv", F.sum("_step").over(W.cumulative()))
    pa = W.prev("_above")
    return df.select("symbol", "time",
                     _flag(C("_above") & (pa == F.lit(False)) & (C("_roc") > 0) & (C("_obv") > W.prev("_obv"))).alias("buy"),
                     _flag(~C("_above") & (pa == F.lit(True))).alias("sell"))


def volatility_regime(bars: DataFrame, n: int = 14) -> DataFrame:
    """ATR terciles of the whole series per symbol (a look-ahead statistic by design)."""
    def k(p):
        return {"atr": R.rma(R.true_range(arr(p, "high"), arr(p, "low"), arr(p, "close")), n)}
    df = scan(bars.select("symbol", "time", "high", "low", "close"), k, {"atr": "double"})
    q = F.percentile("atr", F.array(F.lit(0.33), F.lit(0.67))).over(W.whole())
    df = df.withColumn("_q", q)
    regime = (F.when(C("atr").isNull(), None).when(C("atr") <= C("_q")[0], "Low")
              .when(C("atr") <= C("_q")[1], "Medium").otherwise("High"))
    return df.select("symbol", "time", "atr", regime.alias("regime"), (C("close") - 2 * C("atr")).alias("stop"),
                     (C("close") + 3 * C("atr")).alias("target"))


def crossover_trades(bars: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Round trips of a moving-average crossover: buy on a direct -1 -> +1 state change, sell on +1 -> -1."""
    df = W.with_exact_windows(bars, "close", sorted({fast, slow}), above=False, prefix="_sma")
    df = df.withColumns({"_f": C(f"_sma{fast}"), "_s": C(f"_sma{slow}")})
    state = F.when(C("_f") > C("_s"), 1).when(C("_f") < C("_s"), -1).otherwise(0)
    df = df.withColumn("_st", state)
    df = df.withColumn("_d", C("_st") - W.prev("_st"))
    ev = df.filter(F.abs(C("_d")) == 2).select("symbol", "time", "close", "_d")
    w = W.ordered()
    ev = ev.withColumns({"_pd": F.lag("_d").over(w), "_pt": F.lag("time").over(w), "_pc": F.lag("close").over(w)})
    trades = ev.filter((C("_d") == -2) & (C("_pd") == 2))
    return trades.select("symbol", C("_pt").alias("entry_date"), C("_pc").alias("entry_price"),
                         C("time").alias("exit_date"), C("close").alias("exit_price"),
                         (100.0 * (C("close") / C("_pc") - 1.0)).alias("pnl_pct"))


TRADE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("entry_date", T.DateType()),
    T.StructField("entry_price", T.DoubleType()), T.StructField("exit_date", T.DateType()),
    T.StructField("exit_price", T.DoubleType()), T.StructField("pnl_pct", T.DoubleType()),
    T.StructField("exit_reason", T.StringType()),
])


def _bracket_kernel(p: pd.DataFrame) -> pd.DataFrame:
    h, lo, c = arr(p, "high"), arr(p, "low"), arr(p, "close")
    r = R.rsi(c, 14)
    atr = R.rma(R.true_range(h, lo, c), 14)
    rows = R.bracket_trades(p["time"].to_numpy(), h, lo, c, r, atr)
    out = pd.DataFrame(rows, columns=["entry_date", "entry_price", "exit_date", "exit_price", "exit_reason"])
    out["symbol"] = p["symbol"].iloc[0] if len(p) else None
    out["pnl_pct"] = 100.0 * (out["exit_price"] / out["entry_price"] - 1.0)
    return out


def bracket_trades(bars: DataFrame) -> DataFrame:
    """RSI < 30 entries with stop at close - 2 ATR and target at close + 3 ATR (stop checked first)."""
    return emit(bars.select("symbol", "time", "high", "low", "close"), _bracket_kernel, TRADE_SCHEMA)


def trade_stats(trades: DataFrame) -> DataFrame:
    pnl = C("pnl_pct")
    return trades.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        (100.0 * F.avg((pnl > 0).cast("double"))).alias("win_rate"),
        F.avg(pnl).alias("avg_pnl"), F.sum(pnl).alias("total_pnl"),
        F.avg(F.when(pnl > 0, pnl)).alias("avg_win"), F.avg(F.when(pnl <= 0, pnl)).alias("avg_loss"),
        F.avg(F.datediff("exit_date", "entry_date").cast("double")).alias("avg_hold_days"))


def _pair_columns(bars: DataFrame, shorts=SHORTS, longs=LONGS) -> tuple[DataFrame, list[tuple[int, int]]]:
    lengths = sorted(set(shorts) | set(longs))
    df = W.with_exact_windows(bars, "close", lengths, above=False, prefix="_sma")
    df = df.withColumn("_r", F.try_divide("close", W.prev("close")) - 1.0)
    pairs = [(s, lg) for s in shorts for lg in longs]
    df = df.withColumns({f"_sig{s}_{lg}": F.coalesce((C(f"_sma{s}") > C(f"_sma{lg}")).cast("int"), F.lit(0))
                         for s, lg in pairs})
    df = df.withColumns({f"_ps{s}_{lg}": W.prev(f"_sig{s}_{lg}") for s, lg in pairs})
    return df, pairs


def _pair_aggs(pairs, period=None):
    aggs = []
    for s, lg in pairs:
        term = 1.0 + C(f"_ps{s}_{lg}") * C("_r")
        chg = (C(f"_sig{s}_{lg}") != C(f"_ps{s}_{lg}"))
        if period is not None:
            term = F.when(period, term)
            chg = chg & period
        aggs.append((100.0 * (F.product(term) - 1.0)).alias(f"tr{s}_{lg}"))
        aggs.append(F.count_if(chg).alias(f"cx{s}_{lg}"))
    return aggs


def _stack_pairs(df: DataFrame, pairs, keys: list[str]) -> DataFrame:
    items = ", ".join(f"{s}, {lg}, `cx{s}_{lg}`, `tr{s}_{lg}`" for s, lg in pairs)
    return df.selectExpr(*keys, f"stack({len(pairs)}, {items}) as (short, long, crossovers, total_return)")


def sma_grid_search(bars: DataFrame, shorts=SHORTS, longs=LONGS) -> DataFrame:
    """Every short/long pair scored by crossovers and compounded long-or-flat return, ranked per symbol."""
    df, pairs = _pair_columns(bars, shorts, longs)
    agg = df.groupBy("symbol").agg(*_pair_aggs(pairs))
    out = _stack_pairs(agg, pairs, ["symbol"])
    rk = F.row_number().over(W.Window.partitionBy("symbol").orderBy(
        C("total_return").desc_nulls_last(), "short", "long"))
    return out.select("symbol", C("short").cast("int"), C("long").cast("int"), C("crossovers").cast("long"),
                      "total_return", F.try_divide(C("total_return"), C("crossovers")).alias("return_per_cross"),
                      rk.cast("int").alias("rank"))


def walk_forward(bars: DataFrame, first_year: int = 2019, last_year: int = 2024, shorts=SHORTS, longs=LONGS) -> DataFrame:
    """Best pair of each training year (by compounded return), scored on the following year."""
    df, pairs = _pair_columns(bars, shorts, longs)
    df = df.withColumn("_y", F.year("time"))
    per_year = _stack_pairs(df.groupBy("symbol", "_y").agg(*_pair_aggs(pairs)), pairs, ["symbol", "_y"])
    train = per_year.filter(C("_y").between(first_year, last_year))
    best = train.withColumn("_rk", F.row_number().over(W.Window.partitionBy("symbol", "_y").orderBy(
        C("total_return").desc_nulls_last(), "short", "long"))).filter("_rk = 1")
    test = per_year.select("symbol", (C("_y") - 1).alias("_y"), "short", "long", C("total_return").alias("test_return"))
    out = best.join(test, ["symbol", "_y", "short", "long"], "left")
    return out.select("symbol", C("_y").cast("int").alias("train_year"), C("short").cast("int").alias("best_short"),
                      C("long").cast("int").alias("best_long"), C("total_return").alias("train_return"), "test_return")


def daily_alerts(bars: DataFrame) -> DataFrame:
    """On each symbol's last bar: RSI oversold, MACD bullish cross, supertrend flip up."""
    def k(p):
        h, lo, c = arr(p, "high"), arr(p, "low"), arr(p, "close")
        m, s, _ = R.macd(c, 12, 26, 9)
        _, d = R.supertrend(h, lo, c, 10, 3.0)
        return {"_rsi": R.rsi(c, 14), "_m": m, "_s": s, "_d": d}
    df = scan(bars.select("symbol", "time", "high", "low", "close"), k, {x: "double" for x in ("_rsi", "_m", "_s", "_d")})
    df = df.withColumns({"_pm": W.prev("_m"), "_ps": W.prev("_s"), "_pd": W.prev("_d"),
                         "_last": F.row_number().over(W.Window.partitionBy("symbol").orderBy(C("time").desc()))})
    last = df.filter("_last = 1")
    alerts = F.array(
        F.when(C("_rsi") < 30, F.lit("rsi_oversold")),
        F.when((C("_pm") < C("_ps")) & (C("_m") > C("_s")), F.lit("macd_bullish")),
        F.when((C("_pd") == -1) & (C("_d") == 1), F.lit("supertrend_up")))
    return (last.select("symbol", "time", "close", F.explode(alerts).alias("alert"))
            .filter(C("alert").isNotNull()).select("symbol", "time", "alert", "close"))
