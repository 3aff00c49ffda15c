"""Per-symbol summary cards and user functions over each symbol's series."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import windows as W
from tickerlake.functions.scan import emit

C = F.col


def stock_summary(merged: DataFrame, index: DataFrame, recent_n: int = 5) -> DataFrame:
    """Per symbol at its last bar: last close and change, 52-week range, 1-month / 1-year change, beta, recent closes.

    ``index`` is one row per session (time, index_close).  All per-symbol
    figures come from one window pass (previous close, last time) and one
    grouped aggregate with conditional inputs; only the last ``recent_n``
    closes of a symbol are ever collected.
    """
    w = W.ordered()
    df = merged.select("symbol", "time", "high", "low", "close").withColumns({
        "_prev": F.lag("close").over(w),
        "_t": F.max("time").over(W.whole()),
        "_rn": F.row_number().over(Window.partitionBy("symbol").orderBy(C("time").desc())),
    })
    df = df.withColumn("_r", F.try_divide(C("close"), C("_prev")) - 1.0)
    ir = index.withColumn("_ir", F.try_divide(C("index_close"), F.lag("index_close").over(Window.orderBy("time"))) - 1.0)
    df = df.join(ir.select("time", "_ir"), "time", "left")
    year = C("time") > F.date_sub(C("_t"), 365)

    def close_on_or_before(days: int):
        return F.max_by(C("close"), F.when(C("time") <= F.date_sub(C("_t"), days), C("time")))

    in_beta = year & C("_r").isNotNull() & C("_ir").isNotNull()
    agg = df.groupBy("symbol").agg(
        F.max("time").alias("time"),
        F.max_by("close", "time").alias("last"),
        F.max_by(C("close") - C("_prev"), C("time")).alias("change"),
        F.max(F.when(year, C("high"))).alias("high_52w"),
        F.min(F.when(year, C("low"))).alias("low_52w"),
        close_on_or_before(30).alias("_c1m"),
        close_on_or_before(365).alias("_c1y"),
        F.regr_slope(F.when(in_beta, C("_r")), F.when(in_beta, C("_ir"))).alias("beta"),
        F.count(F.when(in_beta, 1)).alias("_pairs"),
        F.array_sort(F.collect_list(F.when(C("_rn") <= recent_n, F.struct("time", "close")))).alias("_recent"),
    )
    return agg.select(
        "symbol", "time", "last", "change", "high_52w", "low_52w",
        (100.0 * (F.try_divide(C("last"), C("_c1m")) - 1.0)).alias("chg_1m"),
        (100.0 * (F.try_divide(C("last"), C("_c1y")) - 1.0)).alias("chg_1y"),
        F.when(C("_pairs") >= 2, C("beta")).alias("beta"),
        F.transform("_recent", lambda s: s["close"]).alias("recent"))


def apply_per_symbol(bars: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Run ``fn`` on each symbol's bars in time order; it may return any number of rows.

    Spark hash-partitions the bars on the symbol and hands each task whole
    symbols as pandas frames (a daily series is bounded by the calendar).
    """
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return emit(bars, fn, st)


NEW_HIGH_SCHEMA = "symbol string, time date, close double, prior_high double"


def new_closing_highs(pdf: pd.DataFrame, lookback: int = 252) -> pd.DataFrame:
    """Example user function: bars whose close tops the highest close of the previous ``lookback`` bars."""
    closes = pdf["close"].astype("float64")
    prior = closes.shift(1).rolling(lookback, min_periods=lookback).max()
    hit = closes > prior
    out = pdf.loc[hit, ["symbol", "time", "close"]].copy()
    out["prior_high"] = prior[hit]
    return out

