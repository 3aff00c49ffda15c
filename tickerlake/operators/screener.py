"""Per-symbol features for stock screens: liquidity, momentum, trend and strength against an index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import recurrences as R
from tickerlake.functions.scan import arr, emit

FEATURES = ("close", "mean_value", "mean_volume", "volume_surprise", "period_return", "excess_return", "price_range",
            "close_to_ema20", "ema20_to_ema50", "ema50_to_ema200", "rsi", "macd", "macd_histogram", "adx", "ao_sign")


def _percent(a: float, b: float) -> float:
    return 100.0 * (a / b - 1.0) if b else np.nan


def screener_features(merged: DataFrame, index: DataFrame, span: int = 30, period: int = 63) -> DataFrame:
    """One row per symbol with its screening features as of its last bar with a close.

    ``index`` holds an index's daily ``index_close``.  Over the last ``span``
    bars: mean traded value (closes are in thousands) and volume, how far the
    last volume exceeds its mean, and the range of prices above their low.
    Over ``period`` bars: the return, its excess over the index between the
    same two sessions, and ``rs_rank``, the symbol's percentile by that return.
    Gaps, returns and ranges are in percent; ``ao_sign`` is -1, 0 or 1.  A
    feature whose bars are too few or incomplete is null.
    """
    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("time", T.DateType()),
                           *(T.StructField(name, T.DoubleType()) for name in FEATURES)])

    def last(bars: pd.DataFrame) -> pd.DataFrame:
        high, low, close, volume, level = (arr(bars, c) for c in ("high", "low", "close", "volume", "index_close"))
        middle, full, old = (high + low) / 2, len(bars) >= span, len(bars) > period
        mean_volume = volume[-span:].mean() if full else np.nan
        period_return = _percent(close[-1], close[-1 - period]) if old else np.nan
        averages = [R.ema(close, n)[-1] for n in (20, 50, 200)]
        macd, signal, _ = R.macd(close)
        values = (
            close[-1], (close * volume)[-span:].mean() * 1000.0 if full else np.nan, mean_volume, _percent(volume[-1], mean_volume),
            period_return, period_return - _percent(level[-1], level[-1 - period]) if old else np.nan,
            _percent(high[-span:].max(), low[-span:].min()) if full else np.nan,
            _percent(close[-1], averages[0]), _percent(averages[0], averages[1]), _percent(averages[1], averages[2]),
            R.rsi(close)[-1], macd[-1], macd[-1] - signal[-1], R.directional(high, low, close)[4][-1],
            np.sign(middle[-5:].mean() - middle[-34:].mean()) if len(bars) >= 34 else np.nan)
        return pd.DataFrame([(bars["symbol"].iloc[0], bars["time"].iloc[-1], *values)], columns=schema.names)

    bars = merged.filter("close is not null").join(index, "time", "left").select(
        "symbol", "time", "high", "low", "close", "volume", "index_close")
    features = emit(bars, last, schema)
    ranked = Window.partitionBy(F.col("period_return").isNull()).orderBy("period_return")
    return features.withColumn("rs_rank", F.when(F.col("period_return").isNotNull(), 100.0 * F.percent_rank().over(ranked)))
