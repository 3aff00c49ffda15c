"""Futures and covered warrants: continuous front-month series, and prices beside the underlying."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import windows as W
from tickerlake.operators.portfolio import priced
from tickerlake.operators.risk import rolling_volatility

C = F.col


def front_contracts(derivatives: DataFrame) -> DataFrame:
    """(underlying_symbol, time, symbol): the future that expires first among those trading on each day.

    Every contract is spread over the days of its life, so the choice is a group
    by day and needs no comparison of contracts with dates.
    """
    life = derivatives.filter("kind = 'future' and first_trading_date <= last_trading_date")
    days = life.select("underlying_symbol", F.explode(F.sequence("first_trading_date", "last_trading_date")).alias("time"),
                       F.struct("last_trading_date", "symbol").alias("expiry"))
    return days.groupBy("underlying_symbol", "time").agg(F.min("expiry").alias("expiry")).select(
        "underlying_symbol", "time", C("expiry.symbol").alias("symbol"))


def futures_front_month(derivatives: DataFrame, bars: DataFrame) -> DataFrame:
    """Per underlying and session, the front contract's bar, and its close shifted by the gaps of all later rolls.

    A roll's gap is the difference between the two contracts' closes on the last
    session before it on which both traded, or 0 without one.  ``bars`` hold one
    row per contract and session; those without a close are left out, and no other
    contract fills in for a front contract without a bar.
    """
    traded = bars.filter(C("close").isNotNull())
    front = traded.join(front_contracts(derivatives), ["symbol", "time"]).select(
        "underlying_symbol", "time", C("symbol").alias("contract"), "close", "volume", "open_interest")
    series = W.ordered("underlying_symbol")
    rows = front.withColumns({"_old": F.lag("contract").over(series), "_until": F.lag("time").over(series)})
    rolls = rows.filter("contract <> _old").select("underlying_symbol", C("time").alias("_roll"), "contract", "_old", "_until")

    def closes(role: str, close: str) -> DataFrame:
        return traded.select(C("symbol").alias(role), C("time").alias("_shared"), C("close").alias(close))

    gaps = rolls.join(closes("_old", "_old_close"), "_old").filter("_shared <= _until").join(
        closes("contract", "_new_close"), ["contract", "_shared"]).groupBy("underlying_symbol", C("_roll").alias("time")).agg(
        F.max_by(C("_new_close") - C("_old_close"), "_shared").alias("_gap"))
    later = Window.partitionBy("underlying_symbol").orderBy(C("time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = front.join(gaps, ["underlying_symbol", "time"], "left")
    shift = F.coalesce(F.sum("_gap").over(later), F.lit(0.0))
    return out.select("underlying_symbol", "time", "contract", "close", (C("close") + shift).alias("adj_close"), "volume", "open_interest")


def derivative_metrics(derivatives: DataFrame, bars: DataFrame, stock_bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Every contract at its last close beside its underlying's close of that time.

    For a future: the basis (future minus index), in points and as a yearly rate
    over the days left.  For a call warrant: the break-even price of the share,
    the warrant's intrinsic and time value, the premium (how far the share must
    rise to break even, in percent), and the effective gearing of shares per
    money paid.  ``spot`` is the underlying's last close up to the contract's last
    session, and ``spot_time`` its date.  What lacks a part is null.
    """
    last = bars.filter(C("close").isNotNull()).groupBy("symbol").agg(F.max_by(F.struct("time", "close"), "time").alias("b"))
    priced = derivatives.join(last, "symbol").select(
        "symbol", "kind", "underlying_symbol", "exercise_price", "exercise_ratio", "maturity_date", "last_trading_date",
        C("b.time").alias("time"), C("b.close").alias("price"))
    spots = stock_bars.select("symbol", "time", "close").unionByName(
        index_bars.select(C("index_code").alias("symbol"), "time", "close")).filter(C("close").isNotNull())
    # One stream per underlying: its closes, and the days on which some contract last traded.
    asked = priced.select(C("underlying_symbol").alias("symbol"), "time").distinct()
    stream = spots.select("symbol", "time", F.struct("time", "close").alias("spot")).unionByName(
        asked.select("symbol", "time", F.lit(None).cast("struct<time:date,close:double>").alias("spot")))
    carried = F.last("spot", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("time", C("spot").isNull()).rowsBetween(Window.unboundedPreceding, 0))
    found = stream.withColumn("found", carried).filter(C("spot").isNull()).select(C("symbol").alias("underlying_symbol"), "time", "found")
    df = priced.join(found, ["underlying_symbol", "time"]).withColumns({"spot": C("found.close"), "spot_time": C("found.time")})
    future, warrant = C("kind") == "future", C("kind") == "warrant"
    days = F.date_diff(F.coalesce("maturity_date", "last_trading_date"), "time")
    basis, ratio = C("price") - C("spot"), F.when(C("exercise_ratio") > 0, C("exercise_ratio"))
    break_even = C("exercise_price") + C("price") * ratio
    intrinsic = F.greatest(C("spot") - C("exercise_price"), F.lit(0.0)) / ratio
    intrinsic = F.when(C("spot").isNotNull() & C("exercise_price").isNotNull(), intrinsic)
    return df.select(
        "symbol", "kind", "underlying_symbol", "time", "price", "spot_time", "spot", days.alias("days_left"),
        F.when(future, basis).alias("basis"),
        F.when(future & (days > 0), 100.0 * F.try_divide(basis, C("spot")) * 365 / days).alias("basis_yearly_pct"),
        F.when(warrant, break_even).alias("break_even"), F.when(warrant, intrinsic).alias("intrinsic"),
        F.when(warrant, C("price") - intrinsic).alias("time_value"),
        F.when(warrant, 100.0 * (F.try_divide(break_even, C("spot")) - 1)).alias("premium_pct"),
        F.when(warrant, F.try_divide(C("spot"), C("price") * ratio)).alias("gearing"))


GREATEST_VOLATILITY = 5.0
_erfc = np.frompyfunc(math.erfc, 1, 1)


def call_value(spot: np.ndarray, strike: np.ndarray, years: np.ndarray, volatility: np.ndarray) -> np.ndarray:
    """What a call is worth without interest or dividends."""
    spread = volatility * np.sqrt(years)
    d = np.log(spot / strike) / spread + spread / 2
    below = [np.asarray(_erfc(-x / math.sqrt(2)), float) / 2 for x in (d, d - spread)]
    return spot * below[0] - strike * below[1]


@F.pandas_udf(T.DoubleType())
def implied_volatility(price: pd.Series, spot: pd.Series, strike: pd.Series, years: pd.Series) -> pd.Series:
    """The volatility at which a call has this price, found by halving; null if there is none up to ``GREATEST_VOLATILITY``."""
    parts = pd.DataFrame({"price": price, "spot": spot, "strike": strike, "years": years}).astype(float)
    fits = (parts > 0).all(axis=1) & np.isfinite(parts).all(axis=1)
    fits &= parts["price"] - np.maximum(parts["spot"] - parts["strike"], 0) >= 1e-6
    price, *terms = (parts.loc[fits, name].to_numpy() for name in parts)
    low, high = np.zeros(len(price)), np.full(len(price), GREATEST_VOLATILITY)
    reached = call_value(*terms, high) >= price
    for _ in range(30):
        middle = (low + high) / 2
        dear = call_value(*terms, middle) >= price
        low, high = np.where(dear, low, middle), np.where(dear, middle, high)
    out = pd.Series(np.nan, parts.index)
    out[fits] = np.where(reached, high, np.nan)
    return out.astype("Float64").mask(out.isna())


def warrant_volatility(derivatives: DataFrame, bars: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Per warrant and session, the volatility its price implies beside what its underlying share showed over the last 30 bars.

    Both bar tables hold one row per symbol and time.  What lacks a part is null.
    """
    warrants = derivatives.filter("kind = 'warrant'").select("symbol", "underlying_symbol", "exercise_price", "exercise_ratio", "maturity_date")
    shares = stock_bars.filter(C("close").isNotNull()).join(warrants.select(C("underlying_symbol").alias("symbol")).distinct(), "symbol", "left_semi")
    shown = rolling_volatility(shares).select("symbol", "time", C("vol").alias("realised_vol")).join(
        shares.select("symbol", "time", C("close").alias("underlying_close")), ["symbol", "time"]).withColumnRenamed("symbol", "underlying_symbol")
    df = priced(bars).select("symbol", "time", "close").join(warrants, "symbol").join(shown, ["underlying_symbol", "time"], "left")
    implied = implied_volatility(C("close") * C("exercise_ratio"), "underlying_close", "exercise_price", F.date_diff("maturity_date", "time") / 365)
    return df.withColumn("implied_vol", implied).select(
        "symbol", "time", "underlying_symbol", "close", "underlying_close", "implied_vol", "realised_vol",
        F.try_divide("implied_vol", "realised_vol").alias("vol_ratio"))
