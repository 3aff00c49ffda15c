"""Returns, risk and distribution statistics over daily bars.

Per-symbol statistics are windows over the symbol-ordered frame; market-wide
distributions (histogram, quantiles) are global aggregates computed in
parallel and never gather the return table in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W
from tickerlake.functions.quantiles import exact_quantiles
from tickerlake.functions.scan import scan

C = F.col
SQRT252 = math.sqrt(252.0)


def returns(merged: DataFrame) -> DataFrame:
    pc = W.prev("close")
    return merged.select("symbol", "time", "close", (C("close") - pc).alias("diff"),
                         (F.try_divide(C("close"), pc) - 1.0).alias("pct"))


def with_return(df: DataFrame, key: str = "symbol") -> DataFrame:
    return df.withColumn("r", F.try_divide(C("close"), W.prev("close", key=key)) - 1.0)


def equity_curve(closes: DataFrame) -> DataFrame:
    """``closes``: key, time, close.  Compounded and additive growth from daily returns (0 on the first row)."""
    df = closes.withColumn("r", F.coalesce(F.try_divide(C("close"), W.prev("close", key="key")) - 1.0, F.lit(0.0)))
    cum = W.cumulative("key")
    return df.select("key", "time", "r", F.product(1.0 + C("r")).over(cum).alias("equity"),
                     (1.0 + F.sum("r").over(cum)).alias("additive"))


def drawdown(bars: DataFrame) -> DataFrame:
    """The fall from the highest close so far, 0 at the peak itself even if that is 0, and the deepest fall so far."""
    peak = F.max("close").over(W.cumulative())
    df = bars.withColumn("drawdown", F.when(C("close") == peak, 0.0).otherwise(F.try_divide(C("close") - peak, peak)))
    return df.select("symbol", "time", "drawdown", F.min("drawdown").over(W.cumulative()).alias("max_drawdown"))


def period_returns(bars: DataFrame) -> DataFrame:
    df = with_return(bars).filter(C("r").isNotNull()).withColumns({"year": F.year("time"), "month": F.month("time")})
    monthly = df.groupBy("symbol", "year", "month").agg((F.product(1.0 + C("r")) - 1.0).alias("ret"))
    yearly = df.groupBy("symbol", "year").agg((F.product(1.0 + C("r")) - 1.0).alias("ret")).withColumn("month", F.lit(0))
    return monthly.unionByName(yearly).select("symbol", C("year").cast("int"), C("month").cast("int"), "ret")


def rolling_volatility(bars: DataFrame, n: int = 30) -> DataFrame:
    df = with_return(bars)
    sd = W.rolling_std("r", n)
    return df.select("symbol", "time", (sd * SQRT252).alias("vol"), (sd * 100.0).alias("vol_pct"))


def _rolling_sharpe(pdf, n: int, rf: float) -> dict:
    r = pdf["r"].astype("float64").rolling(n, min_periods=n)
    m, sd = r.mean(), r.std(ddof=1)
    return {"sharpe": ((m - rf / 252.0) / sd * SQRT252).where(sd > 0).to_numpy()}


def rolling_sharpe(bars: DataFrame, n: int = 252, rf: float = 0.0) -> DataFrame:
    """Annualised Sharpe ratio of daily returns over the last ``n`` bars; null until ``n`` returns exist or when flat.

    A 252-row SQL frame would re-aggregate its whole frame for every bar; the
    per-symbol scan keeps running moments instead (pandas rolling, O(rows)).
    """
    df = with_return(bars).select("symbol", "time", "r")
    return scan(df, lambda p: _rolling_sharpe(p, n, rf), {"sharpe": "double"}).select("symbol", "time", "sharpe")


def _rolling_fit(pdf, n: int) -> dict:
    """Least-squares slope and intercept of ``r`` on ``ir`` over the last ``n`` pairs and over all pairs."""
    y, x = pdf["r"].astype("float64"), pdf["ir"].astype("float64")
    roll_x, roll_y = x.rolling(n, min_periods=n), y.rolling(n, min_periods=n)
    var = roll_x.var(ddof=0)
    slope = (x.rolling(n, min_periods=n).cov(y, ddof=0) / var).where(var > 0)
    var_all = x.var(ddof=0)
    slope_all = x.cov(y, ddof=0) / var_all if var_all > 0 else float("nan")
    return {"beta_252": slope.to_numpy(), "alpha_252": (roll_y.mean() - slope * roll_x.mean()).to_numpy(),
            "beta_all": np.full(len(pdf), slope_all),
            "alpha_all": np.full(len(pdf), y.mean() - slope_all * x.mean())}


def beta_alpha(bars: DataFrame, index: DataFrame, n: int = 252) -> DataFrame:
    """Least-squares slope and intercept of symbol returns on index returns, rolling and overall.

    ``index`` is one row per session (time, index_close); the join on time is
    planned by the optimizer (a broadcast of the calendar-sized side when
    small).  The fits run in one sorted pass per symbol (pandas rolling
    moments, O(rows)); a sliding SQL frame of 252 rows would re-aggregate the
    whole frame for every row.
    """
    ir = index.withColumn("ir", F.try_divide(C("index_close"), F.lag("index_close").over(
        W.Window.orderBy("time"))) - 1.0).select("time", "ir")
    pairs = (with_return(bars).join(ir, "time").filter(C("r").isNotNull() & C("ir").isNotNull())
             .select("symbol", "time", "r", "ir"))
    cols = {c: "double" for c in ("beta_252", "alpha_252", "beta_all", "alpha_all")}
    return scan(pairs, lambda p: _rolling_fit(p, n), cols).select("symbol", "time", *cols)


CORR_SCHEMA = "symbol_a string, symbol_b string, n bigint, corr double"


def _block_corr(pdf: pd.DataFrame, block: int) -> pd.DataFrame:
    """Pairwise-complete Pearson correlation for the pairs of one block pair (p <= q)."""
    p, q = int(pdf["_p"].iloc[0]), int(pdf["_q"].iloc[0])
    wide = pdf.pivot(index="time", columns="_i", values="r")
    present = wide.notna().to_numpy(dtype="int64")
    counts = present.T @ present
    corr = wide.corr(method="pearson", min_periods=2).to_numpy()
    cols = wide.columns.to_numpy()
    names = pdf.drop_duplicates("_i").set_index("_i")["symbol"].reindex(cols).to_numpy()
    a, b = np.meshgrid(np.arange(len(cols)), np.arange(len(cols)), indexing="ij")
    keep = (cols[a] // block == p) & (cols[b] // block == q) & (counts >= 2) & ((p < q) | (cols[a] < cols[b]))
    a, b = a[keep], b[keep]
    return pd.DataFrame({"symbol_a": names[a], "symbol_b": names[b], "n": counts[a, b].astype("int64"),
                         "corr": corr[a, b].astype("float64")})


def correlation_matrix(bars: DataFrame, symbols: DataFrame | list[str], block: int = 128) -> DataFrame:
    """Pearson correlation of daily returns for every pair of a symbol set, over the sessions both have a return.

    ``symbols`` is a list or a one-column DataFrame.  The set is numbered in
    symbol order and cut into blocks of ``block`` symbols; every return row is
    copied to each block pair that involves its block, and one pandas task per
    block pair computes the pairwise-complete correlations (pandas ``corr``).
    A task therefore holds at most sessions x 2 * ``block`` returns, whatever
    the size of the set, and the rows are never expanded into pairs.
    Pairs with fewer than two shared sessions are left out; a constant series
    has a null correlation.
    """
    spark = bars.sparkSession
    if isinstance(symbols, list):
        symbols = spark.createDataFrame([(s_,) for s_ in sorted(set(symbols))], "symbol string")
    ids = symbols.select("symbol").distinct()
    # The chosen set is a dimension (an index group, a watch list): one ordered pass numbers it.
    ids = ids.select("symbol", (F.row_number().over(W.Window.orderBy("symbol")) - 1).alias("_i"),
                     F.count("*").over(W.Window.partitionBy()).alias("_k"))
    rets = (with_return(bars.join(ids.select("symbol"), "symbol", "left_semi")).filter(C("r").isNotNull())
            .join(ids, "symbol"))
    blk = F.floor(C("_i") / F.lit(block))
    blocks = F.floor((C("_k") - 1) / F.lit(block))
    spread = rets.select("symbol", "time", "r", "_i", blk.alias("_b"),
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks)).alias("_x"))
    spread = spread.select("symbol", "time", "r", "_i", F.least("_b", "_x").alias("_p"),
                           F.greatest("_b", "_x").alias("_q"))
    return spread.groupBy("_p", "_q").applyInPandas(lambda pdf: _block_corr(pdf, block), CORR_SCHEMA)


def all_returns(bars: DataFrame) -> DataFrame:
    return with_return(bars).filter(C("r").isNotNull()).select("symbol", "time", "r")


def histogram(rets: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins between the global min and max return; empty bins included."""
    spark = rets.sparkSession
    lo, hi = rets.agg(F.min("r"), F.max("r")).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, count bigint")
    width = (hi - lo) / bins
    b = (F.lit(1) if hi == lo else F.least(F.floor((C("r") - F.lit(lo)) * bins / F.lit(hi - lo)).cast("int") + 1,
                                           F.lit(bins)))
    counts = rets.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    all_bins = spark.range(1, bins + 1).select(C("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select("bin", (F.lit(lo) + (C("bin") - 1) * F.lit(width)).alias("bin_low"),
                      (F.lit(lo) + C("bin") * F.lit(width)).alias("bin_high"),
                      F.coalesce(C("count"), F.lit(0)).cast("long").alias("count"))


QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def quantile_summary(rets: DataFrame, probs=None) -> DataFrame:
    q = exact_quantiles(rets.withColumn("month", F.month("time")), "month", "r", probs or QUANTILES)
    return q.select(C("month").cast("int"), C("n").cast("long"), *(probs or QUANTILES))
