"""Market breadth: the share of stocks closing above their moving averages.

Pipeline: ``universe_filter`` -> ``collect_panel`` -> ``moving_averages`` ->
``above_ma_flags`` -> ``breadth_counts`` -> ``market_breadth`` ->
``breadth_with_index`` -> ``breadth_report``.  All four averages share one
window specification, so Catalyst evaluates them in a single Window operator
over one exchange on symbol; the daily counts are a partial + final hash
aggregate on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W

MA_LENGTHS = (10, 20, 50, 200)
THREE_LETTERS = r"^\p{L}{3}$"


def universe_condition(exchange: str = "HOSE", asset_type: str = "stock", pattern: str = THREE_LETTERS) -> Column:
    """upper(exchange) = HOSE and lower(type) = stock, untrimmed, and a three-letter symbol."""
    return ((F.upper("exchange") == exchange) & (F.lower("type") == asset_type)
            & F.col("symbol").isNotNull() & F.col("symbol").rlike(pattern))


def universe_filter(listing: DataFrame, exchange: str = "HOSE", asset_type: str = "stock",
                    pattern: str = THREE_LETTERS) -> DataFrame:
    """Symbols of the stock universe; each test applies only when its column exists."""
    cond = F.col("symbol").isNotNull() & F.col("symbol").rlike(pattern)
    if "exchange" in listing.columns:
        cond = cond & (F.upper("exchange") == exchange)
    if "type" in listing.columns:
        cond = cond & (F.lower("type") == asset_type)
    return listing.filter(cond).select("symbol")


def in_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is in ``universe`` (a left-semi join; the listing is a dimension)."""
    return df.join(universe.select("symbol").distinct(), "symbol", "left_semi")


def collect_panel(merged: DataFrame, universe: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bars of the universe with start <= time <= end, one row per (symbol, time)."""
    df = merged
    if start is not None:
        df = df.filter(F.col("time") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("time") <= F.lit(end).cast("date"))
    return in_universe(df, universe)


def moving_averages(panel: DataFrame, lengths=MA_LENGTHS, price: str = "close") -> DataFrame:
    """Append ``ma{n}``: mean of this and the previous n-1 closes, null unless all n exist."""
    return W.with_exact_windows(panel, price, lengths, means=True, above=False)


def above_ma_flags(panel: DataFrame, lengths=MA_LENGTHS, price: str = "close") -> DataFrame:
    """Append ``above{n}``: close strictly above its full n-bar average, compared exactly."""
    return W.with_exact_windows(panel, price, lengths, means=False, above=True)


def breadth_counts(flagged: DataFrame, lengths=MA_LENGTHS, by: tuple[str, ...] = ()) -> DataFrame:
    """Per session (and ``by`` group): bars, full averages and bars above each average."""
    aggs = [F.count("*").alias("total_stocks")]
    aggs += [F.count(f"ma{n}").alias(f"valid_ma{n}") for n in lengths]
    aggs += [F.count_if(F.col(f"above{n}")).alias(f"gt_ma{n}") for n in lengths]
    return flagged.groupBy("time", *by).agg(*aggs)


def with_percentages(counts: DataFrame, lengths=MA_LENGTHS) -> DataFrame:
    """``pct_ma{n} = 100 * gt / valid``; 0 when no stock has a full average."""
    return counts.withColumns({
        f"pct_ma{n}": F.coalesce(F.try_divide(F.col(f"gt_ma{n}") * F.lit(100.0), F.col(f"valid_ma{n}")), F.lit(0.0))
        for n in lengths})


def market_breadth(panel: DataFrame, lengths=MA_LENGTHS) -> DataFrame:
    """Daily breadth table from a universe panel (one row per symbol and session)."""
    flagged = W.with_exact_windows(panel, "close", lengths)
    cols = (["time", "total_stocks"] + [f"valid_ma{n}" for n in lengths] + [f"gt_ma{n}" for n in lengths]
            + [f"pct_ma{n}" for n in lengths])
    return with_percentages(breadth_counts(flagged, lengths), lengths).select(*cols)


def sector_breadth(panel: DataFrame, listing: DataFrame, lengths=MA_LENGTHS) -> DataFrame:
    """Breadth per session and industry (listing ``icb_code``; unlisted or uncoded symbols form the null group).

    The averages are computed per symbol as for the market figure; only the
    final counts group by (time, industry), a partial aggregate.
    """
    flagged = W.with_exact_windows(panel, "close", lengths)
    codes = listing.select("symbol", "icb_code").dropDuplicates(["symbol"])
    flagged = flagged.join(codes, "symbol", "left")
    cols = (["time", "icb_code", "total_stocks"] + [f"valid_ma{n}" for n in lengths] + [f"gt_ma{n}" for n in lengths]
            + [f"pct_ma{n}" for n in lengths])
    return with_percentages(breadth_counts(flagged, lengths, by=("icb_code",)), lengths).select(*cols)


def highs_lows_flags(panel: DataFrame, lookback: int = 252) -> DataFrame:
    """Append ``at_high`` / ``at_low``: the close equals the highest / lowest of its last ``lookback`` closes.

    Both are false until the symbol has ``lookback`` non-null closes in a row
    window (a close that ties a flat year counts as both).  The extremes come
    from lag doubling over the per-symbol order, not from a sliding frame.
    """
    df = W.with_long_extremes(panel, "close", lookback)
    return df.withColumns({
        "at_high": F.coalesce(F.col("close") == F.col("_hi"), F.lit(False)),
        "at_low": F.coalesce(F.col("close") == F.col("_lo"), F.lit(False)),
        "_full": F.col("_hi").isNotNull(),
    }).drop("_hi", "_lo")


def new_highs_lows(panel: DataFrame, lookback: int = 252) -> DataFrame:
    """Per session: stocks with a bar, stocks with a full year, stocks at a closing high and low, and highs - lows."""
    flagged = highs_lows_flags(panel, lookback)
    return (flagged.groupBy("time").agg(
        F.count("*").alias("total_stocks"),
        F.count_if(F.col("_full")).alias("valid_stocks"),
        F.count_if(F.col("at_high")).alias("new_highs"),
        F.count_if(F.col("at_low")).alias("new_lows"))
        .withColumn("net_highs", F.col("new_highs") - F.col("new_lows")))


def breadth_thrust(breadth: DataFrame, column: str = "pct_ma10", valid: str = "valid_ma10", low: float = 40.0,
                   high: float = 61.5, within: int = 10) -> DataFrame:
    """Sessions where the breadth percentage crosses above ``high`` after a reading below ``low``.

    A thrust session has ``column > high`` while the previous session was not
    above it, and the lowest reading of the ``within`` sessions before it is
    below ``low``.  Sessions where no stock has a full average (the percentage
    is then 0 by convention) are left out of the series.  The breadth table
    holds one row per session, so its single time-ordered window is bounded by
    the trading calendar.
    """
    from pyspark.sql import Window
    series = breadth.filter(F.col(valid) > 0).select("time", F.col(column).alias("pct"))
    w = Window.orderBy("time")
    before = w.rowsBetween(-within, -1)
    df = series.select(
        "time", "pct",
        F.lag("pct").over(w).alias("prev_pct"),
        F.min("pct").over(before).alias("low_pct"),
        F.min_by("time", F.struct("pct", "time")).over(before).alias("low_time"))
    hit = (F.col("pct") > high) & (F.col("prev_pct") <= high) & (F.col("low_pct") < low)
    return df.filter(hit).select("time", F.col("pct").alias(column), "prev_pct", "low_pct", "low_time")


def index_series(index_bars: DataFrame, index_code: str = "XALLIDX") -> DataFrame:
    """One index's daily close; repeated rows of a session collapse."""
    return (index_bars.filter(F.col("index_code") == index_code)
            .groupBy("time").agg(F.max("close").alias("index_close")))


def breadth_with_index(breadth: DataFrame, index: DataFrame) -> DataFrame:
    """Sessions present in both the breadth table and the index series.

    Both sides hold one row per session, so their size is bounded by the
    trading calendar; the join strategy is left to the optimizer (AQE turns it
    into a broadcast hash join when the measured side is small).
    """
    out = index.join(breadth, "time", "inner")
    return out.select("time", "index_close", *[c for c in breadth.columns if c != "time"])


def breadth_report(joined: DataFrame, start: str, lengths=MA_LENGTHS) -> DataFrame:
    """Rows on or after ``start`` (cut after the averages), ordered by time."""
    return (joined.filter(F.col("time") >= F.lit(start).cast("date"))
            .select("time", "index_close", *[f"pct_ma{n}" for n in lengths]).orderBy("time"))


def report_views(report: DataFrame) -> dict[str, DataFrame]:
    """The report and its two chart subsets: short (10, 20) and long (50, 200) averages."""
    return {
        "all": report,
        "short": report.select("time", "index_close", "pct_ma10", "pct_ma20"),
        "long": report.select("time", "index_close", "pct_ma50", "pct_ma200"),
    }


def _pearson(x: str, y: str, w=None) -> Column:
    """Sample Pearson correlation built from covariance; null when either side is constant."""
    cov = F.covar_samp(x, y)
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    if w is not None:
        cov, sx, sy = cov.over(w), sx.over(w), sy.over(w)
    den = sx * sy
    return F.when(den > 0, F.try_divide(cov, den))


def breadth_index_correlation(report: DataFrame, window: int = 60, lengths=MA_LENGTHS) -> DataFrame:
    """Rolling and whole-report correlation of each percentage with the index close.

    The report holds one row per session, so the global window (one partition)
    is bounded by the trading calendar, not by the bar table.
    """
    from pyspark.sql import Window
    w_roll = Window.orderBy("time").rowsBetween(-(window - 1), 0)
    w_all = Window.partitionBy()
    cnt = F.count("*").over(w_roll)
    cols = {}
    for n in lengths:
        cols[f"corr_ma{n}_rolling"] = F.when(cnt == window, _pearson(f"pct_ma{n}", "index_close", w_roll))
    for n in lengths:
        cols[f"corr_ma{n}_all"] = _pearson(f"pct_ma{n}", "index_close", w_all)
    return report.select("time", *[v.alias(k) for k, v in cols.items()])
