"""Jobs over listings, profiles, bars, flows and trades: joins, aggregates, rankings, screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import flows as FL
from tickerlake.operators import fundamentals as FU
from tickerlake.operators import market as M
from tickerlake.operators import reference as RF
from tickerlake.operators import screener as SC
from tickerlake.operators import trades as TR
from tickerlake.plans import common as C
from tickerlake.sources.bars import BAR_COLUMNS

col = F.col


# ---------------------------------------------------------------- reference data
def enrich_listing(spark: SparkSession, root: str) -> DataFrame:
    return RF.enrich_listing(C.table(spark, root, "listing"), C.table(spark, root, "profiles"))


def member_details(spark: SparkSession, root: str, group: str = "TOP30X") -> DataFrame:
    return RF.member_details(C.table(spark, root, "listing"), C.merged(spark, root), group)


def group_difference(spark: SparkSession, root: str, a: str = "ALLX", b: str = "TOP30X") -> DataFrame:
    return RF.group_difference(C.table(spark, root, "listing"), a, b)


def list_symbols(spark: SparkSession, root: str, exchange: str | None = "HOSE", asset_type: str | None = None,
                 icb_code: str | None = None, group: str | None = "TOP30X", name_query: str | None = None) -> DataFrame:
    return RF.list_symbols(C.table(spark, root, "listing"), exchange, asset_type, icb_code, group, name_query)


def event_calendar(spark: SparkSession, root: str, start: str = "2025-01-01", end: str = "2025-12-31",
                   event_type: str | None = None) -> DataFrame:
    return RF.event_calendar(C.table(spark, root, "profiles"), start, end, event_type)


def ownership_concentration(spark: SparkSession, root: str) -> DataFrame:
    return RF.ownership_concentration(C.table(spark, root, "profiles"))


def holder_changes(spark: SparkSession, root: str) -> DataFrame:
    return RF.holder_changes(C.table(spark, root, "profiles"))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return RF.category_summary(C.table(spark, root, "listing"), C.table(spark, root, "funds"),
                               C.table(spark, root, "articles"))


def latest_shares(spark: SparkSession, root: str) -> DataFrame:
    return RF.latest_profiles(C.table(spark, root, "profiles")).select("symbol", "outstanding_shares")


# ---------------------------------------------------------------- bars: aggregates and rankings
def advance_decline(spark: SparkSession, root: str) -> DataFrame:
    return M.advance_decline(C.merged(spark, root))


def exchange_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.exchange_summary(C.merged(spark, root), C.table(spark, root, "listing"))


def change_distribution(spark: SparkSession, root: str) -> DataFrame:
    return M.change_distribution(C.merged(spark, root))


def allocation(spark: SparkSession, root: str) -> DataFrame:
    return M.allocation(C.merged(spark, root), C.table(spark, root, "listing"), latest_shares(spark, root))


def top_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return M.top_movers(C.merged(spark, root), k)


def top_volume_spikes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return M.top_volume_spikes(C.merged(spark, root), 20, k)


def liquidity_universe(spark: SparkSession, root: str, days: int = 50, top: int = 300,
                       as_of: str = "2025-12-31") -> DataFrame:
    return M.liquidity_universe(C.merged(spark, root), days, top, as_of)


def screener_features(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity, momentum and trend features of every symbol, its strength measured against the broad index."""
    return SC.screener_features(C.merged(spark, root), C.index_close(spark, root))


def screen_features(spark: SparkSession, root: str) -> DataFrame:
    last = M.latest_bar(M.with_changes(C.merged(spark, root)))
    ex = C.table(spark, root, "listing").select("symbol", F.upper(F.trim("exchange")).alias("exchange"))
    return last.join(ex, "symbol", "left").select("symbol", "exchange", "close", "volume", "pct_change")


def screen(spark: SparkSession, root: str, criteria: dict | None = None, limit: int | None = 2000) -> DataFrame:
    criteria = criteria or {"exchange": ["HOSE", "HNX"], "close": (10, 50), "volume": (100000, None)}
    return M.screen(screen_features(spark, root), criteria, limit)


def history_slice(spark: SparkSession, root: str, as_of: str = "2025-12-31", length: str | None = "100b",
                  start: str | None = None, end: str | None = None) -> DataFrame:
    return M.history_slice(C.merged(spark, root), as_of, length, start, end).select(*BAR_COLUMNS)


def query_table(spark: SparkSession, root: str, predicate: str = "close > 50 AND volume > 1000000",
                limit: int | None = None) -> DataFrame:
    return M.query_table(C.merged(spark, root), predicate, ["symbol", "time", "close", "volume"], limit,
                         ["symbol", "time"])


def source_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Two sources derived from the bar table: the latest weekly fetches (priority 1) and the initial load (2).

    A symbol takes its whole series from the first source that has rows for it.
    """
    bars = C.bars(spark, root)
    first_fetch = bars.agg(F.min("fetched_at")).first()[0]
    weekly = bars.filter(col("fetched_at") > F.lit(first_fetch)).withColumn("priority", F.lit(1))
    initial = bars.filter(col("fetched_at") == F.lit(first_fetch)).withColumn("priority", F.lit(2))
    from tickerlake.sources.bars import merged_bars
    sources = merged_bars(weekly, keep_fetched=False).unionByName(merged_bars(initial, keep_fetched=False))
    out = M.source_fallback(sources)
    return out.select(*BAR_COLUMNS, col("priority").alias("source_priority"))


# ---------------------------------------------------------------- bars + flows + statements
def ranking_overlap(spark: SparkSession, root: str, date: str = "2025-12-31", k: int = 10) -> DataFrame:
    d = F.lit(date).cast("date")
    gain = M.with_changes(C.merged(spark, root)).filter((col("time") == d) & col("pct_change").isNotNull())
    gainers = gain.orderBy(col("pct_change").desc(), "symbol").limit(k).select("symbol", "pct_change")
    buyers = (FL.foreign_net(C.table(spark, root, "flows")).filter(col("trading_date") == d)
              .orderBy(col("net_val").desc(), "symbol").limit(k).select("symbol", col("net_val").alias("net_value")))
    return gainers.join(buyers, "symbol")


def _long_statements(spark: SparkSession, root: str) -> DataFrame:
    return FU.to_long(C.table(spark, root, "statements"))


def losers_with_fundamentals(spark: SparkSession, root: str, date: str = "2025-12-31", k: int = 10) -> DataFrame:
    d = F.lit(date).cast("date")
    day = M.with_changes(C.merged(spark, root)).filter((col("time") == d) & col("pct_change").isNotNull())
    losers = day.orderBy(col("pct_change").asc(), "symbol").limit(k).select("symbol", "pct_change", "close")
    val = FU.latest_quarter_valuation(_long_statements(spark, root))
    out = losers.join(val, "symbol")
    return out.select("symbol", "pct_change", F.try_divide(col("close") * 1000.0, col("_eps4")).alias("pe"),
                      F.try_divide(col("close") * 1000.0 * col("_shares"), col("equity")).alias("pb"))


def screen_by_valuation(spark: SparkSession, root: str, min_pe: float = 15.0, max_pe: float = 25.0) -> DataFrame:
    last = M.latest_bar(C.merged(spark, root)).select("symbol", "close")
    eps = FU.trailing_eps(_long_statements(spark, root))
    df = last.join(eps, "symbol").withColumn(
        "pe", F.when(col("eps_ttm") > 0, F.try_divide(col("close") * 1000.0, col("eps_ttm"))))
    df = df.filter(col("pe").between(min_pe, max_pe))
    from pyspark.sql import Window
    rk = F.row_number().over(Window.orderBy("pe", "symbol")).cast("int")
    return df.select("symbol", "close", "pe", rk.alias("rank"))


# ---------------------------------------------------------------- flows
def net_flow(spark: SparkSession, root: str, level: str = "symbol") -> DataFrame:
    return FL.net_flow(C.table(spark, root, "flows"), C.table(spark, root, "listing"), level)


def top_net_flow(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return FL.top_net_flow(C.table(spark, root, "flows"), k)


# ---------------------------------------------------------------- trades
def trades(spark: SparkSession, root: str) -> DataFrame:
    return TR.unique_trades(C.table(spark, root, "ticks"))


def session_stats(spark: SparkSession, root: str) -> DataFrame:
    return TR.session_stats(trades(spark, root))


def rolling_trade_stats(spark: SparkSession, root: str, span_seconds: int = 300) -> DataFrame:
    return TR.rolling_trade_stats(trades(spark, root), span_seconds)


def volume_by_price(spark: SparkSession, root: str) -> DataFrame:
    return TR.volume_by_price(trades(spark, root))


def aggregate_trades(spark: SparkSession, root: str) -> DataFrame:
    return TR.aggregate_trades(trades(spark, root))


def trading_summary(spark: SparkSession, root: str) -> DataFrame:
    return TR.trading_summary(trades(spark, root))


def execution_slippage(spark: SparkSession, root: str) -> DataFrame:
    return TR.execution_slippage(trades(spark, root))


def resample_bars(spark: SparkSession, root: str, interval: str = "1W") -> DataFrame:
    if interval in TR.TICK_INTERVALS:
        return TR.tick_bars(trades(spark, root), interval).drop("trades")
    return TR.daily_bars_resampled(C.merged(spark, root), interval)


def approx_trade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return TR.approx_trade_quantiles(trades(spark, root))
