"""Breadth jobs: from the listing, bars and index tables to the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import windows as W
from tickerlake.operators import breadth as B
from tickerlake.plans import common as C
from tickerlake.sources import bars as SB


def universe_filter(spark: SparkSession, root: str) -> DataFrame:
    return C.universe(spark, root)


def incremental_start(spark: SparkSession, root: str, cut: str = "2025-07-02T00:00:00Z",
                      default_start: str = "2020-06-25") -> DataFrame:
    stored = C.bars(spark, root).filter(F.col("fetched_at") < F.lit(cut).cast("timestamp"))
    return SB.incremental_start(stored, default_start)


def collect_panel(spark: SparkSession, root: str, start: str = "2020-06-25", end: str = "2025-12-31") -> DataFrame:
    panel = SB.merged_bars(B.collect_panel(C.bars(spark, root), C.universe(spark, root), start, end))
    return panel.select(*SB.BAR_COLUMNS)


def upsert_bars(spark: SparkSession, root: str) -> DataFrame:
    return SB.merged_bars(C.bars(spark, root), keep_fetched=True).select(*SB.BAR_COLUMNS, "fetched_at")


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    df = B.moving_averages(C.merged(spark, root))
    return df.select("symbol", "time", "close", *[f"ma{n}" for n in B.MA_LENGTHS])


def above_ma_flags(spark: SparkSession, root: str) -> DataFrame:
    df = B.above_ma_flags(C.merged(spark, root))
    return df.select("symbol", "time", *[f"above{n}" for n in B.MA_LENGTHS])


def universe_panel(spark: SparkSession, root: str) -> DataFrame:
    """Merged bars of universe symbols; the semi join runs before the merge shuffle."""
    return SB.merged_bars(B.in_universe(C.bars(spark, root), C.universe(spark, root)))


def breadth_counts(spark: SparkSession, root: str) -> DataFrame:
    flagged = W.with_exact_windows(universe_panel(spark, root), "close", B.MA_LENGTHS)
    return B.breadth_counts(flagged)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return B.market_breadth(universe_panel(spark, root))


def index_series(spark: SparkSession, root: str, index_code: str = "XALLIDX") -> DataFrame:
    return C.index_close(spark, root, index_code)


def breadth_with_index(spark: SparkSession, root: str, index_code: str = "XALLIDX") -> DataFrame:
    return B.breadth_with_index(market_breadth(spark, root), C.index_close(spark, root, index_code))


def breadth_report(spark: SparkSession, root: str, report_start: str = "2021-06-25") -> DataFrame:
    return B.breadth_report(breadth_with_index(spark, root), report_start)


def breadth_index_correlation(spark: SparkSession, root: str, report_start: str = "2021-06-25",
                              window: int = 60) -> DataFrame:
    return B.breadth_index_correlation(breadth_report(spark, root, report_start), window)


def sector_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Share of universe stocks above each average per session and industry."""
    return B.sector_breadth(universe_panel(spark, root), C.table(spark, root, "listing"))


def new_highs_lows(spark: SparkSession, root: str, lookback: int = 252) -> DataFrame:
    """Per session, universe stocks at a closing high and low of their last year of bars."""
    return B.new_highs_lows(universe_panel(spark, root), lookback)


def breadth_thrust(spark: SparkSession, root: str) -> DataFrame:
    """Sessions where the share of stocks above their 10-bar average thrusts from below 40% to above 61.5%."""
    return B.breadth_thrust(market_breadth(spark, root))
