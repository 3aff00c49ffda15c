"""Streaming jobs: each replays a stored table folder as a file stream to the end of its input.

Every run takes a new folder under the checkpoint root for its checkpoint and
sink; pointing a job at the same folder again resumes from its checkpoint.
Results are returned read back from the sink as batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import breadth as B
from tickerlake.plans import common as C
from tickerlake.session import run_folder
from tickerlake.streaming import book as BK
from tickerlake.streaming import breadth as SB
from tickerlake.streaming import news as SN
from tickerlake.streaming import trades as T
from tickerlake.streaming.sources import table_stream


def tick_bar_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "tick_bars")
    bars, report = T.minute_bars(table_stream(spark, root, "ticks"), folder)
    print(f"tick bars: {report['rows']} trades read, {report['late']} late trades dropped")
    return bars.select("symbol", "window_start", "open", "high", "low", "close", "volume", "trades")


def tick_ingest(spark: SparkSession, root: str) -> DataFrame:
    return T.land_ticks(table_stream(spark, root, "ticks"), run_folder(spark, "tick_ingest"))


def stream_events(spark: SparkSession, root: str, symbols: tuple[str, ...] = ("PSW",)) -> DataFrame:
    return T.select_events(table_stream(spark, root, "ticks"), run_folder(spark, "events"), list(symbols))


def stream_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return T.rolling_stats(table_stream(spark, root, "ticks"), run_folder(spark, "rolling_stats"))


def stream_market_totals(spark: SparkSession, root: str) -> DataFrame:
    return T.market_totals(table_stream(spark, root, "ticks"), run_folder(spark, "market_totals"))


def stream_indicator_alerts(spark: SparkSession, root: str) -> DataFrame:
    return T.indicator_alerts(table_stream(spark, root, "ticks"), run_folder(spark, "indicator_alerts"))


def stream_volume_spike(spark: SparkSession, root: str) -> DataFrame:
    return T.volume_spikes(table_stream(spark, root, "ticks"), run_folder(spark, "volume_spike"))


def stream_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return T.activity_runs(table_stream(spark, root, "ticks"), run_folder(spark, "activity"))


def stream_standardize(spark: SparkSession, root: str) -> DataFrame:
    return BK.standardized_stream(table_stream(spark, root, "book_events"), run_folder(spark, "standardize"))


def stream_order_book(spark: SparkSession, root: str) -> DataFrame:
    return BK.order_book(table_stream(spark, root, "book_events"), run_folder(spark, "order_book"))


def stream_sink(spark: SparkSession, root: str) -> DataFrame:
    return T.sink_events(table_stream(spark, root, "ticks"), table_stream(spark, root, "book_events"),
                         run_folder(spark, "event_sink"))


def stream_news_dedup(spark: SparkSession, root: str) -> DataFrame:
    return SN.dedup_stream(table_stream(spark, root, "articles"), run_folder(spark, "news_dedup"))


def stream_breadth(spark: SparkSession, root: str) -> DataFrame:
    universe = B.universe_filter(C.table(spark, root, "listing"))
    return SB.breadth_stream(table_stream(spark, root, "bars"), universe, run_folder(spark, "breadth_stream"))
