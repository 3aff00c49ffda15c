"""Streaming news de-duplication: each url key emitted once per 30-day span."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickerlake.operators.news import url_key
from tickerlake.streaming import sinks as S
from tickerlake.streaming import state as ST

C = F.col
DAY_US = 86_400_000_000


def dedup_stream(articles: DataFrame, folder: str, window_days: int = 30, tolerance: str = "1 day") -> DataFrame:
    """Emit an article when its url key had no emission in the ``window_days`` before it.

    State is one timestamp per url key, dropped once the watermark on
    ``fetched_at`` passes the last emission plus the window (no later row of
    the key could then be suppressed).
    """
    keyed = (articles.withWatermark("fetched_at", tolerance)
             .select(url_key("url").alias("url_key"), "url", "title", "fetched_at",
                     F.unix_micros("fetched_at").alias("fetched_us")))
    out = keyed.groupBy("url_key").applyInPandasWithState(
        ST.news_once_fn(window_days * DAY_US), ST.NEWS_SCHEMA, "last long", "append",
        GroupStateTimeout.EventTimeTimeout)
    S.run_files(out, f"{folder}/emitted", f"{folder}/checkpoint")
    emitted = articles.sparkSession.read.parquet(f"{folder}/emitted")
    return emitted.select("url_key", "url", "title", F.timestamp_micros("fetched_us").alias("fetched_at"))
