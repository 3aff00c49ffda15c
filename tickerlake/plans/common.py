"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import breadth as B
from tickerlake.sources.bars import merged_bars
from tickerlake.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def bars(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "bars")


def merged(spark: SparkSession, root: str, keep_fetched: bool = False) -> DataFrame:
    """Merged daily bars: the latest fetch per (symbol, time), NaN close as null."""
    return merged_bars(bars(spark, root), keep_fetched=keep_fetched)


def universe(spark: SparkSession, root: str) -> DataFrame:
    return B.universe_filter(table(spark, root, "listing"))


def clean_bars(spark: SparkSession, root: str, required=("close",)) -> DataFrame:
    """Merged bars restricted to rows whose ``required`` columns are non-null."""
    df = merged(spark, root)
    for c in required:
        df = df.filter(F.col(c).isNotNull())
    return df


def index_close(spark: SparkSession, root: str, code: str = "XALLIDX") -> DataFrame:
    return B.index_series(table(spark, root, "index_bars"), code)


def session_date(ts: str = "time", offset_hours: int = 7):
    """Calendar date of an instant in a fixed-offset market zone, independent of the session zone."""
    micros = F.unix_micros(F.col(ts)) + F.lit(offset_hours * 3600 * 1_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def date_start_ts(d):
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))
