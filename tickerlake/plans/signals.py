"""Signal and back-test jobs over merged bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import signals as S
from tickerlake.plans.common import clean_bars

HLC = ("high", "low", "close")


def trend_signals(spark: SparkSession, root: str) -> DataFrame:
    return S.trend_signals(clean_bars(spark, root, HLC))


def mean_reversion_signals(spark: SparkSession, root: str) -> DataFrame:
    return S.mean_reversion_signals(clean_bars(spark, root))


def momentum_signals(spark: SparkSession, root: str) -> DataFrame:
    return S.momentum_signals(clean_bars(spark, root, ("close", "volume")))


def volatility_regime(spark: SparkSession, root: str) -> DataFrame:
    return S.volatility_regime(clean_bars(spark, root, HLC))


def crossover_trades(spark: SparkSession, root: str) -> DataFrame:
    return S.crossover_trades(clean_bars(spark, root))


def bracket_trades(spark: SparkSession, root: str) -> DataFrame:
    return S.bracket_trades(clean_bars(spark, root, HLC))


def trade_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.trade_stats(bracket_trades(spark, root))


def sma_grid_search(spark: SparkSession, root: str) -> DataFrame:
    return S.sma_grid_search(clean_bars(spark, root))


def walk_forward(spark: SparkSession, root: str) -> DataFrame:
    return S.walk_forward(clean_bars(spark, root))


def daily_alerts(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_alerts(clean_bars(spark, root, HLC))
