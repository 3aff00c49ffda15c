"""Return, risk and distribution jobs over merged bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import reference as RF
from tickerlake.operators import risk as RK
from tickerlake.plans import common as C


def returns(spark: SparkSession, root: str) -> DataFrame:
    return RK.returns(C.merged(spark, root))


def equity_curve(spark: SparkSession, root: str, index_code: str = "XALLIDX") -> DataFrame:
    bars = C.clean_bars(spark, root).select(F.col("symbol").alias("key"), "time", "close")
    idx = C.index_close(spark, root, index_code).select(F.lit(index_code).alias("key"), "time",
                                                        F.col("index_close").alias("close"))
    return RK.equity_curve(bars.unionByName(idx.filter(F.col("close").isNotNull())))


def drawdown(spark: SparkSession, root: str) -> DataFrame:
    return RK.drawdown(C.clean_bars(spark, root))


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    return RK.period_returns(C.clean_bars(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return RK.rolling_volatility(C.clean_bars(spark, root))


def rolling_sharpe(spark: SparkSession, root: str) -> DataFrame:
    return RK.rolling_sharpe(C.clean_bars(spark, root))


def beta_alpha(spark: SparkSession, root: str, index_code: str = "XALLIDX") -> DataFrame:
    return RK.beta_alpha(C.clean_bars(spark, root), C.index_close(spark, root, index_code))


def correlation_matrix(spark: SparkSession, root: str, group: str = "TOP30X") -> DataFrame:
    members = RF.group_members(C.table(spark, root, "listing"), group)
    return RK.correlation_matrix(C.clean_bars(spark, root), members)


def histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return RK.histogram(RK.all_returns(C.clean_bars(spark, root)), bins)


def quantile_summary(spark: SparkSession, root: str) -> DataFrame:
    return RK.quantile_summary(RK.all_returns(C.clean_bars(spark, root)))
