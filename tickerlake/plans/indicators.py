"""Indicator jobs: merged bars in, one indicator table out, for every symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import indicators as I
from tickerlake.plans.common import clean_bars

HLC = ("high", "low", "close")


def sma_family(spark: SparkSession, root: str) -> DataFrame:
    return I.sma_family(clean_bars(spark, root, ("close", "volume")))


def ema_smma(spark: SparkSession, root: str) -> DataFrame:
    return I.ema_smma(clean_bars(spark, root))


def adx_dm(spark: SparkSession, root: str) -> DataFrame:
    return I.adx_dm(clean_bars(spark, root, HLC))


def ichimoku(spark: SparkSession, root: str) -> DataFrame:
    return I.ichimoku(clean_bars(spark, root, HLC))


def psar(spark: SparkSession, root: str) -> DataFrame:
    return I.psar(clean_bars(spark, root, HLC))


def supertrend(spark: SparkSession, root: str) -> DataFrame:
    return I.supertrend(clean_bars(spark, root, HLC))


def linreg_aroon(spark: SparkSession, root: str) -> DataFrame:
    return I.linreg_aroon(clean_bars(spark, root, HLC))


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return I.rsi(clean_bars(spark, root))


def stoch_stochrsi(spark: SparkSession, root: str) -> DataFrame:
    return I.stoch_stochrsi(clean_bars(spark, root, HLC))


def momentum_oscillators(spark: SparkSession, root: str) -> DataFrame:
    return I.momentum_oscillators(clean_bars(spark, root, HLC))


def cci_mad(spark: SparkSession, root: str) -> DataFrame:
    return I.cci_mad(clean_bars(spark, root, HLC))


def tsi_kst(spark: SparkSession, root: str) -> DataFrame:
    return I.tsi_kst(clean_bars(spark, root))


def uo_cg(spark: SparkSession, root: str) -> DataFrame:
    return I.uo_cg(clean_bars(spark, root, HLC))


def fisher(spark: SparkSession, root: str) -> DataFrame:
    return I.fisher(clean_bars(spark, root, ("high", "low")))


def macd(spark: SparkSession, root: str) -> DataFrame:
    return I.macd(clean_bars(spark, root))


def bbands(spark: SparkSession, root: str) -> DataFrame:
    return I.bbands(clean_bars(spark, root))


def atr_keltner(spark: SparkSession, root: str) -> DataFrame:
    return I.atr_keltner(clean_bars(spark, root, HLC))


def dispersion_channels(spark: SparkSession, root: str) -> DataFrame:
    return I.dispersion_channels(clean_bars(spark, root, HLC))


def mass_ulcer(spark: SparkSession, root: str) -> DataFrame:
    return I.mass_ulcer(clean_bars(spark, root, HLC))


def squeeze(spark: SparkSession, root: str) -> DataFrame:
    return I.squeeze(clean_bars(spark, root, HLC))


def volume_flow(spark: SparkSession, root: str) -> DataFrame:
    return I.volume_flow(clean_bars(spark, root, HLC + ("volume",)))


def volume_oscillators(spark: SparkSession, root: str) -> DataFrame:
    return I.volume_oscillators(clean_bars(spark, root, HLC + ("volume",)))


def volume_profile(spark: SparkSession, root: str) -> DataFrame:
    return I.volume_profile(clean_bars(spark, root, ("close", "volume")))


def anchored_vwap(spark: SparkSession, root: str, anchor: str = "M") -> DataFrame:
    return I.anchored_vwap(clean_bars(spark, root, HLC + ("volume",)), anchor)


def pivots_transforms(spark: SparkSession, root: str) -> DataFrame:
    return I.pivots_transforms(clean_bars(spark, root, ("open",) + HLC))


def rsi_simple(spark: SparkSession, root: str) -> DataFrame:
    return I.rsi_simple(clean_bars(spark, root))
