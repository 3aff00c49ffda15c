"""Scheduled jobs over the merged bar table: enrichment with indicators, summary cards, user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import windows as W
from tickerlake.operators import indicators as I
from tickerlake.operators import quality as Q
from tickerlake.operators import summary as SU
from tickerlake.plans import common as C
from tickerlake.session import run_folder

col = F.col
BAR = ["symbol", "time", "open", "high", "low", "close", "volume"]


def enrich(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with sma20, sma50, rsi14, vol30; quarantined rows of rejected symbols with a reason).

    A symbol is rejected whole when any merged bar has volume <= 0 (a null
    volume passes).
    """
    bad = (merged.filter(col("volume") <= 0).groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("_bad")))
    quarantine = (merged.join(bad, "symbol").withColumn(
        "reason", F.concat(F.lit("volume <= 0 on "), col("_bad").cast("string"), F.lit(" bars"))).drop("_bad"))
    accepted = merged.join(bad.select("symbol"), "symbol", "left_anti").select(*BAR)
    pct = 100.0 * (F.try_divide(col("close"), W.prev("close")) - 1.0)
    enriched = accepted.withColumns({"sma20": W.rolling_mean("close", 20), "sma50": W.rolling_mean("close", 50),
                                     "_pct": pct})
    enriched = enriched.withColumn("vol30", W.rolling_std("_pct", 30)).drop("_pct")
    rsi = I.rsi(accepted.filter(col("close").isNotNull()), 14).withColumnRenamed("rsi", "rsi14")
    out = enriched.join(rsi, ["symbol", "time"], "left").select(*BAR, "sma20", "sma50", "rsi14", "vol30")
    return out, quarantine


def indicator_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Validate, set rejected symbols aside, enrich, and export by symbol group and year, with a catalog.

    Exports under a new run folder: ``export`` (partitioned by the symbol's
    first letter and year), ``quarantine`` and ``catalog`` (rows, first and
    last time per exported symbol).
    """
    out, quarantine = enrich(C.merged(spark, root))
    folder = run_folder(spark, "enrichment")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    (out.withColumns({"symbol_group": F.substring("symbol", 1, 1), "year": F.year("time")})
     .repartition("symbol_group", "year").sortWithinPartitions("symbol", "time")
     .write.mode("overwrite").partitionBy("symbol_group", "year").parquet(f"{folder}/export"))
    exported = spark.read.parquet(f"{folder}/export")
    Q.symbol_catalog(exported).write.mode("overwrite").parquet(f"{folder}/catalog")
    return exported.select(*BAR, "sma20", "sma50", "rsi14", "vol30")


def stock_summary(spark: SparkSession, root: str, index_code: str = "XALLIDX") -> DataFrame:
    return SU.stock_summary(C.merged(spark, root), C.index_close(spark, root, index_code))


def apply_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The per-symbol user-function runner, here with new 252-bar closing highs as the function."""
    bars = C.clean_bars(spark, root).select("symbol", "time", "close")
    return SU.apply_per_symbol(bars, SU.new_closing_highs, SU.NEW_HIGH_SCHEMA)
