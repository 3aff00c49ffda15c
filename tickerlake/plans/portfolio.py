"""Jobs over portfolios of many symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import portfolio as P
from tickerlake.operators.breadth import in_universe
from tickerlake.plans import common as C
from tickerlake.session import run_folder
from tickerlake.sources.bars import latest_per_key


def portfolio_backtest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Trade the crossovers of the stock universe from one purse; the trades are written to ``trades`` in ``folder``."""
    folder = folder or run_folder(spark, "portfolio_backtest")
    panel = in_universe(C.merged(spark, root), C.universe(spark, root))
    P.portfolio_sessions(panel).write.parquet(f"{folder}/sessions")
    sessions = spark.read.parquet(f"{folder}/sessions")
    trades = sessions.select(F.col("time").alias("session"), F.explode("trades").alias("t")).select(
        "t.symbol", "session", "t.side", "t.price", "t.shares")
    trades.write.parquet(f"{folder}/trades")
    return sessions.drop("trades").join(C.index_close(spark, root), "time", "left")


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    return P.portfolio_risk(C.merged(spark, root), C.table(spark, root, "listing"), latest_per_key(C.table(spark, root, "profiles"), ["symbol"]))
