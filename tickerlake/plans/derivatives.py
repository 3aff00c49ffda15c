"""Jobs over futures and covered warrants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import derivatives as D
from tickerlake.plans import common as C
from tickerlake.sources.bars import merged_bars


def _contract_bars(spark: SparkSession, root: str) -> DataFrame:
    return merged_bars(C.table(spark, root, "derivative_bars"))


def futures_front_month(spark: SparkSession, root: str) -> DataFrame:
    return D.futures_front_month(C.table(spark, root, "derivatives"), _contract_bars(spark, root))


def derivative_metrics(spark: SparkSession, root: str) -> DataFrame:
    return D.derivative_metrics(C.table(spark, root, "derivatives"), _contract_bars(spark, root), C.merged(spark, root),
                                C.table(spark, root, "index_bars").dropDuplicates(["index_code", "time"]))


def warrant_volatility(spark: SparkSession, root: str) -> DataFrame:
    return D.warrant_volatility(C.table(spark, root, "derivatives"), _contract_bars(spark, root), C.merged(spark, root))
