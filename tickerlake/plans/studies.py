"""Jobs that line prices up with dividends, news, past returns and the statements of peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import fundamentals as FD
from tickerlake.operators import studies as S
from tickerlake.operators.breadth import in_universe
from tickerlake.plans import common as C
from tickerlake.sources.bars import latest_per_key


def dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    return S.dividend_yield(C.merged(spark, root), latest_per_key(C.table(spark, root, "profiles"), ["symbol"]))


def news_event_study(spark: SparkSession, root: str) -> DataFrame:
    return S.news_event_study(C.table(spark, root, "articles"), C.merged(spark, root), C.index_close(spark, root))


def momentum_deciles(spark: SparkSession, root: str) -> DataFrame:
    return S.momentum_deciles(in_universe(C.merged(spark, root), C.universe(spark, root)), C.index_close(spark, root))


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    return FD.peer_comparison(FD.to_long(C.table(spark, root, "statements")), C.table(spark, root, "listing"))


def sector_rotation(spark: SparkSession, root: str) -> DataFrame:
    return S.sector_rotation(C.merged(spark, root), C.table(spark, root, "listing"), latest_per_key(C.table(spark, root, "profiles"), ["symbol"]),
                             C.index_close(spark, root))
