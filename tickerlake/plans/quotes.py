"""Jobs over trades and order-book updates together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import quotes as Q
from tickerlake.plans import common as C


def trade_quote_match(spark: SparkSession, root: str) -> DataFrame:
    return Q.trade_quote_match(C.table(spark, root, "ticks"), C.table(spark, root, "book_events"))


def quoted_liquidity(spark: SparkSession, root: str) -> DataFrame:
    return Q.quoted_liquidity(C.table(spark, root, "book_events"))


def price_board(spark: SparkSession, root: str) -> DataFrame:
    return Q.price_board(C.table(spark, root, "ticks"), C.table(spark, root, "book_events"), C.merged(spark, root),
                         C.table(spark, root, "flows"), C.table(spark, root, "listing"))
