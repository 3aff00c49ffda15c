"""Streaming operators over order-book updates: field standardisation and the current book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.streaming import sinks as S

C = F.col
LEVELS = (1, 2, 3)


def book_columns(prefix: str) -> list[str]:
    return [c for k in LEVELS for c in (f"{prefix}_price_{k}", f"{prefix}_vol_{k}")]


def standardize(book: DataFrame) -> DataFrame:
    """Legacy one-sided levels (``price_k``, ``volume_k``) routed to bid or ask columns by side."""
    cols = []
    for side, prefix in (("B", "bid"), ("S", "ask")):
        for k in LEVELS:
            cols.append(F.when(C("side") == side, C(f"price_{k}")).alias(f"{prefix}_price_{k}"))
            cols.append(F.when(C("side") == side, C(f"volume_{k}")).alias(f"{prefix}_vol_{k}"))
    return book.select("time", "symbol", "id", "side", *cols)


def standardized_stream(book: DataFrame, folder: str) -> DataFrame:
    S.run_files(standardize(book), f"{folder}/book", f"{folder}/checkpoint")
    return book.sparkSession.read.parquet(f"{folder}/book")


def order_book(book: DataFrame, folder: str) -> DataFrame:
    """Current top-3 bid and ask per symbol from one-sided updates.

    The stream keeps one row per (symbol, side): the event with the greatest
    time, ties to the higher best bid or the lower best ask (``max_by`` in an
    update-mode aggregation; state is one row per symbol and side).  The view
    puts the two sides of a symbol side by side.
    """
    sided = book.filter(C("side").isin("B", "S"))
    rank = F.struct("time", F.when(C("side") == "B", C("price_1")).otherwise(-C("price_1")))
    levels = F.struct("time", *[C(f"price_{k}") for k in LEVELS], *[C(f"volume_{k}") for k in LEVELS])
    latest = sided.groupBy("symbol", "side").agg(F.max_by(levels, rank).alias("e")).select("symbol", "side", "e.*")
    S.run_changelog(latest, f"{folder}/sides", f"{folder}/checkpoint")
    sides = S.latest(book.sparkSession, f"{folder}/sides", ["symbol", "side"])

    def side(code: str, prefix: str) -> DataFrame:
        return sides.filter(C("side") == code).select(
            "symbol", C("time").alias(f"{prefix}_time"),
            *[c for k in LEVELS for c in (C(f"price_{k}").alias(f"{prefix}_price_{k}"),
                                           C(f"volume_{k}").alias(f"{prefix}_vol_{k}"))])

    both = side("B", "bid").join(side("S", "ask"), "symbol", "full")
    return both.select("symbol", F.greatest("bid_time", "ask_time").alias("time"),
                       *book_columns("bid"), *book_columns("ask"))
