"""Portfolios: crossover trades of the whole market from one purse, and the losses that index groups would have had."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import windows as W

C = F.col
PLACES = 10
LEAST_SHARE = 0.01


def priced(bars: DataFrame) -> DataFrame:
    """The bars with a finite close above 0."""
    return bars.filter((C("close") > 0) & (C("close") < float("inf")))


def crossover_candidates(bars: DataFrame, fast: int = 20, slow: int = 50, places: int = PLACES) -> DataFrame:
    """Per session, the bars that a portfolio of ``places`` symbols may need: symbol, close, signal (1 buy, -1 sell) and rank of a buy.

    At most ``places`` symbols are held, so the ``2 * places`` most traded buys of a
    session hold all that can be bought.  Each is followed until its next sell;
    all other bars are left out, but every session of ``bars`` has a row.
    """
    df = W.with_exact_windows(bars.select("symbol", "time", "close", "volume"), "close", [fast, slow], above=False, prefix="_sma")
    state = F.coalesce(F.signum(C(f"_sma{fast}") - C(f"_sma{slow}")), F.lit(0.0))
    df = df.withColumn("_state", state).withColumn("_signal", ((C("_state") - W.prev("_state")) / 2).cast("double"))
    df = df.withColumn("_signal", F.when(F.abs("_signal") == 1, C("_signal").cast("int"))).select("symbol", "time", "close", "volume", "_signal")
    first = Window.partitionBy("time", "_signal").orderBy((C("close") * C("volume")).desc_nulls_last(), "symbol")
    df = df.withColumn("_rank", F.when(C("_signal") == 1, F.row_number().over(first)))
    mark = F.when((C("_signal") == -1) | (C("_rank") <= 2 * places), C("_signal"))
    df = df.withColumn("_mark", mark).withColumn("_open", F.last("_mark", ignorenulls=True).over(W.ordered().rowsBetween(Window.unboundedPreceding, -1)))
    needed = F.when((C("_open") == 1) | (C("_mark") == 1), F.struct("symbol", "close", C("_mark").alias("signal"), C("_rank").alias("rank")))
    return df.groupBy("time").agg(F.collect_list(needed).alias("bars"))


class Purse:
    """Cash and the shares held, carried from session to session."""

    def __init__(self, cash: float, places: int = PLACES) -> None:
        self.cash, self.places, self.peak = cash, places, 0.0
        self.shares: dict[str, float] = {}
        self.closes: dict[str, float] = {}

    def holdings(self) -> float:
        return sum(n * self.closes[symbol] for symbol, n in self.shares.items())

    def trade(self, time: date, bars: list[dict]) -> dict:
        """Sell, then buy at the closes of a session; its figures and trades."""
        trades = []
        self.closes.update((bar["symbol"], bar["close"]) for bar in bars if bar["symbol"] in self.shares)
        for bar in sorted(bars, key=lambda bar: bar["symbol"]):
            if bar["signal"] == -1 and bar["symbol"] in self.shares:
                sold = self.shares.pop(bar["symbol"])
                self.cash += sold * bar["close"]
                trades.append({"symbol": bar["symbol"], "side": "sell", "price": bar["close"], "shares": sold})
        equity = self.cash + self.holdings()
        for bar in sorted((bar for bar in bars if bar["signal"] == 1 and bar["symbol"] not in self.shares), key=lambda bar: bar["rank"]):
            spent = min(equity / self.places, self.cash)
            if len(self.shares) == self.places or spent < LEAST_SHARE * equity:
                break
            self.cash -= spent
            self.shares[bar["symbol"]], self.closes[bar["symbol"]] = spent / bar["close"], bar["close"]
            trades.append({"symbol": bar["symbol"], "side": "buy", "price": bar["close"], "shares": spent / bar["close"]})
        held = self.holdings()
        equity = self.cash + held
        self.peak = max(self.peak, equity)
        return {"time": time, "equity": equity, "positions": len(self.shares), "exposure": 100 * held / equity,
                "drawdown": equity / self.peak - 1, "trades": trades}


SESSIONS = ("time date, equity double, positions long, exposure double, drawdown double, "
            "trades array<struct<symbol:string,side:string,price:double,shares:double>>")
TRADE = pa.struct([("symbol", pa.string()), ("side", pa.string()), ("price", pa.float64()), ("shares", pa.float64())])
ARROW_SESSIONS = pa.schema([("time", pa.date32()), ("equity", pa.float64()), ("positions", pa.int64()), ("exposure", pa.float64()),
                            ("drawdown", pa.float64()), ("trades", pa.list_(TRADE))])


def portfolio_sessions(bars: DataFrame, cash: float = 1_000_000.0) -> DataFrame:
    """Per session, equity, positions, exposure, drawdown and trades of a portfolio that follows moving-average crossovers.

    Each purchase depends on all before it, so one task reads the sessions in
    order.  It gets a row per session with the few bars that may matter and
    holds ten positions, however many symbols there are.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        purse = Purse(cash)
        for batch in batches:
            yield pa.RecordBatch.from_pylist([purse.trade(row["time"], row["bars"]) for row in batch.to_pylist()], ARROW_SESSIONS)

    return crossover_candidates(priced(bars)).repartition(1).sortWithinPartitions("time").mapInArrow(follow, SESSIONS)


def group_members(listing: DataFrame, profiles: DataFrame, bars: DataFrame) -> DataFrame:
    """(index_group, symbol, value): what the shares of each member are worth at its last close; ``profiles`` hold a row per symbol."""
    groups = listing.select(F.explode("index_groups").alias("index_group"), "symbol").filter("index_group is not null").distinct()
    shares = profiles.filter("outstanding_shares > 0").select("symbol", "outstanding_shares")
    last = bars.groupBy("symbol").agg(F.max_by("close", "time").alias("close"))
    return groups.join(last.join(shares, "symbol"), "symbol").select("index_group", "symbol", (C("close") * 1000 * C("outstanding_shares")).alias("value"))


def portfolio_risk(bars: DataFrame, listing: DataFrame, profiles: DataFrame, sessions: int = 500) -> DataFrame:
    """Per index group, value at risk and expected shortfall of its present holdings over the last ``sessions`` sessions, in percent.

    Losses are positive.  A member without a bar on a session, or without an
    earlier one, neither gains nor loses on it.
    """
    bars = priced(bars).select("symbol", "time", "close")
    days = [row["time"] for row in bars.select("time").distinct().orderBy(C("time").desc()).limit(sessions).collect()]
    members = group_members(listing, profiles, bars)
    totals = members.groupBy("index_group").agg(F.count("*").alias("members"), F.sum("value").alias("market_value"))
    moves = bars.withColumn("_return", C("close") / W.prev("close") - 1).filter(C("_return").isNotNull() & (C("time") >= F.lit(min(days, default=None))))
    gains = moves.join(members, "symbol").groupBy("index_group", "time").agg(F.sum(C("value") * C("_return")).alias("gain"))
    scenarios = totals.select("*", F.explode(F.lit(days).cast("array<date>")).alias("time")).join(gains, ["index_group", "time"], "left")
    loss = F.lit(0.0) - 100.0 * F.coalesce("gain", F.lit(0.0)) / C("market_value")
    greatest = Window.partitionBy("index_group").orderBy(C("loss").desc(), "time")
    ranked = scenarios.withColumn("loss", loss).withColumn("_rank", F.row_number().over(greatest))

    def tail(percent: int) -> list:
        k = -(-percent * len(days) // 100)
        return [F.max(F.when(C("_rank") == k, C("loss"))).alias(f"var_{100 - percent}"), F.avg(F.when(C("_rank") <= k, C("loss"))).alias(f"es_{100 - percent}")]

    return ranked.groupBy("index_group").agg(
        F.first("members").alias("members"), F.first("market_value").alias("market_value"), *tail(5), *tail(1),
        F.max("loss").alias("worst_loss"), F.min_by("time", "_rank").alias("worst_session"))
