"""Trades beside the order book: the quotes standing at a trade, and the end-of-session price board.

One symbol may hold a large share of all trades and book updates.  Matching
trades with quotes therefore works in cells of one minute; the quotes standing at
the start of a cell are carried in from the cells before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.windows import EXACT
from tickerlake.operators.trades import MARKET_OFFSET_HOURS, first_arrivals, session_date

C = F.col
CELL_MICROS = 60 * 1_000_000


def _no_price() -> Column:
    return F.lit(None).cast("double")


def standing_quotes(trades: DataFrame, book: DataFrame) -> DataFrame:
    """``trades`` with bid and ask: the best prices of the latest update of each side in the session, up to the trade's time.

    Of updates of a side at the same time the best price counts; updates without a best price are passed over.
    """
    cell = ["symbol", "_date", "_cell"]
    place = {"_date": session_date(), "_cell": F.floor(F.unix_micros("time") / CELL_MICROS)}
    bid, ask = (F.when(C("side") == side, C("price_1")) for side in "BS")
    quotes = book.filter(C("side").isin("B", "S") & C("price_1").isNotNull() & ~F.isnan("price_1")).withColumns(place)
    quotes = quotes.select(*cell, "time", bid.alias("bid"), ask.alias("ask"))
    trades = trades.withColumns(place)

    def latest(side: str, better: Column) -> Column:
        return F.max_by(side, F.when(C(side).isNotNull(), F.struct(C("time"), better))).alias(side)

    ends = quotes.groupBy(*cell).agg(latest("bid", C("bid")), latest("ask", -C("ask")))
    cells = ends.unionByName(trades.select(*cell).distinct().withColumns({"bid": _no_price(), "ask": _no_price()}))
    cells = cells.groupBy(*cell).agg(F.max("bid").alias("bid"), F.max("ask").alias("ask"))
    before = Window.partitionBy("symbol", "_date").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.select(*cell, *(F.last(side, ignorenulls=True).over(before).alias(side) for side in ("bid", "ask")))

    trade = F.struct(*(c for c in trades.columns if c not in cell))
    rows = (carried.withColumns({"time": F.lit(None).cast("timestamp"), "_order": F.lit(0)})
            .unionByName(quotes.withColumn("_order", F.lit(1)))
            .unionByName(trades.select(*cell, "time", trade.alias("_trade"), F.lit(2).alias("_order")), allowMissingColumns=True))
    # Rising bids and falling asks put the best price of a time last.
    upto = Window.partitionBy(*cell).orderBy(C("time").asc_nulls_first(), "_order", F.coalesce("bid", -C("ask"))).rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumns({side: F.last(side, ignorenulls=True).over(upto) for side in ("bid", "ask")})
    return rows.filter(C("_order") == 2).select("symbol", "_trade.*", "bid", "ask").select(
        *(c for c in trades.columns if c not in ("_date", "_cell")), "bid", "ask")


def trade_quote_match(ticks: DataFrame, book: DataFrame) -> DataFrame:
    """Every continuous trade with the quotes standing at its time, who it suggests started it, and its effective spread.

    Prices are compared as the decimals they print as: a trade at 18.85 lies on the mid of 18.8 and 18.9.
    """
    trades = first_arrivals(ticks).filter(C("match_type") == "LO").select("id", "symbol", "time", "price", "volume", "side")
    both = C("bid").cast(EXACT) + C("ask").cast(EXACT)
    twice = C("price").cast(EXACT) + C("price").cast(EXACT)
    df = standing_quotes(trades, book).withColumns({"_both": both, "_off": twice - both})
    return df.select(
        "id", "symbol", "time", "price", "volume", "side", "bid", "ask", (C("_both") / F.lit(2).cast("decimal(1,0)")).cast("double").alias("mid"),
        F.when(C("_off") > 0, "B").when(C("_off") < 0, "S").alias("inferred_side"),
        F.when(C("_both") > 0, 20000.0 * F.abs("_off").cast("double") / C("_both").cast("double")).alias("effective_spread_bps"))


#: Trading hours in microseconds of the market's day: 09:00-11:30 and 13:00-14:45.
HOURS = [(9 * 60 * CELL_MICROS, 690 * CELL_MICROS), (13 * 60 * CELL_MICROS, 885 * CELL_MICROS)]


def quoted_liquidity(book: DataFrame) -> DataFrame:
    """Per symbol and session, how long both sides were quoted, and the time-weighted spread and value at the best prices.

    Updates without a finite best price above 0 are passed over, and repeated
    rows are one.  Each state of the book lasts until the symbol's next update.
    States are followed within minutes; what a minute starts with, and when the
    next one with an update begins, comes from one row per minute.
    """
    cell = ["symbol", "session_date", "_cell"]
    updates = book.filter(C("side").isin("B", "S") & (C("price_1") > 0) & (C("price_1") < float("inf"))).distinct()
    volume = F.coalesce("volume_1", F.lit(0))
    states = updates.groupBy("symbol", "time").agg(
        F.max(F.when(C("side") == "B", F.struct(C("price_1").alias("price"), volume.alias("volume")))).alias("bid"),
        F.min(F.when(C("side") == "S", F.struct(C("price_1").alias("price"), (-volume).alias("less")))).alias("ask"), F.count("*").alias("updates"))
    states = states.withColumns({
        "session_date": session_date(), "_at": F.pmod(F.unix_micros("time") + MARKET_OFFSET_HOURS * 60 * CELL_MICROS, F.lit(24 * 60 * CELL_MICROS))}).withColumn(
        "_cell", F.floor(C("_at") / CELL_MICROS))
    minutes = states.groupBy(*cell).agg(F.min("_at").alias("_first"), *(
        F.max_by(side, F.when(C(side).isNotNull(), C("_at"))).alias(f"_{side}") for side in ("bid", "ask")))
    series = Window.partitionBy("symbol", "session_date").orderBy("_cell")
    carried = minutes.select(*cell, F.lead("_first", 1, 24 * 60 * CELL_MICROS).over(series).alias("_until"), *(
        F.last(f"_{side}", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{side}") for side in ("bid", "ask")))
    within = Window.partitionBy(*cell).orderBy("_at")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    df = states.join(carried, cell).withColumns({
        "_end": F.coalesce(F.lead("_at").over(within), "_until"),
        **{side: F.coalesce(F.last(side, ignorenulls=True).over(upto), f"_{side}") for side in ("bid", "ask")}})
    lasting = sum((F.greatest(F.least("_end", F.lit(b)) - F.greatest("_at", F.lit(a)), F.lit(0)) for a, b in HOURS), F.lit(0))
    bid, ask = C("bid.price"), C("ask.price")
    df = df.withColumns({"_quoted": F.when(bid < ask, lasting), "_crossed": F.when(bid >= ask, lasting)})

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * C("_quoted")), F.sum("_quoted"))

    return df.groupBy("symbol", "session_date").agg(
        F.sum("updates").alias("updates"), *((F.coalesce(F.sum(f"_{kind}"), F.lit(0)) / 1e6).alias(f"{kind}_seconds") for kind in ("quoted", "crossed")),
        mean(20000 * (ask - bid) / (ask + bid)).alias("spread_bps"), mean(bid * C("bid.volume") * 1000).alias("bid_value"),
        mean(ask * -C("ask.less") * 1000).alias("ask_value"))


LEVELS = [f"{what}_{level}" for level in (1, 2, 3) for what in ("price", "volume")]


def closing_book(book: DataFrame) -> DataFrame:
    """Per symbol and session, the three best levels of each side's last update; of several at that time, the greatest."""
    def last(side: str) -> Column:
        # max_by on nested structs ranks by time, then by price and volume of each level, nulls lowest.
        levels = F.struct(*LEVELS)
        return F.max(F.when(C("side") == side, F.struct(C("time"), levels.alias("levels"))))["levels"]

    sides = book.filter(C("side").isin("B", "S")).groupBy("symbol", session_date().alias("session_date")).agg(
        last("B").alias("bid"), last("S").alias("ask"))
    return sides.select("symbol", "session_date", *(
        C(side)[f"{what}_{level}"].alias(f"{side}_{short}_{level}")
        for side in ("bid", "ask") for level in (1, 2, 3) for what, short in (("price", "price"), ("volume", "vol"))))


def reference_prices(sessions: DataFrame, bars: DataFrame) -> DataFrame:
    """(symbol, session_date, reference_price): the last close above 0 before each of ``sessions``; ``bars`` hold a row per session.

    Bars and sessions form one stream per symbol, in which the last close is carried forward.
    """
    closes = bars.filter("close > 0").select("symbol", C("time").alias("session_date"), "close", F.lit(False).alias("asked"))
    asked = sessions.select("symbol", "session_date", _no_price().alias("close"), F.lit(True).alias("asked"))
    before = Window.partitionBy("symbol").orderBy("session_date", C("asked").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = closes.unionByName(asked).withColumn("reference_price", F.last("close", ignorenulls=True).over(before))
    return carried.filter("asked").select("symbol", "session_date", "reference_price")


def price_board(ticks: DataFrame, book: DataFrame, bars: DataFrame, flows: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per symbol and session with a trade: prices, totals, reference price, closing book and foreign volumes.

    Negotiated block trades are left out.  Copies of a trade share its symbol
    and time, so trades are exchanged once, by symbol, session and id.
    """
    order = F.struct("time", "id")
    trades = ticks.groupBy("symbol", session_date().alias("session_date"), "id").agg(
        F.min_by(F.struct("time", "price", "volume", "match_type"), "received_at").alias("t")).select("symbol", "session_date", "id", "t.*")
    totals = trades.filter("match_type <> 'PT'").groupBy("symbol", "session_date").agg(
        F.min_by("price", order).alias("open_price"), F.max("price").alias("high_price"), F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"), F.max_by("volume", order).alias("volume_last"),
        F.sum("volume").alias("volume_accumulated"), F.sum(C("price") * C("volume")).alias("_value"))
    foreign = flows.filter("investor = 'foreign'").groupBy("symbol", C("trading_date").alias("session_date")).agg(
        F.max("buy_vol").alias("foreign_buy_volume"), F.max("sell_vol").alias("foreign_sell_volume"))
    exchanges = listing.select("symbol", F.upper(F.trim("exchange")).alias("exchange")).dropDuplicates(["symbol"])
    key = ["symbol", "session_date"]
    board = totals.join(reference_prices(totals, bars), key).join(closing_book(book), key, "left").join(foreign, key, "left").join(
        exchanges, "symbol", "left")
    change = C("close_price") - C("reference_price")
    levels = [f"{side}_{what}_{level}" for side in ("bid", "ask") for level in (1, 2, 3) for what in ("price", "vol")]
    return board.select(
        *key, "exchange", "reference_price", "open_price", "high_price", "low_price", "close_price",
        F.try_divide("_value", C("volume_accumulated").cast("double")).alias("average_price"), "volume_accumulated", "volume_last",
        (C("_value") * 1000).alias("total_value"), change.alias("price_change"),
        F.try_divide(100 * change, C("reference_price")).alias("percent_change"), *levels, "foreign_buy_volume", "foreign_sell_volume")
