"""Studies that line prices up with other dated facts: dividends, news, past returns and industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import windows as W
from tickerlake.functions.windows import EXACT
from tickerlake.operators.news import publish_instant
from tickerlake.operators.portfolio import priced
from tickerlake.operators.trades import session_date

C = F.col


def dividend_yield(bars: DataFrame, profiles: DataFrame, days: int = 365) -> DataFrame:
    """Per symbol and session, the cash dividends with an ex-right date in the last ``days`` days, and their yield in percent.

    ``bars`` and ``profiles`` hold one row per key.  Each dividend enters the symbol's
    stream of bars on its ex-right date and leaves it ``days`` later, so one
    running sum gives all totals; it is exact in decimals, and 0 once all have left.
    Dividends are per share in currency units, closes in thousands.
    """
    paid = F.filter(F.array_distinct(F.coalesce("events", F.array())), lambda e: (e["event_type"] == "cash_dividend")
                    & e["ex_right_date"].isNotNull() & e["value"].isNotNull() & ~F.isnan(e["value"]))
    events = profiles.select("symbol", F.explode(paid).alias("e")).select("symbol", "e.ex_right_date", C("e.value").cast(EXACT).alias("value"))
    changes = events.select("symbol", C("ex_right_date").alias("time"), "value").unionByName(
        events.select("symbol", F.date_add("ex_right_date", days).alias("time"), (-C("value")).alias("value")))
    known = profiles.select("symbol", F.lit(True).alias("_known"))
    stream = bars.select("symbol", "time", F.struct("close").alias("_bar"), F.lit(0).cast(EXACT).alias("value")).unionByName(
        changes.withColumn("_bar", F.lit(None).cast("struct<close:double>")))
    upto = Window.partitionBy("symbol").orderBy("time", C("_bar").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = stream.withColumn("_paid", F.sum("value").over(upto).cast("double")).filter(C("_bar").isNotNull())
    rows = rows.join(known, "symbol", "left").withColumn("dividends_12m", F.when(C("_known"), C("_paid")))
    close = C("_bar.close")
    return rows.select("symbol", "time", close.alias("close"), "dividends_12m",
                       F.when(close > 0, 100.0 * C("dividends_12m") / (close * 1000.0)).alias("dividend_yield"))


def named_articles(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """(symbol, publish_date) of every article whose title starts with one of ``symbols`` and whose time can be read.

    An article is its url without query string; its earliest fetched row of that kind counts.
    """
    rows = articles.select(
        F.regexp_replace("url", "(?s)\\?.*$", "").alias("article"), "url", "fetched_at",
        F.regexp_extract("title", "^(?U:\\s*)([A-Z0-9]+)", 1).alias("symbol"),
        publish_instant(C("publish_time"), C("fetched_at")).alias("published"))
    rows = rows.filter(C("published").isNotNull()).join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    first = rows.groupBy("article").agg(F.min_by(F.struct("symbol", "published"), F.struct("fetched_at", "url")).alias("a"))
    return first.select("a.symbol", "a.published").select("symbol", session_date("published").alias("publish_date"))


def news_event_study(articles: DataFrame, bars: DataFrame, index: DataFrame, after: int = 5) -> DataFrame:
    """How each stock moved against the index around the sessions on which articles about it appeared.

    An article's session is the symbol's first bar on or after its date.  Returns
    run from the bar before that session to the one ``after`` bars later, and the
    index's between the same two dates.  ``bars`` hold one row per symbol and time;
    those without a close above 0 are left out.  ``index`` holds time and index_close.
    """
    series = W.ordered()
    traded = bars.filter((C("close") > 0)).select(
        "symbol", "time", F.struct(C("time").alias("session_date"), F.lag("time").over(series).alias("from"), F.lag("close").over(series).alias("before"),
                                   F.lead("time", after).over(series).alias("to"), F.lead("close", after).over(series).alias("after")).alias("bar"))
    found = named_articles(articles, bars).groupBy("symbol", C("publish_date").alias("time")).agg(F.count("*").alias("articles"))
    stream = traded.unionByName(found, allowMissingColumns=True)
    onward = Window.partitionBy("symbol").orderBy(C("time").desc(), C("bar").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    dated = stream.withColumn("bar", F.last("bar", ignorenulls=True).over(onward)).filter("articles is not null and bar is not null")
    events = dated.groupBy("symbol", "bar").agg(F.sum("articles").alias("articles")).select("symbol", "bar.*", "articles")

    def level(date: str, name: str) -> DataFrame:
        return index.select(C("time").alias(date), C("index_close").alias(name))

    events = events.join(level("from", "index_before"), "from", "left").join(level("to", "index_after"), "to", "left")
    stock, market = (100.0 * (F.try_divide(a, b) - 1) for a, b in ((C("after"), C("before")), (C("index_after"), C("index_before"))))
    return events.select("symbol", "session_date", "articles", stock.alias("stock_return"), market.alias("index_return"),
                         (stock - market).alias("abnormal_return"))


def month_closes(closes: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, month (its number since year 0) and the last close above 0 in it."""
    month = (F.year("time") * 12 + F.month("time") - 1).alias("month")
    return closes.filter(C("close") > 0).groupBy(*keys, month).agg(F.max_by("close", "time").alias("close"))


def momentum_deciles(bars: DataFrame, index: DataFrame, groups: int = 10) -> DataFrame:
    """Per month, the stocks in ``groups`` by their return over the eleven months to the last one, and what each group earned next.

    A month's stocks are ranked by the close of one month before over that of
    twelve months before.  Only month-end closes are ranked, one row per stock.
    """
    def at(offset: int):
        return F.max("close").over(Window.partitionBy("symbol").orderBy("month").rangeBetween(offset, offset))

    closes = month_closes(bars, ["symbol"])
    rows = closes.withColumns({"_score": F.try_divide(at(-1), at(-12)), "_return": F.try_divide(at(1), C("close")) - 1}).filter(
        C("_score").isNotNull() & C("_return").isNotNull())
    month = Window.partitionBy("month")
    place = F.row_number().over(month.orderBy("_score", "symbol")) - 1
    decile = (F.floor(groups * place / F.count("*").over(month)) + 1).cast("int")
    held = rows.withColumn("decile", decile).groupBy("month", "decile").agg(F.count("*").alias("stocks"), F.avg("_return").alias("mean_return"))
    upto = Window.partitionBy("decile").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    held = held.withColumn("cum_return", F.product(1 + C("mean_return")).over(upto) - 1)
    levels = month_closes(index.withColumnRenamed("index_close", "close"), [])
    market = levels.join(levels.select((C("month") - 1).alias("month"), C("close").alias("next")), "month").select(
        "month", (C("next") / C("close") - 1).alias("index_return"))
    following = C("month") + 1
    first_day = F.make_date(F.floor(following / 12).cast("int"), (following % 12 + 1).cast("int"), F.lit(1))
    return held.join(market, "month", "left").select(first_day.alias("month"), "decile", "stocks", "mean_return", "cum_return", "index_return")


def sector_rotation(bars: DataFrame, listing: DataFrame, profiles: DataFrame, index: DataFrame, span: int = 60) -> DataFrame:
    """Industry indices weighted by market value, their change over ``span`` sessions against the market's, and each session's ranking.

    A stock counts on a session if it has a bar then and an earlier one.  All
    sessions weigh it by the shares of its latest profile; ``profiles`` hold one
    row per symbol, ``bars`` one per symbol and time.
    """
    shares = profiles.filter("outstanding_shares > 0").select("symbol", "outstanding_shares")
    industries = listing.groupBy("symbol").agg(F.min("icb_code").alias("industry")).filter("industry is not null").join(shares, "symbol")
    moves = priced(bars).select("symbol", "time", "close", W.prev("close").alias("_before")).filter("_before is not null").join(industries, "symbol")
    worth, before = (F.sum(C("outstanding_shares") * C(price)) for price in ("close", "_before"))
    days = moves.groupBy("industry", "time").agg(F.count("*").alias("members"), (worth / before).alias("_factor")).join(index, "time", "left")
    series = W.ordered("industry")
    days = days.withColumn("index_level", 1000 * F.product("_factor").over(W.cumulative("industry")))
    change, market = (100 * (F.try_divide(C(level), F.lag(level, span).over(series)) - 1) for level in ("index_level", "index_close"))
    days = days.withColumns({f"change_{span}": change, f"excess_{span}": change - market})
    place = F.rank().over(Window.partitionBy("time").orderBy(C(f"change_{span}").desc_nulls_last()))
    return days.select("time", "industry", "members", "index_level", f"change_{span}", f"excess_{span}",
                       F.when(C(f"change_{span}").isNotNull(), place).alias("rank"))
