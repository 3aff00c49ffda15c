"""Market-wide aggregates, rankings and screens over merged daily bars.

Per-session rankings are ``row_number() <= k`` over a window partitioned by
session (Spark plans this as a WindowGroupLimit, keeping only k rows per
partition before the final window).  Percent changes are computed once per
symbol over the symbol-ordered window, then the plan shuffles on session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W

C = F.col


def pct_change(column: str = "close") -> Column:
    return 100.0 * (F.try_divide(C(column), W.prev(column)) - 1.0)


def with_changes(merged: DataFrame) -> DataFrame:
    return merged.withColumns({"prev_close": W.prev("close"), "pct_change": pct_change()})


def advance_decline(merged: DataFrame) -> DataFrame:
    df = merged.withColumn("_pc", W.prev("close"))
    daily = df.groupBy("time").agg(
        F.count_if(C("close") > C("_pc")).alias("advancing"),
        F.count_if(C("close") < C("_pc")).alias("declining"),
        F.count_if(C("close") == C("_pc")).alias("unchanged"))
    # one row per session: the running line is a window over a calendar-sized table
    run = W.Window.orderBy("time").rowsBetween(W.Window.unboundedPreceding, 0)
    return daily.withColumn("ad_line", F.sum(C("advancing") - C("declining")).over(run))


def exchange_summary(merged: DataFrame, listing: DataFrame) -> DataFrame:
    ex = listing.select("symbol", F.upper(F.trim("exchange")).alias("exchange")).filter(C("exchange").isNotNull())
    df = with_changes(merged).join(ex, "symbol")
    return df.groupBy("exchange", "time").agg(
        F.sum(F.when(C("close").isNotNull(), C("close") * C("volume") * 1000.0)).alias("value"),
        F.sum("volume").alias("volume"), F.count("*").alias("symbols"),
        F.avg("pct_change").alias("mean_pct_change"))


BUCKETS = ((-10, -2), (-2, 0), (0, 2), (2, 10))


def change_distribution(merged: DataFrame, edges=BUCKETS) -> DataFrame:
    pct = C("pct_change")
    label = None
    for lo, hi in edges:
        cond = (pct > lo) & (pct <= hi)
        name = f"({lo},{hi}]"
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    df = with_changes(merged).withColumn("bucket", label).filter(C("bucket").isNotNull())
    return df.groupBy("time", "bucket").agg(F.count("*").alias("stocks"))


def allocation(merged: DataFrame, listing: DataFrame, shares: DataFrame) -> DataFrame:
    """Market-value weight of each industry per session; ``shares`` holds (symbol, outstanding_shares)."""
    df = (merged.filter(C("close").isNotNull()).join(listing.select("symbol", C("icb_code").alias("industry")), "symbol")
          .join(shares.filter(C("outstanding_shares").isNotNull()), "symbol"))
    mv = df.groupBy("time", "industry").agg(F.sum(C("close") * 1000.0 * C("outstanding_shares")).alias("market_value"))
    total = F.sum("market_value").over(W.Window.partitionBy("time"))
    return mv.withColumn("weight", F.try_divide(100.0 * C("market_value"), total))


def _top(df: DataFrame, part: list[str], metric: Column, k: int, ascending: bool = False) -> DataFrame:
    order = metric.asc() if ascending else metric.desc()
    w = W.Window.partitionBy(*part).orderBy(order, C("symbol"))
    return df.filter(metric.isNotNull()).withColumn("rank", F.row_number().over(w)).filter(C("rank") <= k)


def top_movers(merged: DataFrame, k: int = 10) -> DataFrame:
    df = with_changes(merged).withColumn("value", C("close") * C("volume") * 1000.0)
    parts = []
    for name, metric, asc in (("gainer", "pct_change", False), ("loser", "pct_change", True), ("value", "value", False)):
        t = _top(df, ["time"], C(metric), k, asc)
        parts.append(t.select("time", F.lit(name).alias("list"), C("rank").cast("int"), "symbol",
                              C(metric).cast("double").alias("metric")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_volume_spikes(merged: DataFrame, n: int = 20, k: int = 10) -> DataFrame:
    span = W.rows(n)
    mean = F.when(F.count(F.lit(1)).over(span) == n, F.avg("volume").over(span))
    df = merged.withColumn("ratio", F.try_divide(100.0 * C("volume"), mean))
    return _top(df, ["time"], C("ratio"), k).select("time", C("rank").cast("int"), "symbol", "volume", "ratio")


def liquidity_universe(merged: DataFrame, days: int = 50, top: int = 300, as_of: str = "2025-12-31") -> DataFrame:
    """Symbols with the highest mean traded value over the latest ``days`` sessions up to ``as_of``."""
    upto = merged.filter(C("time") <= F.lit(as_of).cast("date"))
    recent = upto.select("time").distinct().orderBy(C("time").desc()).limit(days)
    df = upto.filter(C("close").isNotNull()).join(recent, "time", "left_semi")
    agg = df.groupBy("symbol").agg(F.avg(C("close") * C("volume") * 1000.0).alias("avg_value"),
                                   F.count("*").alias("bars"))
    best = agg.orderBy(C("avg_value").desc(), C("symbol")).limit(top)
    w = W.Window.orderBy(C("avg_value").desc(), C("symbol"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "symbol", "avg_value", "bars")


def latest_bar(df: DataFrame) -> DataFrame:
    w = W.Window.partitionBy("symbol").orderBy(C("time").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def screen(features: DataFrame, criteria: dict, limit: int | None = 2000) -> DataFrame:
    """AND of criteria: a list keeps listed values, a (low, high) tuple an inclusive range (None = open)."""
    cond = F.lit(True)
    for col, crit in criteria.items():
        if isinstance(crit, (list, set)):
            cond = cond & C(col).isin(list(crit))
        else:
            lo, hi = crit
            if lo is not None:
                cond = cond & (C(col) >= lo)
            if hi is not None:
                cond = cond & (C(col) <= hi)
            cond = cond & C(col).isNotNull()
    out = features.filter(F.coalesce(cond, F.lit(False)))
    if limit is not None:
        out = out.orderBy("symbol").limit(limit)
    return out


def history_slice(merged: DataFrame, as_of: str = "2025-12-31", length: str | None = "100b",
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Date range, calendar lookback (W, M, Q, Y = 7, 30, 90, 365 days) or last-N-bars slice."""
    asof = F.lit(as_of).cast("date")
    if length is None:
        return merged.filter(C("time").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    unit, count = length[-1], int(length[:-1] or 1)
    if unit == "b":
        w = W.Window.partitionBy("symbol").orderBy(C("time").desc())
        df = merged.filter(C("time") <= asof)
        return df.withColumn("_rn", F.row_number().over(w)).filter(C("_rn") <= count).drop("_rn")
    days = {"W": 7, "M": 30, "Q": 90, "Y": 365}[unit] * count
    return merged.filter((C("time") >= F.date_sub(asof, days)) & (C("time") <= asof))


def source_fallback(sources: DataFrame) -> DataFrame:
    """Per symbol, every row of the highest-priority source that has data (lowest ``priority``)."""
    best = F.min("priority").over(W.Window.partitionBy("symbol"))
    return sources.withColumn("_best", best).filter(C("priority") == C("_best")).drop("_best")


def query_table(df: DataFrame, predicate: str, columns: list[str], limit: int | None = None,
                order: list[str] | None = None) -> DataFrame:
    """Ad-hoc SQL predicate and projection, optionally the first N rows in ``order``."""
    out = df.where(F.coalesce(F.expr(predicate), F.lit(False))).select(*columns)
    if limit is not None:
        out = out.orderBy(*(order or columns[:2])).limit(limit)
    return out
