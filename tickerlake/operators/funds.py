"""Open-ended funds: NAV panel, calendar returns, trailing returns and rankings.

NAV histories arrive nested (``array<struct<date, nav>>``); they are exploded
once into a (fund, date) panel.  Each fund's history is bounded by the
calendar, so per-fund windows and aggregates stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W
from tickerlake.functions.ranking import top_k

C = F.col
HORIZONS = (1, 3, 6, 12, 24, 36)


def nav_panel(funds: DataFrame) -> DataFrame:
    """One NAV per (fund, date); for a repeated date the point later in the list wins."""
    pts = funds.select("short_name", "fund_type", "management_fee",
                       F.posexplode("nav_history").alias("_pos", "_p"))
    pts = pts.select("short_name", "fund_type", "management_fee", "_pos", C("_p.date").alias("date"),
                     C("_p.nav").alias("nav")).filter(C("nav").isNotNull() & C("date").isNotNull())
    return pts.groupBy("short_name", "date").agg(
        F.max_by("nav", "_pos").alias("nav"), F.first("fund_type").alias("fund_type"),
        F.first("management_fee").alias("management_fee"))


def nav_yearly_returns(panel: DataFrame) -> DataFrame:
    g = panel.groupBy("short_name", F.year("date").alias("year")).agg(
        F.min_by("nav", "date").alias("_first"), F.max_by("nav", "date").alias("_last"))
    return g.select("short_name", C("year").cast("int"),
                    F.try_divide(100.0 * (C("_last") - C("_first")), C("_first")).alias("ret"))


def _nav_at_or_before(cutoff) -> F.Column:
    """NAV at the latest date on or before ``cutoff`` (an aggregate over the fund's points)."""
    return F.max_by("nav", F.when(C("date") <= cutoff, C("date")))


def trailing_returns(panel: DataFrame, horizons=HORIZONS) -> DataFrame:
    p = panel.withColumn("_t", F.max("date").over(W.whole("short_name")))
    aggs = [F.max("date").alias("as_of"), F.max_by("nav", "date").alias("_v"), F.min_by("nav", "date").alias("_first")]
    aggs += [_nav_at_or_before(F.add_months(C("_t"), -h)).alias(f"_b{h}") for h in horizons]
    g = p.groupBy("short_name").agg(*aggs)
    out = g.select("short_name", "as_of", *[(100.0 * (F.try_divide(C("_v"), C(f"_b{h}")) - 1.0)).alias(f"ret_{h}m")
                                            for h in horizons],
                   (100.0 * (F.try_divide(C("_v"), C("_first")) - 1.0)).alias("since_inception"),
                   (100.0 * (F.pow(F.try_divide(C("_v"), C("_b36")), 1.0 / 3.0) - 1.0)).alias("ann_36m"))
    return out


def return_12m(panel: DataFrame) -> DataFrame:
    """Per fund: 100 * (latest NAV / NAV at the latest date on or before latest - 365 days - 1)."""
    p = panel.withColumn("_t", F.max("date").over(W.whole("short_name")))
    g = p.groupBy("short_name").agg(F.max_by("nav", "date").alias("_v"),
                                    _nav_at_or_before(F.date_sub(C("_t"), 365)).alias("_b"))
    return g.select("short_name", (100.0 * (F.try_divide(C("_v"), C("_b")) - 1.0)).alias("return_12m"))


def top_funds(funds: DataFrame, n: int = 10) -> DataFrame:
    r = return_12m(nav_panel(funds)).join(funds.select("short_name", "fund_type"), "short_name")
    r = r.filter(C("return_12m").isNotNull())
    both = (r.select(F.lit("all").alias("group_key"), "short_name", "return_12m")
            .unionByName(r.filter(C("fund_type").isNotNull()).select(C("fund_type").alias("group_key"), "short_name",
                                                                      "return_12m")))
    return top_k(both, ["group_key"], [C("return_12m").desc(), C("short_name")], n).select(
        "group_key", "rank", "short_name", "return_12m")


def fund_score(funds: DataFrame, min_return: float = 20.0, max_fee: float = 1.5, n: int = 10) -> DataFrame:
    r = return_12m(nav_panel(funds)).join(funds.select("short_name", "management_fee"), "short_name")
    r = r.filter((C("return_12m") > min_return) & (C("management_fee") < max_fee))
    r = r.withColumn("score", C("return_12m") - 5.0 * C("management_fee"))
    best = r.orderBy(C("score").desc(), "short_name").limit(n)
    w = W.Window.orderBy(C("score").desc(), "short_name")
    return best.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "short_name", "return_12m", "management_fee", "score")
