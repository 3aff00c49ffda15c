"""Investor-flow aggregates and rankings (foreign and proprietary trading)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W

C = F.col
FLOW_FIELDS = ("buy_vol", "buy_val", "sell_vol", "sell_val")


def clean_flows(flows: DataFrame) -> DataFrame:
    """Exact repeats once; a null side counts as 0."""
    df = flows.dropDuplicates(["symbol", "trading_date", "investor"])
    return df.withColumns({c: F.coalesce(C(c), F.lit(0)) for c in FLOW_FIELDS})


def net_flow(flows: DataFrame, listing: DataFrame | None = None, level: str = "symbol") -> DataFrame:
    df = clean_flows(flows)
    if level == "symbol":
        df = df.withColumn("group_key", C("symbol"))
    elif level == "industry":
        df = df.join(listing.select("symbol", C("icb_code").alias("group_key")), "symbol", "left")
    elif level == "market":
        df = df.withColumn("group_key", F.lit(None).cast("string"))
    else:
        raise ValueError(f"unknown level {level!r}")
    out = df.groupBy("group_key", "trading_date", "investor").agg(
        F.sum("buy_vol").alias("buy_vol"), F.sum("sell_vol").alias("sell_vol"),
        F.sum("buy_val").alias("buy_val"), F.sum("sell_val").alias("sell_val"))
    return out.select(F.lit(level).alias("level"), "group_key", "trading_date", "investor",
                      C("buy_vol").cast("long"), C("sell_vol").cast("long"),
                      (C("buy_vol") - C("sell_vol")).cast("long").alias("net_vol"),
                      C("buy_val").cast("double"), C("sell_val").cast("double"),
                      (C("buy_val") - C("sell_val")).cast("double").alias("net_val"))


def foreign_net(flows: DataFrame) -> DataFrame:
    df = clean_flows(flows).filter(C("investor") == "foreign")
    return df.withColumn("net_val", (C("buy_val") - C("sell_val")).cast("double"))


def top_net_flow(flows: DataFrame, k: int = 10) -> DataFrame:
    df = foreign_net(flows)
    parts = []
    for name, cond, order in (("buy", C("net_val") > 0, C("net_val").desc()), ("sell", C("net_val") < 0, C("net_val").asc())):
        w = W.Window.partitionBy("trading_date").orderBy(order, C("symbol"))
        t = df.filter(cond).withColumn("rank", F.row_number().over(w)).filter(C("rank") <= k)
        parts.append(t.select("trading_date", F.lit(name).alias("list"), C("rank").cast("int"), "symbol", "net_val"))
    return parts[0].unionByName(parts[1])
