"""Macro and commodity series: revisions resolved, summaries and regime labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import windows as W

C = F.col
KEY = ["group_name", "name"]


def resolved(series: DataFrame) -> DataFrame:
    """The latest revision of each (series, report_time); null values skipped."""
    w = W.Window.partitionBy(*KEY, "report_time").orderBy(C("last_updated").desc())
    df = series.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return df.filter(C("value").isNotNull())


def series_summary(series: DataFrame) -> DataFrame:
    df = resolved(series)
    chg = C("value") - F.lag("value").over(W.Window.partitionBy(*KEY).orderBy("report_time"))
    df = df.withColumn("_chg", chg)
    g = df.groupBy(*KEY).agg(
        F.max_by("value", "report_time").alias("latest"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min_by(F.struct("value", "report_time"), F.struct(C("value"), C("report_time"))).alias("_mn"),
        F.max_by(F.struct("value", "report_time"), F.struct(C("value"), -F.unix_date("report_time"))).alias("_mx"),
        F.count_if(C("_chg") > 0).alias("ups"), F.count_if(C("_chg") < 0).alias("downs"))
    rng = C("_mx.value") - C("_mn.value")
    return g.select(*KEY, "latest", "mean", "std", C("_mn.value").alias("min"), C("_mn.report_time").alias("min_time"),
                    C("_mx.value").alias("max"), C("_mx.report_time").alias("max_time"),
                    F.when(rng != 0, 100.0 * (C("latest") - C("_mn.value")) / rng).alias("position"), "ups", "downs")


def series_regime(series: DataFrame, high: float = 5.0, elevated: float = 3.0, trailing: int = 12) -> DataFrame:
    df = resolved(series)
    w = W.Window.partitionBy(*KEY).orderBy("report_time")
    prior = w.rowsBetween(-trailing, -1)
    df = df.withColumns({
        "previous": F.lag("value").over(w),
        "trailing_mean": F.when(F.count("value").over(prior) == trailing, F.avg("value").over(prior)),
        "_rn": F.row_number().over(W.Window.partitionBy(*KEY).orderBy(C("report_time").desc())),
    })
    last = df.filter("_rn = 1").withColumn("latest", C("value"))
    level = F.when(C("unit") == "%", F.when(C("latest") > high, "high").when(C("latest") > elevated, "elevated")
                   .otherwise("normal"))
    vs_mean = (F.when(C("trailing_mean").isNull(), None).when(C("latest") > C("trailing_mean"), "above")
               .when(C("latest") < C("trailing_mean"), "below").otherwise("equal"))
    vs_prev = (F.when(C("previous").isNull(), None).when(C("latest") > C("previous"), "up")
               .when(C("latest") < C("previous"), "down").otherwise("flat"))
    return last.select(*KEY, "latest", "previous", "trailing_mean", level.alias("level_label"),
                       vs_mean.alias("vs_mean"), vs_prev.alias("vs_previous"))
