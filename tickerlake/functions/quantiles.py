"""Exact quantiles per group without gathering a group into one task.

Spark's exact ``percentile`` aggregate buffers every distinct value of a group
in one task, which fails when one group holds a large share of the data.
Here equal values are counted first, so a value shared by most rows is one row.
The counts are range-partitioned and sorted on (group, value), so a hot group
spreads over many partitions.  A small table of per-partition totals tells which
partition holds each wanted rank; only there are ranks compared, and the two
values around each quantile are interpolated linearly (the numpy and Spark
``percentile`` convention).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

C = F.col


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """One row per group: ``n`` and one column per named probability."""
    spark = df.sparkSession
    from tickerlake.session import checkpoint_root
    checkpoint_root(spark)
    vals = df.select(C(group).alias("_g"), C(value).cast("double").alias("_v")).filter(C("_v").isNotNull())
    vals = vals.groupBy("_g", "_v").agg(F.count("*").alias("_times"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = vals.repartitionByRange(parts, "_g", "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    blocks = counted.groupBy("_g", "_pid").agg(F.sum("_times").alias("_cnt"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({"_off": F.coalesce(F.sum("_cnt").over(before), F.lit(0)),
                                 "_n": F.sum("_cnt").over(Window.partitionBy("_g"))})
    targets = blocks.select("_g", "_n").distinct()
    probe = []
    for name, p in probs.items():
        h = (C("_n") - 1) * F.lit(p)
        probe.append(F.struct(F.lit(name).alias("q"), h.alias("h"), F.floor(h).alias("lo"), F.ceil(h).alias("hi")))
    targets = targets.select("_g", "_n", F.explode(F.array(*probe)).alias("t")).select("_g", "_n", "t.*")
    need = targets.select("_g", C("lo").alias("_rank")).union(targets.select("_g", "hi")).distinct()
    need = need.join(blocks, "_g").filter((C("_rank") >= C("_off")) & (C("_rank") < C("_off") + C("_cnt")))
    upto = Window.partitionBy("_g", "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    rows = counted.withColumn("_upto", F.sum("_times").over(upto)).join(need.select("_g", "_pid", "_off", "_rank"), ["_g", "_pid"])
    at = C("_rank") - C("_off")
    picked = rows.filter((at < C("_upto")) & (at >= C("_upto") - C("_times"))).select("_g", "_rank", "_v")
    lo = picked.withColumnsRenamed({"_rank": "lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_rank": "hi", "_v": "_vhi"})
    t = targets.join(lo, ["_g", "lo"]).join(hi, ["_g", "hi"])
    t = t.withColumn("_q", C("_vlo") + (C("h") - C("lo")) * (C("_vhi") - C("_vlo")))
    out = t.groupBy("_g", "_n").pivot("q", list(probs)).agg(F.first("_q"))
    return out.withColumnsRenamed({"_g": group, "_n": "n"})
