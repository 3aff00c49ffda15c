"""Streaming breadth: keep the per-session breadth table current as fetched bars arrive.

A bar changes the averages of its own session and of the symbol's 199 bars after
it, and nothing else.  Each micro-batch therefore

1. stores its newest fetch of every universe bar, by year;
2. reads back the bars of its symbols, as far as the averages at its first bar
   reach, and compares the flags of the bars it can change with those before it;
3. stores the differences per session.

The breadth table is the sum of all differences.  Every batch writes to folders
of its own and reads only those of earlier ones, so a batch that runs again after
a restart replaces itself and no fetch is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import windows as W
from tickerlake.operators import breadth as B
from tickerlake.sources.bars import latest_per_key
from tickerlake.sources.tables import nan_to_null
from tickerlake.sources.versions import read_if_written

C = F.col
REACH = max(B.MA_LENGTHS) - 1
COUNTS = ["total_stocks", *(f"valid_ma{n}" for n in B.MA_LENGTHS), *(f"gt_ma{n}" for n in B.MA_LENGTHS)]


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    stored = read_if_written(spark, path)
    return None if stored is None else stored.filter(C("_batch") < batch_id)


def _store(rows: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    rows.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *by, "_batch").parquet(path)


def first_year(counts: DataFrame, rows: DataFrame) -> int:
    """The first year that holds a bar of ``rows`` or one of the ``REACH`` bars before a symbol's earliest bar there.

    ``counts`` holds how many bars of each symbol were added to each year.
    """
    starts = rows.groupBy("symbol").agg(F.year(F.min("time")).alias("_start"))
    years = counts.groupBy("symbol", "year").agg(F.sum("bars").alias("bars")).join(starts, "symbol").filter(C("year") <= C("_start"))
    between = F.sum(F.when(C("year") < C("_start"), C("bars")).otherwise(0)).over(
        Window.partitionBy("symbol").orderBy(C("year").desc()).rowsBetween(Window.unboundedPreceding, -1))
    reached = years.withColumn("_between", F.coalesce(between, F.lit(0))).filter(C("_between") < REACH).select("year")
    return reached.union(starts.select("_start")).agg(F.coalesce(F.min("year"), F.lit(0))).first()[0]


def changed_counts(before: DataFrame, after: DataFrame, batch_id: int) -> DataFrame:
    """What a batch adds to each session's counts.

    ``before`` and ``after`` are the bars of the batch's symbols without and with
    it, one row per (symbol, time); ``after`` tells by ``_batch`` which came with it.
    """
    touched = C("_batch") == batch_id
    until = F.coalesce(F.lead("time", REACH).over(W.ordered()), F.lit("9999-12-31").cast("date"))
    spans = after.withColumn("_until", until).filter(touched).groupBy("symbol").agg(
        F.min("time").alias("_from"), F.max("_until").alias("_until"))
    both = [W.with_exact_windows(bars, "close", B.MA_LENGTHS).withColumn("_sign", F.lit(sign)) for bars, sign in ((after, 1), (before, -1))]
    rows = both[0].unionByName(both[1]).join(spans, "symbol").filter(C("time").between(C("_from"), C("_until")))
    kinds = {"total_stocks": F.lit(True)} | {f"valid_ma{n}": C(f"ma{n}").isNotNull() for n in B.MA_LENGTHS} | {
        f"gt_ma{n}": C(f"above{n}") for n in B.MA_LENGTHS}
    return rows.groupBy("time").agg(*(F.sum(F.when(kind, C("_sign")).otherwise(0)).alias(name) for name, kind in kinds.items()))


def breadth_stream(bars: DataFrame, universe: DataFrame, folder: str, available_now: bool = True) -> DataFrame:
    """Run the stream to the end of its input and return the breadth table, as ``current_breadth`` does at any time."""
    keep = universe.select("symbol").distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = latest_per_key(batch.join(keep, "symbol", "left_semi").withColumn("close", nan_to_null("close")), ["symbol", "time"])
        rows = rows.select("symbol", "time", "close", "fetched_at", F.year("time").alias("year"))
        _store(rows, f"{folder}/bars", batch_id, ("year",))
        stored = read_if_written(spark, f"{folder}/bars")
        if stored is None:
            return
        own = stored.filter(C("_batch") == batch_id)
        counts = _earlier(spark, f"{folder}/counts", batch_id)
        start = 0 if counts is None else first_year(counts, own)
        near = stored.filter((C("_batch") <= batch_id) & (C("year") >= start)).join(own.select("symbol").distinct(), "symbol", "left_semi")
        near = near.persist()
        try:
            # Of two fetches with the same time the one stored first stays, and its batch with it.
            before, after = (latest_per_key(df, ["symbol", "time"], tie=["_batch"]) for df in (near.filter(C("_batch") < batch_id), near))
            _store(changed_counts(before, after, batch_id), f"{folder}/changes", batch_id)
            added = after.select("symbol", "year", F.lit(1).alias("bars")).unionByName(before.select("symbol", "year", F.lit(-1).alias("bars")))
            _store(added.groupBy("symbol", "year").agg(F.sum("bars").alias("bars")).filter("bars <> 0"), f"{folder}/counts", batch_id)
        finally:
            near.unpersist()

    w = bars.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
    if available_now:
        q.awaitTermination()
    return current_breadth(bars.sparkSession, folder)


def current_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """The breadth table after all batches stored under ``folder``: one row per session."""
    changes = read_if_written(spark, f"{folder}/changes")
    if changes is None:
        changes = spark.createDataFrame([], ", ".join(["time date", *(f"{c} long" for c in COUNTS)]))
    counts = changes.groupBy("time").agg(*(F.sum(c).alias(c) for c in COUNTS)).filter("total_stocks > 0")
    return B.with_percentages(counts).select("time", *COUNTS, *(f"pct_ma{n}" for n in B.MA_LENGTHS))
