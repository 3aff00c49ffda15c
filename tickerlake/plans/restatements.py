"""Jobs that keep the stored bar table right when fetches correct or restate earlier bars.

Both take the folder to work in: a run on the same folder continues what an
earlier one left, and changes nothing when there is no new fetch.  Without one
they work in a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.restatements import rebased_history, rescaled_symbols, with_changes
from tickerlake.plans import common as C
from tickerlake.session import run_folder
from tickerlake.sources.bars import BAR_COLUMNS, latest_per_key
from tickerlake.sources.versions import content_mark, enter_version, last_version, new_path


def _in_order(bars: DataFrame) -> DataFrame:
    return bars.repartitionByRange("symbol", "time").sortWithinPartitions("symbol", "time")


def rebase_restated_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring every symbol's stored bars to the price basis of its latest fetch, and list the symbols that were rescaled."""
    folder = folder or run_folder(spark, "rebased_bars")
    bars = C.bars(spark, root).select(*BAR_COLUMNS, "fetched_at")
    mark, last = content_mark(bars), last_version(spark, folder)
    if last is None or last["mark"] != mark:
        path = new_path(folder)
        _in_order(rebased_history(bars)).write.parquet(f"{path}/bars")
        rescaled_symbols(spark.read.parquet(f"{path}/bars")).write.parquet(f"{path}/rescaled")
        last = enter_version(spark, folder, path, mark)
    rescaled = f"{last['path']}/rescaled"
    print(f"rebased bars: {spark.read.parquet(rescaled).count()} symbols rescaled, listed in {rescaled}")
    return spark.read.parquet(f"{last['path']}/bars")


LOG = "fetch_date date, symbols long, bars long, added long, corrected long, unchanged long, stored_bars long, last_session date"


def replay_fetches(spark: SparkSession, root: str, folder: str | None = None, together: int = 10) -> DataFrame:
    """Apply all fetches in the order of their dates to the stored bar table, and log what each date changed.

    ``together`` dates at a time are applied in one pass and make one version of
    the table and the log, so a stopped run goes on with the first date that is in none.
    """
    folder = folder or run_folder(spark, "replayed_fetches")
    bars = C.bars(spark, root).select(*BAR_COLUMNS, "fetched_at").withColumn(
        "fetch_date", F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int")))
    dates = [r["fetch_date"] for r in bars.select("fetch_date").distinct().orderBy("fetch_date").collect()]
    last = last_version(spark, folder)
    dates = [d for d in dates if last is None or str(d) > last["mark"]]
    for at in range(0, len(dates), together):
        part = dates[at:at + together]
        stored = spark.read.parquet(f"{last['path']}/bars") if last else None
        log = spark.read.parquet(f"{last['path']}/log") if last else spark.createDataFrame([], LOG)
        fetched = latest_per_key(bars.filter(F.col("fetch_date").between(part[0], part[-1])), ["symbol", "time", "fetch_date"])
        changed, path = with_changes(stored, fetched), new_path(folder)
        changed.write.parquet(f"{path}/changes")
        changed = spark.read.schema(changed.schema).parquet(f"{path}/changes")
        _in_order(changed.filter("last").select(*BAR_COLUMNS, "fetched_at")).write.parquet(f"{path}/bars")
        counts = changed.filter("fetch_date is not null").groupBy("fetch_date").agg(
            F.count_distinct("symbol").alias("symbols"), F.count("*").alias("bars"),
            *(F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "corrected", "unchanged")), F.max("time").alias("latest"))
        before = log.orderBy(F.desc("fetch_date")).first()
        total, latest = (before["stored_bars"], before["last_session"]) if before else (0, None)
        entries = []
        for row in counts.orderBy("fetch_date").collect():
            total, latest = total + row["added"], max(row["latest"], latest or row["latest"])
            entries.append((*row[:6], total, latest))
        log.unionByName(spark.createDataFrame(entries, LOG)).coalesce(1).write.parquet(f"{path}/log")
        last = enter_version(spark, folder, path, str(part[-1]))
    return spark.read.parquet(f"{last['path']}/log") if last else spark.createDataFrame([], LOG)
