"""Stream sinks with exactly-once restart, and the views that read them back.

Three sink shapes:

* ``run_files``: the built-in Parquet file sink (append).  Its commit log under
  the checkpoint makes a restarted query neither lose nor repeat a batch.
* ``run_changelog``: for update-mode aggregations.  Each micro-batch's
  changed rows are written into their own ``_batch=<id>`` partition with a
  dynamic partition overwrite, so a batch re-run after a failure replaces
  its own output.  ``latest`` reads the newest version of every key.
* Versioned snapshots (``snapshot_view``): stateful per-symbol operators emit,
  on every call, all rows of the symbol's still-open region together with a
  header row holding ``(_version, _horizon)``; a later snapshot supersedes
  earlier rows whose key is at or after its horizon.  Finalised rows leave the
  open region and survive.  The view is exact after any number of batches,
  without waiting for a watermark to close the last windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

C = F.col


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def run_files(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
              available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append the stream to Parquet files under ``path``; with ``available_now`` run to the end of input."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.outputMode("append").start()
    return _finish(q) if available_now else q


def run_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call ``write`` with every micro-batch's rows and number; with ``available_now`` run to the end of input."""
    w = (df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    return _finish(q) if available_now else q


def run_changelog(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``path/_batch=<id>`` (idempotent per batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(path))

    return run_batches(df, write, checkpoint, available_now)


def latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest version of every key in a changelog folder (empty with no batches)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), C("_batch")).alias("_v"))
            .select(*keys, *[C("_v")[c].alias(c) for c in values]))


HEADER_KEY = -1


def snapshot_view(log: DataFrame, group: str, key: str) -> DataFrame:
    """Rows of a versioned-snapshot log that no later snapshot of their group supersedes.

    Header rows (``key`` = ``HEADER_KEY``) carry ``_version`` and ``_horizon``;
    a row of version ``v`` survives when every header of a later version has a
    horizon after the row's key.
    """
    headers = log.filter(C(key) == HEADER_KEY).select(group, "_version", "_horizon")
    later = Window.partitionBy(group).orderBy(C("_version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    cover = headers.withColumn("_next_horizon", F.min("_horizon").over(later)).select(group, "_version", "_next_horizon")
    rows = log.filter(C(key) != HEADER_KEY).join(cover, [group, "_version"], "left")
    kept = rows.filter(C("_next_horizon").isNull() | (C(key) < C("_next_horizon")))
    return kept.drop("_version", "_horizon", "_next_horizon")


def count_rows(df: DataFrame, counts: dict[str, Column], path: str, checkpoint: str, available_now: bool = True) -> dict[str, int]:
    """Store the given counts of every micro-batch, and return their sums over all batches so far, earlier runs included."""
    run_changelog(df.groupBy().agg(*(F.count_if(c).alias(name) for name, c in counts.items())), path, checkpoint, available_now)
    last = df.sparkSession.read.parquet(path).orderBy(C("_batch").desc()).first()
    return {name: int(last[name]) if last else 0 for name in counts}
