"""Daily bar panel: merge repeated fetches, upsert new fetches, persist.

The stored bar table keeps every fetch; the truth for a (symbol, session) is
the row with the latest ``fetched_at``.  Merging is written as a window
partitioned by (symbol, time) after an explicit hash partitioning on symbol,
so that every per-symbol window computed afterwards reuses the same exchange:
the whole breadth or indicator plan shuffles the bar table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.tables import write_table

BAR_COLUMNS = ["symbol", "time", "open", "high", "low", "close", "volume"]


def by_symbol(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Hash-partition on the symbol so later per-symbol windows need no further exchange."""
    return df.repartition(key)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "fetched_at", tie: list[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``order`` (ties broken by ``tie``)."""
    sort = [F.col(order).desc_nulls_last()] + [F.col(t) for t in (tie or [])]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def merged_bars(bars: DataFrame, keep_fetched: bool = False, partitioned: bool = True) -> DataFrame:
    """One row per (symbol, time): the latest fetch wins.  Rows equal in
    (symbol, time, fetched_at) are identical, so the choice among them does not matter."""
    src = by_symbol(bars) if partitioned else bars
    out = latest_per_key(src, ["symbol", "time"])
    return out if keep_fetched else out.drop("fetched_at")


def upsert_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored plus incoming rows, the newest fetch of each (symbol, time) winning.

    Idempotent: applying it again to its own output with no new rows changes nothing.
    """
    both = stored.unionByName(incoming, allowMissingColumns=True)
    return merged_bars(both, keep_fetched=True)


def incremental_start(stored: DataFrame, default_start: str, overlap_days: int = 7) -> DataFrame:
    """One row: the latest stored session minus ``overlap_days``, or ``default_start`` when empty."""
    return stored.agg(
        F.coalesce(F.date_sub(F.max("time"), overlap_days), F.lit(default_start).cast("date")).alias("start_date"))


def write_bars(df: DataFrame, path: str, partition_by: str | None = "year", fmt: str = "parquet") -> None:
    """Persist a bar panel in (symbol, time) order.

    With ``partition_by='year'`` a ``year`` folder column is derived and only the
    partitions present in ``df`` are replaced (dynamic partition overwrite).
    """
    out = df.withColumn("year", F.year("time")) if partition_by == "year" else df
    write_table(out, path, [partition_by] if partition_by else None, fmt, ["symbol", "time"])


def refresh_bar_table(spark, table_path: str, stored: DataFrame, incoming: DataFrame, universe: DataFrame,
                      default_start: str, staging_path: str, overlap_days: int = 7) -> dict:
    """Merge a new fetch into a bar table partitioned by year.

    The re-read start is the latest stored session minus ``overlap_days``; new
    rows before it, or of symbols outside ``universe``, are ignored.  Only the
    years that receive new rows are rebuilt: their merged rows are staged in
    ``staging_path`` first and then written over the table with dynamic
    partition overwrite, so the table being read is never overwritten in place.
    Returns the start date and the rebuilt years.
    """
    from tickerlake.operators.breadth import in_universe

    start = incremental_start(stored, default_start, overlap_days).first()["start_date"]
    kept = in_universe(incoming.filter(F.col("time") >= F.lit(start)), universe)
    years = sorted(r["y"] for r in kept.select(F.year("time").alias("y")).distinct().collect())
    if not years:
        return {"start_date": start, "years": []}
    touched = stored.filter(F.year("time").isin(years))
    merged = upsert_bars(touched.select(*BAR_COLUMNS, "fetched_at"), kept.select(*BAR_COLUMNS, "fetched_at"))
    write_bars(merged, staging_path, partition_by="year")
    write_bars(spark.read.parquet(staging_path), table_path, partition_by="year")
    return {"start_date": start, "years": years}
