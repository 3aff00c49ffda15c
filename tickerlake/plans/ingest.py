"""Weekly ingest jobs: merge a new fetch into the stored bar table, then report breadth.

The stored table and the new fetch are both taken from the ``bars`` table and
told apart by a fetch-time cut: rows fetched before ``cut`` are the stored
table, later rows the new fetch.  Each run writes into its own folder under
the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import breadth as B
from tickerlake.plans import common as C
from tickerlake.session import run_folder
from tickerlake.sources import bars as SB
from tickerlake.sources.tables import nan_to_null, table_path


def _split(spark: SparkSession, root: str, cut: str) -> tuple[DataFrame, DataFrame]:
    bars = spark.read.parquet(table_path(root, "bars")).withColumn("close", nan_to_null("close"))
    cut_ts = F.lit(cut).cast("timestamp")
    return bars.filter(F.col("fetched_at") < cut_ts), bars.filter(F.col("fetched_at") >= cut_ts)


def bars_incremental_refresh(spark: SparkSession, root: str, cut: str = "2025-07-02T00:00:00Z",
                             default_start: str = "2020-06-25") -> DataFrame:
    """Refresh a year-partitioned bar table from the new fetch and return the refreshed table."""
    stored, incoming = _split(spark, root, cut)
    folder = run_folder(spark, "bars_refresh")
    table_path, staging = f"{folder}/table", f"{folder}/staging"
    SB.write_bars(SB.merged_bars(stored, keep_fetched=True).select(*SB.BAR_COLUMNS, "fetched_at"), table_path)
    stored_table = spark.read.parquet(table_path).drop("year")
    result = SB.refresh_bar_table(spark, table_path, stored_table, incoming, C.universe(spark, root),
                                  default_start, staging)
    print(f"bars refresh: re-read from {result['start_date']}, rebuilt years {result['years']}")
    return spark.read.parquet(table_path).select(*SB.BAR_COLUMNS, "fetched_at")


def weekly_breadth_build(spark: SparkSession, root: str, cut: str = "2025-07-02T00:00:00Z",
                         report_start: str = "2021-06-25", index_code: str = "XALLIDX",
                         default_start: str = "2020-06-25") -> DataFrame:
    """Merge the new fetch into the stored bars, write the panel, and report breadth beside the index.

    The merged panel is written to a staged folder in (symbol, time) order and
    read back, so the report's lineage starts at the written table.  The three
    report views (all averages, 10+20, 50+200) are written next to it.
    """
    listing = C.table(spark, root, "listing")
    universe = B.universe_filter(listing)
    stored, incoming = _split(spark, root, cut)
    start = SB.incremental_start(stored, default_start).first()["start_date"]
    new_rows = incoming.filter(F.col("time") >= F.lit(start))
    panel = SB.merged_bars(B.in_universe(stored.unionByName(new_rows), universe))
    folder = run_folder(spark, "weekly_breadth")
    SB.write_bars(panel.select(*SB.BAR_COLUMNS), f"{folder}/bars", partition_by="year")
    stored_panel = spark.read.parquet(f"{folder}/bars").drop("year")
    breadth = B.market_breadth(stored_panel)
    joined = B.breadth_with_index(breadth, C.index_close(spark, root, index_code))
    report = joined.filter(F.col("time") >= F.lit(report_start).cast("date"))
    report.write.mode("overwrite").parquet(f"{folder}/report")
    out = spark.read.parquet(f"{folder}/report")
    for name, view in B.report_views(out.select("time", "index_close", *[f"pct_ma{n}" for n in B.MA_LENGTHS])).items():
        if name != "all":
            view.write.mode("overwrite").parquet(f"{folder}/report_{name}")
    return out.orderBy("time")
