"""Stream sources and the trade-stream preparation shared by the streaming jobs.

A table, one Parquet file or a folder of part files, is read as a file stream:
every file that lands in it becomes input, oldest first.  The stored
tables keep rows in arrival order, so a stream over them replays the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import TABLES
from tickerlake.sources.tables import table_path

C = F.col

LATENESS = "10 minutes"


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of table ``name`` under ``root``, stored as one file or as a folder of part files.

    The path is given as a pattern that only the table matches, because Spark
    takes a plain path for a folder.
    """
    reader = spark.readStream.schema(schema or TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def is_late(limit: str = LATENESS) -> Column:
    """A trade received more than ``limit`` after its match time."""
    return C("received_at") > C("time") + F.expr(f"INTERVAL {limit}")


def market_session_date(ts: Column, offset_hours: int = 7) -> Column:
    """Calendar date of an instant at the market's fixed UTC offset (session-zone independent)."""
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3600 * 1_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
