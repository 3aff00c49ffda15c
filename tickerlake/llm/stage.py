"""Written intermediate tables and other small helpers that the corpus operations share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then read files that outlive any executor, and see the same
    rows however often they run.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """A 64-bit key of a text; with doc_id it tells apart rows that repeat a doc_id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


SLOTS = 1 << 20


def near(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among the ``key`` values of ``wanted``.

    Keys are compared by one of ``SLOTS`` slots, so what is broadcast never
    exceeds that many numbers.  A join on the key itself must follow; it then
    shuffles few of the long rows that would not match.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    slots = wanted.select(slot.alias("slot")).distinct()
    return rows.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").drop("slot")
