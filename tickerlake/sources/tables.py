"""Typed scans of the market tables.

``read_table`` loads one table from a folder of Parquet files (or CSV/JSON),
checks its schema at the boundary and turns NaN prices into nulls, so that no
operator downstream ever compares against NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import TABLES, check_schema

PRICE_COLUMNS = ("open", "high", "low", "close")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               rename: dict[str, str] | None = None) -> DataFrame:
    """Scan table ``name`` under ``root``, rename source columns, and check its schema."""
    if fmt == "parquet":
        df = spark.read.parquet(table_path(root, name))
    else:
        schema = TABLES.get(name)
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.schema(schema).load(f"{root.rstrip('/')}/{name}.{fmt}") if schema else reader.load(
            f"{root.rstrip('/')}/{name}.{fmt}")
    if rename:
        df = df.withColumnsRenamed(rename)
    if name in TABLES and name != "statements":
        check_schema(df, TABLES[name])
    elif name == "statements":
        check_schema(df, TABLES["statements"])
    if name in ("bars", "index_bars", "derivative_bars"):
        df = df.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})
    return df


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` with lenient casts; unparseable values become null."""
    cols = []
    have = set(df.columns)
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name)
                        if not isinstance(f.dataType, (T.ArrayType, T.StructType)) else F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored bars from a Parquet or CSV folder: typed, ``time`` as a date, NaN prices as null."""
    from tickerlake.schemas import BARS
    reader = spark.read.schema(BARS)
    df = reader.option("header", "true").csv(path) if fmt == "csv" else reader.parquet(path)
    return df.withColumn("time", F.to_date("time")).withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                order_by: list[str] | None = None) -> None:
    """Write ``df`` split by ``partition_by`` (only the partitions present are replaced), in ``order_by`` order.

    Tasks take ranges of the partition columns and the order, so each writes
    few files and a large partition is shared among many; CSV gets a header row.
    """
    keys = [*(partition_by or []), *(order_by or [])]
    out = df.repartitionByRange(*keys) if partition_by else df
    if keys:
        out = out.sortWithinPartitions(*keys)
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", "true")
    w.format(fmt).save(path)


def merge_table(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(stored rows plus incoming rows whose keys are not stored yet, the new keys).

    An anti-join on the keys: stored rows are never replaced; repeated
    incoming rows of one new key all stay (de-duplicate before if needed).
    """
    fresh = incoming.join(stored.select(*keys).distinct(), keys, "left_anti")
    return stored.unionByName(fresh, allowMissingColumns=True), fresh.select(*keys).distinct()


def to_wide(df: DataFrame, keys: list[str], column: str, value: str, values: list | None = None) -> DataFrame:
    """One column per distinct ``column`` value holding ``value`` (first non-null per key), one row per ``keys``."""
    return df.groupBy(*keys).pivot(column, values).agg(F.first(value, ignorenulls=True))
