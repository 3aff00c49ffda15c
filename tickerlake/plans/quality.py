"""Data-quality jobs over the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import quality as Q
from tickerlake.plans import common as C
from tickerlake.schemas import BARS
from tickerlake.session import run_folder
from tickerlake.sources.tables import with_schema


def fill_missing(spark: SparkSession, root: str, method: str = "ffill") -> DataFrame:
    return Q.fill_missing(C.merged(spark, root), method)


def iqr_filter(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    return Q.iqr_filter(C.merged(spark, root), k)


def zscore_outliers(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    return Q.zscore_outliers(C.merged(spark, root), threshold)


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    raw = C.bars(spark, root)
    return Q.validate_bars(raw, C.merged(spark, root))


def quarantine_split(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Flag merged bars; accepted and rejected rows are also written to two tables."""
    flagged = Q.quarantine_split(C.merged(spark, root))
    if write:
        folder = run_folder(spark, "quarantine")
        flagged.write.mode("overwrite").parquet(f"{folder}/flagged")
        flagged = spark.read.parquet(f"{folder}/flagged")
        flagged.filter("accepted").write.mode("overwrite").parquet(f"{folder}/accepted")
        flagged.filter("not accepted").write.mode("overwrite").parquet(f"{folder}/rejected")
    return flagged.select("symbol", "time", "accepted", "reasons")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Check the bar table and two batches derived from it against the canonical bar schema.

    Batches: the table as read (safe), the table with an added column
    (warning) and the table with ``open`` missing and ``volume`` retyped to
    text (breaking).  One row per batch: its verdict, the problems found, its
    row count and the number of values that fail a cast to the baseline type.
    Breaking batches are written aside instead of being accepted.
    """
    bars = C.bars(spark, root)
    batches = {
        "as_read": bars,
        "added_column": bars.withColumn("value", F.col("close") * F.col("volume")),
        "retyped": bars.drop("open").withColumn("volume", F.concat(F.col("volume").cast("string"), F.lit(""))),
    }
    folder = run_folder(spark, "schema_drift")
    out = None
    for name, df in batches.items():
        verdict = Q.schema_drift(df.schema, BARS)
        common = [f for f in BARS.fields if f.name in df.columns]
        failed = sum((F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
                      for f in common), F.lit(0))
        detail = "; ".join(verdict["problems"] + [f"added column {a}" for a in verdict["added"]])
        row = df.agg(F.count("*").alias("rows"), failed.cast("long").alias("failed_casts")).select(
            F.lit(name).alias("batch"), F.lit(verdict["status"]).alias("status"), F.lit(detail).alias("detail"),
            "rows", "failed_casts")
        if verdict["status"] == "breaking":
            with_schema(df, BARS).write.mode("overwrite").parquet(f"{folder}/set_aside/{name}")
        out = row if out is None else out.unionByName(row)
    return out


def gap_audit(spark: SparkSession, root: str, index_code: str = "XALLIDX", as_of: str = "2025-12-31") -> DataFrame:
    cal = C.table(spark, root, "index_bars").filter(F.col("index_code") == index_code).select("time")
    return Q.gap_audit(C.merged(spark, root), cal, as_of)


def restatement_check(spark: SparkSession, root: str, tolerance: float = 1e-9) -> DataFrame:
    return Q.restatement_check(C.bars(spark, root), tolerance)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the raw bar table (NaN kept as a value); the per-symbol side table is written."""
    raw = spark.read.parquet(f"{root.rstrip('/')}/bars.parquet")
    folder = run_folder(spark, "profile")
    Q.symbol_catalog(raw).write.mode("overwrite").parquet(f"{folder}/symbols")
    return Q.profile_table(raw)
