"""Tables that are replaced as a whole, under a folder that runs share.

Every version is written to a path of its own and then entered in a small log.
Readers take the last version in the log, so they see the old table until the
new one is complete, and a run that is stopped half-way changes nothing.  Each
entry carries a mark of what the version was made from; a job that finds its own
mark there has nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in NOT_WRITTEN:
            return None
        raise


def last_version(spark: SparkSession, folder: str) -> Row | None:
    """(version, path, mark) of the newest complete version, or None."""
    log = read_if_written(spark, f"{folder}/versions")
    return None if log is None else log.orderBy(F.desc("version")).first()


def new_path(folder: str) -> str:
    """An unused path for the tables of the next version."""
    return f"{folder}/tables/{uuid.uuid4().hex}"


def enter_version(spark: SparkSession, folder: str, path: str, mark: str) -> Row:
    """Make the complete tables under ``path`` the newest version."""
    last = last_version(spark, folder)
    entry = Row(version=1 if last is None else last["version"] + 1, path=path, mark=mark)
    spark.createDataFrame([entry], "version long, path string, mark string").coalesce(1).write.parquet(
        f"{folder}/versions/entry={uuid.uuid4().hex}")
    return entry


def content_mark(df: DataFrame) -> str:
    """A mark that changes with the rows of ``df``, but not with their order."""
    found = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("total")).first()
    return f"{found['n']}:{found['total']}"
