"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and
returns a DataFrame that is written and read again as the next one's ``docs``,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.decontaminate import drop_contaminated
from tickerlake.llm.exact import drop_copies
from tickerlake.llm.jobs import default_vocabulary
from tickerlake.llm.language import drop_unidentified
from tickerlake.llm.near_copies import drop_near_copies
from tickerlake.llm.packing import pack
from tickerlake.llm.stage import read, staged


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the corpus's languages."""
    return drop_unidentified(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return pack(docs, default_vocabulary())


STAGES = [
    ("identified", identified),
    ("distinct texts", distinct_texts),
    ("distinct content", distinct_content),
    ("free of benchmarks", free_of_benchmarks),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
