"""The corpus queries: each takes the session and a folder of tables and returns its whole result.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id,
url, html) as Parquet.  Where a query learns something, the rows it may learn
from are told apart from held-out ones by a checksum of doc_id.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (decontaminate, exact, katz, language, licences, mixing, near_copies, packing, quality, search, toxicity,
                            warc)
from tickerlake.llm.stage import new_folder, read


def remainder(of: int, key: str = "doc_id") -> Column:
    """CRC-32 of a key's decimal text, modulo ``of``; 0 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % of, F.lit(0))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, white space aside, and which one of them stays."""
    return exact.exact_copies(read(spark, folder, "documents")).drop("text_key")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = read(spark, folder, "documents").withColumn("held_out", remainder(4) == 2)
    profiles = language.learn_profiles(docs, ~F.col("held_out"))
    return language.identify(docs, profiles, ["doc_id", "held_out"])


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = decontaminate.overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["after"] - span["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 %, and the one of each group that stays."""
    return near_copies.near_copies(read(spark, folder, "documents"), shingle=2, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), default_vocabulary())


def default_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels not held out."""
    scores = quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"), remainder(5) != 0)
    return scores.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return the ordered capture history."""
    archives = new_folder(spark, "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc.write_archives(read(spark, folder, "pages"), archives, F.lit(now))
    return warc.ordered_history(warc.read_archives(spark, archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels not held out."""
    scores = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), remainder(3) != 1)
    return scores.select("doc_id", (remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents and the family of its licence."""
    return licences.licence_notices(read(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a backoff model of the documents not held out."""
    scores = katz.score_texts(read(spark, folder, "documents"), remainder(7) != 2)
    return scores.withColumn("held_out", remainder(7) == 2)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn."""
    docs = read(spark, folder, "documents")
    mixed = mixing.mix(docs, mixing.cycled_weights(docs, (5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search.ranked(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
