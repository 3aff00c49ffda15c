"""Exact de-duplication by composable polynomial fingerprints.

A text's fingerprint is its bytes read as the digits of a number in a fixed
base, modulo two primes.  Chunks are hashed independently of each other and
combined by shifting each hash by the length of what follows it, so a huge
document costs no more memory than one chunk.  Texts with equal fingerprints
are then compared chunk by chunk; documents whose fingerprint turns out to be
shared by different texts are told apart by the SHA-256 of their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stage import staged, text_key

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
CHUNK = 1 << 15
PRINT = ["n_bytes", "high", "low"]
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"


def normalised(text: bytes) -> bytes:
    """Every run of ASCII white space becomes one space."""
    out = b" ".join(text.split())
    if text[:1] and text[0] in WHITE:
        out = b" " + out
    if out != b" " and text[-1:] and text[-1] in WHITE:
        out += b" "
    return out


class Fingerprint:
    """Polynomial hashes modulo one prime, with the powers of the base that a chunk needs."""

    def __init__(self, prime: int, base: int = BASE, chunk: int = CHUNK) -> None:
        self.prime, self.base, self.chunk = prime, base, chunk
        powers = [1]
        for _ in range(chunk - 1):
            powers.append(powers[-1] * base % prime)
        self.powers = np.array(powers[::-1], np.int64)

    def of_chunk(self, data: np.ndarray) -> int:
        """Hash of at most one chunk of bytes; each counts one more than its value, so leading zeros matter."""
        return int((data.astype(np.int64) + 1) @ self.powers[self.chunk - len(data):]) % self.prime

    def combine(self, left: int, right: int, right_length: int) -> int:
        """Hash of two adjoining stretches of bytes from the hash of each and the length of the second."""
        return (left * pow(self.base, right_length, self.prime) + right) % self.prime

    def of(self, text: bytes) -> int:
        data, total = np.frombuffer(text, np.uint8), 0
        for at in range(0, len(data), self.chunk):
            part = data[at:at + self.chunk]
            total = self.combine(total, self.of_chunk(part), len(part))
        return total


def fingerprints(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per document: its keys, a row number of its own, the length, fingerprint and SHA-256 of its normalised text."""
    schema = "doc_id long, text_key long, row long, n_bytes long, high long, low long, text_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = (Fingerprint(p) for p in primes)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column(2):
                data = normalised((text.as_py() or "").encode())
                out.append((len(data), high.of(data), low.of(data), hashlib.sha256(data).hexdigest()))
            rows = pa.array(range(row, row + len(out)), pa.int64())
            row += len(out)
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), rows, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "text_key", "row", "n_bytes", "high", "low", "text_sha256"])

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    return keyed.mapInArrow(run, schema)


def differing_fingerprints(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The fingerprints (n_bytes, high, low) that texts with different bytes share.

    The texts behind every repeated fingerprint are cut into chunks, and the
    smallest chunk at each position is compared with the largest.  Both are
    combined before the shuffle, so any number of copies takes one pass.
    """
    same = marks.groupBy(*PRINT).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    several = marks.join(same, PRINT, "left_semi").select(
        F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key", *PRINT).distinct()
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), text_key().alias("text_key"), "text")
    texts = texts.join(several, ["id", "text_key"]).withColumn(
        "text", F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length("text"), F.lit(1)), F.lit(CHUNK))
    chunks = texts.select(*PRINT, F.col("text").cast("binary").alias("data"), F.explode(starts).alias("at")).select(
        *PRINT, "at", F.substring(F.col("data"), F.col("at"), F.lit(CHUNK)).alias("chunk"))
    ends = chunks.groupBy(*PRINT, "at").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
    return ends.filter("least <> most").select(*PRINT).distinct()


def exact_copies(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256 of its normalised text.

    Texts are equal when they are the same after every run of ASCII white
    space becomes one space; a null text is empty.  The smallest doc_id of a
    group stays.  Of rows that repeat both doc_id and text, one stays; a row
    without doc_id stays only if its group has no row with one.  Other columns
    are ignored; an empty table gives an empty result.
    """
    marks = staged(fingerprints(docs, primes), "fingerprints")
    differing = staged(differing_fingerprints(docs, marks), "differing")
    marks = marks.withColumn("text_class", F.lit(""))
    if not differing.isEmpty():
        split = differing.withColumn("split", F.lit(True))
        marks = marks.join(split, PRINT, "left").withColumn(
            "text_class", F.when(F.col("split"), F.col("text_sha256")).otherwise("")).drop("split")
    key = [*PRINT, "text_class"]
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = marks.groupBy(*key).agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return marks.join(groups, key).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "text_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they were."""
    kept = exact_copies(docs).filter("kept").select(F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key")
    rows = docs.select(F.struct("*").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                       text_key().alias("text_key"))
    return rows.join(kept, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("document.*")
