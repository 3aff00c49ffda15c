"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams in order
of frequency.  A document's own list is compared with each profile by the
out-of-place distance: how many places each of its n-grams is away from its
place in the profile, a missing one counting as a full list's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LENGTH = 400
SAMPLE_PER_LANGUAGE = 2000
SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _slices(text: str) -> Iterator[str]:
    at = 0
    while at < len(text):
        end = at + SLICE
        if end < len(text) and (space := text.rfind(" ", at + 1, end)) > 0:
            end = space
        yield text[at:end]
        at = end


def _count(text: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    pairs = points[:-1] | points[1:] << np.uint64(21)
    triples = pairs[:-1] | points[2:] << np.uint64(42)
    codes = np.concatenate([points[points != 0], pairs[pairs != 0], triples[points[1:-1] != 0]])
    return np.unique(codes, return_counts=True)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter 1- to 3-grams of a text; a word's edges count as one blank each."""
    parts = [_count(part) for part in _slices(text or "")]
    if len(parts) == 1:
        return parts[0]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def ranked(codes: np.ndarray, counts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The ``length`` most frequent codes, most frequent first, ties by code."""
    if len(codes) > length:
        least = np.partition(counts, -length)[-length]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:length]


class Profiles:
    """The ranks of every language's most frequent n-grams, ready to compare texts with."""

    def __init__(self, lists: dict[str, list[int]], length: int = LENGTH) -> None:
        self.languages, self.length = sorted(lists), length
        self.codes = np.array(sorted({c for codes in lists.values() for c in codes}), np.uint64)
        self.ranks = np.full((len(self.codes) + 1, len(lists)), -1, np.int64)
        for k, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.codes, np.array(lists[language], np.uint64)), k] = np.arange(len(lists[language]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the closeness (1: the same order, 0: nothing shared)."""
        own = ranked(*ngrams(text), self.length)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        place = np.searchsorted(self.codes, own)
        found = place < len(self.codes)
        found[found] = self.codes[place[found]] == own[found]
        ranks = self.ranks[np.where(found, place, -1)]
        away = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = away.sum(axis=0) / (self.length * len(own))
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best])


def learn_profiles(docs: DataFrame, use: Column, length: int = LENGTH, per_language: int = SAMPLE_PER_LANGUAGE) -> Profiles:
    """Profiles from the rows of ``docs`` that ``use`` marks and whose lang is not null.

    About ``per_language`` documents of each language are read, chosen by a
    hash of doc_id; their n-grams are counted where they lie and added up.  The
    share to read of each language is broadcast, like the profiles later: a few
    numbers per language, so that no text moves.
    """
    rows = docs.filter(use & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    sizes = F.broadcast(rows.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share")))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(sizes, "lang").filter(chance < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(language, []).append(text or "")
            for language, own in texts.items():
                codes, counts = ngrams(" ".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes.view(np.int64)),
                                                  pa.array(counts.astype(np.int64))], names=["lang", "code", "n"])

    total = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = total.withColumn("place", place).filter(F.col("place") <= length).orderBy("lang", "place").collect()
    lists: dict[str, list[int]] = {}
    for row in top:
        lists.setdefault(row["lang"], []).append(row["code"])
    return Profiles(lists, length)


def identify(docs: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred and score, the closeness to that language.

    A null text or one without letters, and every text when nothing was
    learned, is ``und`` with score 0.  Languages equally close go by name.
    Nothing but the text is looked at.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(profiles)
    wanted = docs.select(*keep, F.col("text").alias("text to compare"))
    schema = wanted.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.closest(text.as_py()) for text in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[f.name for f in schema])

    return wanted.mapInArrow(predict, schema)


def drop_unidentified(docs: DataFrame, least: float = 0.2) -> DataFrame:
    """``docs`` without those that have no letters or resemble no language among their own lang values.

    Clean text comes to a closeness of 0.4 and more; text in a script or
    language that none of the profiles knows stays near 0.
    """
    profiles = learn_profiles(docs, F.lit(True))
    rows = docs.select(F.struct("*").alias("document"), "text")
    good = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)
    return identify(rows, profiles, ["document"]).filter(good).select("document.*")
