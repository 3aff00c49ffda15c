"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins and has a table with one value per
bin; the most telling pairs of features have tables of their own.  Shallow
trees, fitted to one table at a time in turn, are added up into the tables, so
scoring a text is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stage import staged
from tickerlake.llm.words import split_words

SAMPLE = 20_000
BINS, PAIRS, ROUNDS, RATE = 32, 6, 120, 0.15
FEATURES = ("words", "word_length", "capitals", "digits", "full_stops", "marks", "signs", "line_breaks", "repeats", "distinct", "top_word")
#: The byte class of each byte: capitals, digits, full stops and commas, ! and ?, other ASCII signs, line breaks.
_CLASS = np.zeros(256, np.uint8)
_CLASS[33:127] = 5
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[44, 46]] = 3
_CLASS[[33, 63]] = 4
_CLASS[10] = 6


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, shares of its bytes or words except for the first two."""
    words = split_words(texts)
    n = words.counts
    ends = np.append(words.ends, 0)[np.minimum(words.first[1:] - 1, len(words.ends))] * (n > 0)
    heads = np.append(words.starts, 0)[np.minimum(words.first[:-1], len(words.starts))] * (n > 0)
    size = np.maximum(ends - heads, 1)
    kinds = _CLASS[words.data]
    out = [np.log1p(n), size / np.maximum(n, 1)]
    for kind in range(1, 7):
        running = np.append(0, np.cumsum(kinds == kind))
        out.append((running[ends] - running[heads]) / size)
    again = np.append(0, np.cumsum(np.append(False, words.keys[1:] == words.keys[:-1])))
    out.append((again[words.first[1:]] - again[np.minimum(words.first[:-1] + 1, words.first[1:])]) / np.maximum(n, 1))
    distinct, top = np.zeros(len(n)), np.zeros(len(n))
    for k in np.flatnonzero(n):
        counts = np.unique(words.keys[words.first[k]:words.first[k + 1]], return_counts=True)[1]
        distinct[k], top[k] = len(counts) / n[k], counts.max() / n[k]
    return np.stack([*out, distinct, top], axis=1)


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best gain of splitting a row of bins in two, and where."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = left_g**2 / (left_h + 1) + (g.sum() - left_g)**2 / (h.sum() - left_h + 1)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (-1.0, 0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """A value per bin from a tree of at most ``depth`` splits in a row, fitted to gradients and weights."""
    if depth and len(g) > 1:
        gain, at = _cut(g, h)
        if gain > g.sum()**2 / (h.sum() + 1) + 1e-6:
            return np.concatenate([shallow_tree(g[:at], h[:at], depth - 1), shallow_tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def square_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A value per cell from one split of the rows and one of the columns on each side."""
    _, at = _cut(g.sum(axis=1), h.sum(axis=1))
    out = np.empty_like(g)
    for part in (slice(0, at), slice(at, None)):
        if g[part].size:
            out[part] = shallow_tree(g[part].sum(axis=0), h[part].sum(axis=0), 1)
    return out


class AdditiveModel:
    """Tables for single features and pairs of features; the score is the logistic of the sum of a row's entries."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
        share = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(share / (1 - share)))
        self.single = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not len(y):
            return
        bins, total = self.bins(x), np.full(len(y), self.base)

        def boost(cell: np.ndarray, table: np.ndarray, tree) -> np.ndarray:
            p = 1 / (1 + np.exp(-total))
            g = np.bincount(cell, y - p, table.size).reshape(table.shape)
            h = np.bincount(cell, p * (1 - p), table.size).reshape(table.shape)
            step = RATE * tree(g, h)
            table += step
            return step.ravel()[cell]

        for _ in range(ROUNDS):
            for k, table in enumerate(self.single):
                total += boost(bins[k], table, shallow_tree)
        p = 1 / (1 + np.exp(-total))
        gains = []
        for i, j in combinations(range(len(self.cuts)), 2):
            width = len(self.single[j])
            g = np.bincount(bins[i] * width + bins[j], y - p, len(self.single[i]) * width)
            h = np.bincount(bins[i] * width + bins[j], p * (1 - p), len(self.single[i]) * width)
            gains.append((float((g * _leaf(g, h)).sum()), i, j))
        self.pairs = {(i, j): np.zeros((len(self.single[i]), len(self.single[j]))) for _, i, j in sorted(gains, reverse=True)[:PAIRS]}
        for _ in range(ROUNDS):
            for (i, j), table in self.pairs.items():
                total += boost(bins[i] * table.shape[1] + bins[j], table, square_tree)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, x.T, strict=True)]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.single):
            total += table[bins[k]]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def labelled_sample(labels: DataFrame, label: str, use: Column, size: int = SAMPLE) -> DataFrame:
    """(doc_id, label) of about ``size`` labelled rows that ``use`` marks, chosen by a hash of doc_id."""
    rows = labels.filter(use & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, size / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["doc_id"])


def score_quality(docs: DataFrame, labels: DataFrame, use: Column) -> DataFrame:
    """(doc_id, score): how likely each text is of good quality, learned from labels.quality where ``use`` holds.

    Features are taken from every whole text once; the model is fitted to at
    most about ``SAMPLE`` labelled texts.  A null text counts as empty; without
    any labels all scores are 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(features(part.column(1))), pa.list_(pa.float64()))],
                                                 names=["doc_id", "features"])

    table = staged(docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        measure, "doc_id long, features array<double>"), "features")
    known = table.join(labelled_sample(labels, "quality", use), "doc_id").select("features", "label").toPandas()
    x = np.array(known["features"].tolist(), np.float64).reshape(-1, len(FEATURES))
    model = docs.sparkSession.sparkContext.broadcast(AdditiveModel(x, known["label"].to_numpy(np.float64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(x))], names=["doc_id", "score"])

    return table.mapInArrow(score, "doc_id long, score double")
