"""Toxic text by weak supervision.

Words and word beginnings that mark toxic texts are gathered into lexicons, and
each lexicon votes on every document.  A generative label model, fitted to how
often each pattern of votes occurs in the whole corpus, estimates how accurate
the voters are and which of them repeat each other.  Its posterior labels train
a linear classifier on the single patterns, which scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.quality import labelled_sample
from tickerlake.llm.stage import staged
from tickerlake.llm.words import NOT_ALPHANUMERIC, Lookup, hash_spans, mix, split_words

#: Pattern kinds: the whole word, or its first so many bytes.
BEGINNINGS = (0, 4, 5, 6)
PARTS = 3
PATTERNS = 3000
SAMPLE = 20_000
LEAST_TEXTS = 3
PRECISION = 0.8


def patterns(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, pattern key) of every word and of its beginnings in a batch of texts."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    text, found = words.text_of_word(), []
    for kind, length in enumerate(BEGINNINGS):
        long = words.ends - words.starts >= length
        keys = words.keys if not length else hash_spans(words.data, words.starts[long], words.starts[long] + length)
        keys = mix(keys + np.uint64(kind)) & ~np.uint64(3) | np.uint64(kind)
        found.append((text[long], keys))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def telling_patterns(docs: DataFrame, known: DataFrame) -> np.ndarray:
    """The patterns that occur in at least ``LEAST_TEXTS`` known texts, nearly all of them toxic; at most ``PATTERNS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, keys = patterns(batch.column(0))
            pairs = np.unique(np.stack([keys, text.astype(np.uint64)], 1), axis=0) if len(keys) else np.zeros((0, 2), np.uint64)
            unique, place = np.unique(pairs[:, 0], return_inverse=True)
            toxic = batch.column(1).to_numpy()[pairs[:, 1].astype(np.int64)]
            total, bad = np.bincount(place, minlength=len(unique)), np.bincount(place, toxic, len(unique)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(total), pa.array(bad)],
                                             names=["pattern", "n", "toxic"])

    texts = docs.join(known, "doc_id").select("text", F.col("label").cast("long").alias("label"))
    counts = texts.mapInArrow(count, "pattern long, n long, toxic long").groupBy("pattern").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    best = counts.filter((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= PRECISION * F.col("n"))).orderBy(
        F.desc("toxic"), "pattern").limit(PATTERNS)
    return np.array([row["pattern"] for row in best.select("pattern").collect()], np.int64).view(np.uint64)


class LabelModel:
    """How often each voter votes on toxic and on other texts, and how much of its vote is its own.

    Fitted by expectation maximisation to the counts of vote patterns (one bit
    per voter).  Voters that agree more than their accuracy explains share
    their weight in proportion to that correlation.
    """

    def __init__(self, votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 50) -> None:
        voters = votes.shape[1]
        self.prior, self.rates = prior, np.stack([np.full(voters, 0.02), np.full(voters, 0.6)])
        self.own = np.ones(voters)
        for _ in range(rounds):
            p = self.posterior(votes)
            for side, share in enumerate((1 - p, p)):
                weight = share * counts
                self.rates[side] = (weight @ votes + 0.5) / (weight.sum() + 1)
            self.rates = np.clip(self.rates, 1e-4, 1 - 1e-4)
            self.prior = float(np.clip((p @ counts + 1) / (counts.sum() + 2), 0.001, 0.5))
            self.own = self._shares(votes, counts, p)

    def _shares(self, votes: np.ndarray, counts: np.ndarray, p: np.ndarray) -> np.ndarray:
        extra = np.zeros((votes.shape[1],) * 2)
        for side, share in enumerate((1 - p, p)):
            weight = share * counts
            away = votes - self.rates[side]
            spread = np.sqrt(self.rates[side] * (1 - self.rates[side]))
            extra += (away.T * weight) @ away / max(weight.sum(), 1e-9) / np.outer(spread, spread) / 2
        np.fill_diagonal(extra, 0)
        return 1 / (1 + np.clip(extra, 0, 1).sum(axis=1))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a text with these votes is toxic."""
        yes = np.log(self.rates[1] / self.rates[0])
        no = np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        total = np.log(self.prior / (1 - self.prior)) + (votes * yes + (1 - votes) * no) @ self.own
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_linear(found: list[np.ndarray], target: np.ndarray, size: int, rounds: int = 300, rate: float = 2.0) -> np.ndarray:
    """Weights of a logistic classifier over sets of patterns, the last one being the intercept; soft targets."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    columns = np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64)
    weights, times = np.zeros(size + 1), np.bincount(columns, minlength=size) + 5.0
    for _ in range(rounds if len(found) else 0):
        p = 1 / (1 + np.exp(-(weights[-1] + np.bincount(rows, weights[columns], len(found)))))
        away = target - p
        weights[:-1] += rate * (np.bincount(columns, away[rows], size) - 0.01 * weights[:-1]) / times
        weights[-1] += rate * away.mean()
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, use: Column) -> DataFrame:
    """(doc_id, score): how likely each text is toxic, learned from labels.toxic where ``use`` holds.

    Lexicons come from at most about ``SAMPLE`` labelled texts; votes are
    counted over all documents.  A null text counts as empty; without any
    labelled toxic text all scores are near 0.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    known = staged(labelled_sample(labels, "toxic", use, SAMPLE), "labelled")
    lexicon = spark.sparkContext.broadcast(Lookup.of(telling_patterns(docs, known)))
    size = len(lexicon.value.keys)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                text, keys = patterns(part.column(1))
                position, place = lexicon.value.places(keys)
                pairs = np.unique(np.stack([text[position], place], 1), axis=0)
                cuts = np.searchsorted(pairs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(cuts), pa.array(pairs[:, 1].astype(np.int64)))],
                    names=["doc_id", "found"])

    matches = staged(docs.mapInArrow(match, "doc_id long, found array<long>"), "patterns")
    voter = (lexicon.value.keys & np.uint64(3)).astype(np.int64) * PARTS + ((lexicon.value.keys >> np.uint64(2)) % PARTS).astype(np.int64)
    voters = len(BEGINNINGS) * PARTS
    bit = spark.sparkContext.broadcast(1 << voter)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [int(np.bitwise_or.reduce(bit.value[np.array(f, np.int64)])) if f else 0 for f in batch.column(0).to_pylist()]
            seen, n = np.unique(np.array(votes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], names=["votes", "n"])

    tally = matches.select("found").mapInArrow(vote, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()

    def spread(votes: np.ndarray) -> np.ndarray:
        return (votes[:, None] >> np.arange(voters) & 1).astype(np.float64)

    share = known.agg(F.avg("label")).first()[0] or 0.01
    model = LabelModel(spread(tally["votes"].to_numpy(np.int64)), tally["n"].to_numpy(np.float64), min(max(share, 0.001), 0.5))
    taught = [np.array(row["found"], np.int64) for row in matches.join(known.select("doc_id"), "doc_id").select("found").collect()]
    votes = np.array([np.bitwise_or.reduce(bit.value[f]) if len(f) else 0 for f in taught], np.int64)
    weights = spark.sparkContext.broadcast(fit_linear(taught, model.posterior(spread(votes)), size))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [weights.value[np.array(f, np.int64)].sum() if f else 0.0 for f in batch.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-(np.array(found, np.float64) + weights.value[-1])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return matches.mapInArrow(score, "doc_id long, score double")
