"""Passages of a benchmark found in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document can
only hold a window if it holds all of the window's shingles, so it is enough to
look for one: the rarest in the corpus.  Where a document has it, the window's
place follows from the shingle's place in it; windows that would run over the
document's bounds are left out, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.words import NOT_ALPHANUMERIC, Lookup, Words, chain, split_words

WINDOW = 10
SHINGLE = 3
BLOCK_CHARS = 4_000_000


@dataclass
class Windows:
    """The distinct windows of a block of items: words in lower case, key, and the items each one occurs in."""

    words: list[list[bytes]]
    keys: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    shingles: list[np.ndarray]


def cut_windows(item_ids: list[str], texts: list[str], size: int = WINDOW, shingle: int = SHINGLE) -> Windows:
    """Every window of ``size`` words of the items; an item of fewer words is one window, one without words none."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    for k, item_id in enumerate(item_ids):
        own = [words.word(i) for i in range(words.first[k], words.first[k + 1])]
        for at in range(max(len(own) - size, 0) + 1 if own else 0):
            found.setdefault(tuple(own[at:at + size]), set()).add(item_id)
    cut = [list(window) for window in found]
    keys, shingles = [], []
    for window in cut:
        own_keys = split_words(pa.array([b" ".join(window).decode()]), NOT_ALPHANUMERIC).keys
        keys.append(chain(own_keys, len(window))[0])
        shingles.append(chain(own_keys, min(shingle, len(window))))
    return Windows(cut, np.array(keys, np.uint64), np.array([len(w) for w in cut], np.int64),
                   [sorted(s) for s in found.values()], shingles)


def corpus_counts(docs: DataFrame, windows: Windows, shingle: int = SHINGLE) -> dict[int, int]:
    """How often each shingle of the windows occurs in all of ``docs``."""
    sizes = sorted({min(shingle, int(n)) for n in windows.lengths})
    wanted = docs.sparkSession.sparkContext.broadcast(Lookup.of(np.concatenate(windows.shingles)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value.keys), np.int64)
        for batch in batches:
            words = split_words(batch.column(0), NOT_ALPHANUMERIC)
            for n in sizes:
                total += np.bincount(wanted.value.places(chain(words.keys, n))[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    return {int(wanted.value.keys[row["place"]]): row["n"] for row in rows}


class Index:
    """The windows of a block of items, by the rarest shingle of each."""

    def __init__(self, windows: Windows, counts: dict[int, int], shingle: int = SHINGLE) -> None:
        self.windows = windows
        offsets = [min(range(len(s)), key=lambda i: (counts.get(int(s[i]), 0), int(s[i]))) for s in windows.shingles]
        prefix = np.array([s[o] for s, o in zip(windows.shingles, offsets, strict=True)], np.uint64)
        order = np.argsort(prefix, kind="stable")
        self.sizes = np.minimum(windows.lengths, shingle)
        self.offsets, self.order, self.prefix = np.array(offsets, np.int64), order, Lookup.of(prefix)
        self.bounds = np.append(np.searchsorted(prefix[order], self.prefix.keys), len(order))

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence of a window in the texts."""
        starts, windows = [], []
        for size in np.unique(self.sizes):
            at, place = self.prefix.places(chain(words.keys, int(size)))
            times = self.bounds[place + 1] - self.bounds[place]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            window = self.order[np.repeat(self.bounds[place], times) + nth]
            start, at = np.repeat(at, times) - self.offsets[window], np.repeat(at, times)
            text = np.searchsorted(words.first, at, "right") - 1
            fits = (self.sizes[window] == size) & (start >= words.first[text]) & (
                start + self.windows.lengths[window] <= words.first[text + 1])
            starts.append(start[fits])
            windows.append(window[fits])
        start, window = np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*windows, np.zeros(0, np.int64)])
        same = np.zeros(len(start), bool)
        for length in np.unique(self.windows.lengths[window]):
            of = np.flatnonzero(self.windows.lengths[window] == length)
            keys = chain(words.keys[start[of][:, None] + np.arange(length)].T, int(length))[0]
            same[of] = keys == self.windows.keys[window[of]]
        start, window = start[same], window[same]
        exact = [all(words.word(s + i) == word for i, word in enumerate(self.windows.words[w]))
                 for s, w in zip(start.tolist(), window.tolist(), strict=True)]
        return start[exact], window[exact]


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, chars = [], [], 0
    for row in benchmark.selectExpr("coalesce(cast(item_id as string), '') as id", "coalesce(text, '') as text").toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        chars += len(row["text"])
        if chars > BLOCK_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
    yield ids, texts


def overlaps(docs: DataFrame, benchmark: DataFrame, keep: str = "doc_id") -> DataFrame:
    """Which words of each document lie in a window that a benchmark item shares.

    Returns the column ``keep`` of ``docs``, n_words, spans (first word and the
    word after the last, in order, not touching) and items (ids of the items
    found, as strings in order).  A null text has no words; an item without id
    is listed as an empty string.  Items are compared in blocks of about
    ``BLOCK_CHARS`` characters, so the broadcast part stays small for any
    number of items.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(keep).alias("kept"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<first:long,after:long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    for ids, texts in _blocks(benchmark):
        windows = cut_windows(ids, texts)
        index = Index(windows, corpus_counts(docs, windows)) if windows.words else None
        found = found.mapInArrow(_marker(spark.sparkContext.broadcast(index)), schema)
    return found.select(F.col("kept").alias(keep), "n_words", "spans", "items")


def _marker(index: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(1), NOT_ALPHANUMERIC)
            first, edges = words.first, np.zeros(len(words.keys) + 1, np.int64)
            spans, items = batch.column(3).to_pylist(), [set(i) for i in batch.column(4).to_pylist()]
            for k, own in enumerate(spans):
                for span in own:
                    edges[first[k] + span["first"]] += 1
                    edges[first[k] + span["after"]] -= 1
            if index.value is not None and len(words.keys):
                start, window = index.value.matches(words)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + index.value.windows.lengths[window], -1)
                text = np.searchsorted(first, start, "right") - 1
                for k, w in np.unique(np.stack([text, window], 1), axis=0).tolist():
                    items[k].update(index.value.windows.items[w])
            hit = np.cumsum(edges)[:-1] > 0
            head, tail = hit.copy(), hit.copy()
            head[1:] &= ~hit[:-1] | np.isin(np.arange(1, len(hit)), first)
            tail[:-1] &= ~hit[1:] | np.isin(np.arange(1, len(hit)), first)
            merged: list[list[dict]] = [[] for _ in spans]
            heads, tails = np.flatnonzero(head), np.flatnonzero(tail) + 1
            for k, a, b in zip((np.searchsorted(first, heads, "right") - 1).tolist(), heads.tolist(), tails.tolist(), strict=True):
                merged[k].append({"first": a - int(first[k]), "after": b - int(first[k])})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(words.counts, pa.int64()), pa.array(merged, batch.schema.field(3).type),
                 pa.array([sorted(i) for i in items], batch.schema.field(4).type)], names=batch.schema.names)
    return mark


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item, all columns as they were."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return overlaps(rows, benchmark, "document").filter(F.size("spans") == 0).select("document.*")
