"""Ranked lexical search with posting lists in blocks of similar documents.

Documents are indexed in groups of a few thousand.  In a group, each word's
posting list is cut into blocks of documents with similar words, and a block is
summed up by the highest value that each word has in any of its documents.  The
product of a query with this summary is at least the score of every document in
the block, so a block is skipped only if none of them can be among the best
found so far.  Words are taken by falling influence; once the rest of a query's
words together can't reach its best documents, their lists are skipped as well.

Every task keeps its own best documents of each query, and the best of all tasks
are the result: the ranking is exact, and only its candidates are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.ranking import top_k
from tickerlake.llm.words import NOT_ALPHANUMERIC, Lookup, Words, split_words

TOP = 50
#: Documents in a block, and numbers in a document's sketch, by which blocks are formed.
BLOCK, SKETCH = 32, 32
#: One pass over the documents answers this many queries, or those of this many characters together.
QUERIES, CHARACTERS = 512, 250_000
#: Documents are indexed in groups of at most GROUP, and fewer where a posting list's table would exceed CELLS numbers.
GROUP, CELLS = 5000, 20_000_000


@dataclass
class Queries:
    """The distinct words of some queries, which query holds which, and the corpus counts that weigh them."""

    words: Lookup
    holds: np.ndarray
    weights: np.ndarray
    documents: int = 0
    length: int = 0

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        cut = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        words = Lookup.of(cut.keys)
        holds = np.zeros((len(words.keys), len(texts)), bool)
        holds[np.searchsorted(words.keys, cut.keys), cut.text_of_word()] = True
        return cls(words, holds, np.zeros(len(words.keys), np.int64))

    def weighed(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(words, weights): the words of some queries, and what each word weighs in each query."""
        if len(asking) == 1:
            known = np.flatnonzero(self.holds[:, asking[0]])
            return known, self.weights[known, None].astype(float)
        known = np.flatnonzero(self.holds[:, asking].any(axis=1))
        return known, (self.weights[known, None] * self.holds[known][:, asking]).astype(float)

    def terms(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, word, times) of every query word in the texts, by text and word."""
        at, word = self.words.places(words.keys)
        text = np.searchsorted(words.first, at, "right") - 1
        pairs, times = np.unique(text * len(self.weights) + word, return_counts=True)
        return pairs // max(len(self.weights), 1), pairs % max(len(self.weights), 1), times


def with_corpus_counts(queries: Queries, docs: DataFrame) -> Queries:
    """``queries`` with the number of documents that hold words, their words, and the weight of each query word."""
    wanted = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value.weights) + 2, np.int64)
        for batch in batches:
            words = split_words(batch.column(0), NOT_ALPHANUMERIC)
            total[:-2] += np.bincount(wanted.value.terms(words)[1], minlength=len(total) - 2)
            total[-2:] += np.count_nonzero(words.counts), len(words.keys)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])

    counts = np.zeros(len(queries.weights) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] = row["n"]
    documents, length = counts[-2:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts[:-2].tolist()]
    return Queries(queries.words, queries.holds, np.array(weights, np.int64), documents, length)


class Best:
    """The best ``top`` documents of each query among those added so far."""

    def __init__(self, queries: Queries, top: int) -> None:
        self.queries, self.top = queries, top
        self.scores = [np.zeros(0, np.int64) for _ in range(queries.holds.shape[1])]
        self.ids = [np.zeros(0, np.int64) for _ in self.scores]
        #: The score that a document needs for a place among a query's best.
        self.needed = np.ones(len(self.scores), np.int64)

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        best = np.lexsort((ids, -scores))[:self.top]
        self.scores[query], self.ids[query] = scores[best], ids[best]
        if len(best) == self.top:
            self.needed[query] = scores[best[-1]]

    def add(self, words: Words, ids: np.ndarray) -> None:
        """Index some documents and look for every query in them."""
        queries, n = self.queries, words.counts
        doc, word, times = queries.terms(words)
        if not len(doc):
            return
        norm = 50 + 50 * n * queries.documents // queries.length
        value = 1_000_000_000 * times // (1000 * times + 20 * norm[doc])
        sketch = np.bincount(doc * SKETCH + word % SKETCH, value * queries.weights[word].astype(float), len(ids) * SKETCH)
        sketch = sketch.reshape(-1, SKETCH).astype(np.float32)
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        entries = Entries(np.searchsorted(doc, np.arange(len(ids) + 1)), word.astype(np.int32), value.astype(np.int32),
                          np.full(len(queries.weights), -1, np.int32))

        postings = np.argsort(word, kind="stable")
        heads = np.searchsorted(word[postings], np.arange(len(queries.weights) + 1))
        used = np.flatnonzero(np.diff(heads))
        influence = np.zeros(len(queries.weights), np.int64)
        influence[used] = np.maximum.reduceat(value[postings], heads[used]) * queries.weights[used]
        rest = influence @ queries.holds
        seen = np.zeros((len(ids), len(self.scores)), bool)
        alone = [queries.weighed(np.array([q])) for q in range(len(self.scores))]
        for term in used[np.argsort(-influence[used], kind="stable")].tolist():
            holding = np.flatnonzero(queries.holds[term])
            asking = holding[rest[holding] >= self.needed[holding]]
            rest[holding] -= influence[term]
            if not len(asking):
                continue
            listed = doc[postings[heads[term]:heads[term + 1]]]
            order, starts, block = blocks(sketch[listed])
            listed = listed[order]
            known, weights = alone[asking[0]] if len(asking) == 1 else queries.weighed(asking)
            table, needed = entries.of(listed, known), self.needed[asking]
            hopeful = (np.maximum.reduceat(table, starts) @ weights >= needed)[block] & ~seen[listed[:, None], asking]
            rows = np.flatnonzero(hopeful.any(axis=1))
            if not len(rows):
                continue
            hopeful = hopeful[rows]
            scores = (table[rows] @ weights).astype(np.int64)
            seen[listed[rows][:, None], asking] |= hopeful
            good = hopeful & (scores >= needed)
            for k in np.flatnonzero(good.any(axis=0)).tolist():
                of = good[:, k]
                self.offer(int(asking[k]), scores[of, k], ids[listed[rows[of]]])


def blocks(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows put together with the most similar of some of them, evenly chosen: (order, first of each block, block of each)."""
    if len(sketches) <= BLOCK:
        return np.arange(len(sketches)), np.zeros(1, np.int64), np.zeros(len(sketches), np.int64)
    nearest = np.argmax(sketches @ sketches[::BLOCK].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    new = np.append(True, np.diff(nearest[order]) > 0)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


@dataclass
class Entries:
    """The query words of some documents and their values, by document; ``bounds`` are each document's first and last."""

    bounds: np.ndarray
    word: np.ndarray
    value: np.ndarray
    column: np.ndarray

    def of(self, docs: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The values of the ``known`` words in each of ``docs``, one row per document."""
        self.column[known] = np.arange(len(known))
        first, sizes = self.bounds[docs], self.bounds[docs + 1] - self.bounds[docs]
        entry = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        to = self.column[self.word[entry]]
        out, found = np.zeros(len(docs) * len(known)), np.flatnonzero(to >= 0)
        out[(np.repeat(np.arange(len(docs)) * len(known), sizes) + to)[found]] = self.value[entry[found]]
        self.column[known] = -1
        return out.reshape(len(docs), len(known))


def _passes(items: DataFrame) -> Iterator[tuple[list, list]]:
    ids, texts, characters = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        characters += len(row["text"] or "")
        if len(ids) == QUERIES or characters > CHARACTERS:
            yield ids, texts
            ids, texts, characters = [], [], 0
    if ids:
        yield ids, texts


def ranked(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest score for the text of each item: item_id, rank, doc_id and score.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z in lower case.  A document's score sums, over the
    item's distinct words, a weight that falls with the number of documents
    holding the word times a value that grows with its share of the document;
    see ``with_corpus_counts`` and ``Best.add``.  Equal scores rank by doc_id, and
    a document without any word of weight isn't ranked.

    Rows that repeat a doc_id or item_id are ranked and answered each for
    itself; documents without doc_id count in the weights but aren't ranked.  A
    null text has no words.  Other columns are ignored; empty tables give an
    empty result.  Items are answered in passes of at most ``QUERIES``, so what is
    broadcast stays small for any number of them.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("place", T.LongType()), T.StructField("item_id", kind),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    out, done = spark.createDataFrame([], schema), 0
    for ids, texts in _passes(items):
        queries = with_corpus_counts(Queries.of(texts), docs)
        if len(queries.weights) and queries.documents:
            names = spark.createDataFrame([(done + k, i) for k, i in enumerate(ids)], T.StructType(schema.fields[:2]))
            found = docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
                _searcher(spark.sparkContext.broadcast(queries), top, done), "place long, doc_id long, score long")
            out = out.unionByName(found.join(F.broadcast(names), "place"))
        done += len(ids)
    best = top_k(out, ["place"], [F.desc("score"), F.asc("doc_id")], top)
    return best.select("item_id", "rank", "doc_id", "score")


def _searcher(shared, top: int, done: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value, top)
        size = min(GROUP, max(BLOCK, CELLS // len(shared.value.weights)))
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                best.add(split_words(part.column(1), NOT_ALPHANUMERIC), part.column(0).to_numpy())
        places = np.repeat(np.arange(len(best.ids)) + done, [len(i) for i in best.ids])
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
                                         names=["place", "doc_id", "score"])
    return search
