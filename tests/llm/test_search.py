"""Ranked search against scoring every document, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import search


def words(text: str | None) -> Counter:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded))


def every_score(docs: list, items: list, top: int) -> list[tuple]:
    counts = [(i, words(t)) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for w, n in holding.items()}
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            norm = 50 + 50 * c.total() * documents // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * norm)) for w in words(text) if c[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("queries", [search.QUERIES, 3])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, queries):
    monkeypatch.setattr(search, "QUERIES", queries)
    rng = random.Random(5)
    letters = [f"w{i}" for i in range(80)]
    docs = [(i, " ".join(rng.choices(letters, [1 / (k + 1) for k in range(80)], k=rng.randrange(40)))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(1000, 1100)]
    items = [(f"q{k}", " ".join(rng.sample(letters, rng.randrange(1, 12)))) for k in range(8)]
    spark_docs = spark.createDataFrame(docs, "doc_id int, text string").repartition(3)
    got = search.ranked(spark_docs, spark.createDataFrame(items, "item_id string, text string"), 20)
    assert sorted(map(tuple, got.collect())) == sorted(every_score(docs, items, 20))


def test_blocks_are_skipped_and_ties_kept():
    """Groups added later keep the ranking exact, also among equal scores."""
    queries = search.Queries.of(["alpha beta", "gamma"])
    queries = search.Queries(queries.words, queries.holds, queries.weights + 1000, 400, 1200)
    best = search.Best(queries, 5)
    for start in (300, 100, 200, 0):
        texts = ["alpha beta x" if i % 7 == 0 else "alpha x y" for i in range(start, start + 100)]
        best.add(search.split_words(search.pa.array(texts), search.NOT_ALPHANUMERIC), search.np.arange(start, start + 100))
    assert best.ids[0].tolist() == [0, 7, 14, 21, 28] and not len(best.ids[1])


def test_odd_rows(spark):
    docs = [(1, "One two—three"), (1, "One two—three"), (2, None), (3, ""), (None, "one"), (4, "very long " * 100_000), (5, "ONE Ünï ünï"), (6, "--")]
    items = [("a", "one ünï"), ("a", "one ünï"), (None, "LONG"), ("b", None), ("c", "absent")]
    frame = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in docs], "doc_id long, text string, item_id string, score int, place int")
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id string, text string, doc_id int")
    got = search.ranked(frame, queries)
    def key(row: tuple) -> tuple:
        return *row[1:], row[0] or ""

    assert sorted(map(tuple, got.collect()), key=key) == sorted(every_score(docs, items, 50), key=key)
    assert search.ranked(frame.limit(0), queries).count() == 0
    assert search.ranked(frame, queries.limit(0)).count() == 0
    assert search.ranked(frame.withColumn("text", F.lit("?")), queries).count() == 0
