"""Periodic runs of words against a brute-force search, on rows made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tickerlake.llm.runs import collapsed, find_runs, periodic_runs
from tickerlake.llm.words import SPACE, split_words


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, trying every period from every start."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        for start in range(n - period):
            if start and words[start - 1] == words[start + period - 1]:
                continue
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smallest = next(q for q in range(1, len(run) + 1) if run[q:] == run[:len(run) - q])
            if len(run) >= max(12, 2 * period) and smallest == period:
                found.append((start, len(run), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repetitions(words: list[str]) -> str:
    gone = {i for start, length, period in every_run(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_random_texts_in_one_batch():
    rng = random.Random(3)
    texts = []
    for _ in range(600):
        n, letters = rng.randrange(70), rng.choice(["a", "ab", "aAb", "abcde"])
        words = [rng.choice(letters) for _ in range(n)]
        if n and rng.random() < 0.5:
            start, period = rng.randrange(n), rng.randrange(1, 12)
            words = [words[i] if i < start else words[min(start + (i - start) % period, n - 1)] for i in range(n)]
        texts.append(words)
    words = split_words(pa.array([" ".join(t) for t in texts]), SPACE, fold=False)
    runs, short = find_runs(words), collapsed(words, find_runs(words)).to_pylist()
    for k, text in enumerate(texts):
        a, b = words.first[k], words.first[k + 1]
        assert [(s - a, n, p) for s, n, p in runs.tolist() if a <= s < b] == every_run(text)
        assert short[k] == without_repetitions(text)


def test_odd_rows(spark):
    loop = "the  cat\tsat on " * 4
    rows = [(1, loop), (1, loop), (2, None), (3, ""), (None, "x " * 12), (4, "x " * 11), (5, "way too long " * 100_000), (6, "Ünï ünï " * 6)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, runs int, kept string")
    got = {(r["doc_id"], len(r["collapsed"])): [tuple(x) for x in r["runs"]] for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == len(rows)
    assert got == {(1, 14): [(0, 16, 4)], (2, 0): [], (3, 0): [], (None, 1): [(0, 12, 1)], (4, 21): [],
                   (5, 12): [(0, 300_000, 3)], (6, 7): [(0, 12, 2)]}
    assert periodic_runs(docs.limit(0)).count() == 0
    assert periodic_runs(docs.withColumn("id", F.struct("doc_id")), "id").columns == ["id", "runs", "collapsed"]
