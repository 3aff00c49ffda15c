"""Mixing of sources: targets against a plain sharing loop, whole copies, and odd rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerlake.llm import mixing

WEIGHTS = (5, 2, 1)


def shared_out(sizes: list[int], weights: list[float], most: int) -> list[float]:
    """Each source's target, giving what is over its limit to the others until none is."""
    full: dict[int, float] = {}
    while True:
        left = sum(sizes) - sum(full.values())
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [full.get(i, left * w / open_weight if open_weight else 0.0) for i, w in enumerate(weights)]
        over = [i for i, t in enumerate(targets) if i not in full and t > most * sizes[i]]
        if not over:
            return targets
        full |= {i: most * sizes[i] for i in over}


def corpus(spark, sizes: dict[str | None, list[int]]):
    """Documents of the given numbers of words; the columns beside doc_id, text and source only clash with names used inside."""
    rows = [(s, n) for s, own in sizes.items() for n in own]
    return spark.createDataFrame([(i, "w\t " * n, s, 1, 0, 2) for i, (s, n) in enumerate(rows)],
                                 "doc_id long, text string, source string, size int, weight int, n int")


def test_each_source_meets_its_target(spark):
    sizes = {"b": [3 + i % 40 for i in range(300)], "a": [7] * 200 + [900, 1500], "B": [1, 2, 3], None: [5 + i for i in range(60)],
             "é": [400] * 5 + [1] * 50}
    docs = corpus(spark, sizes)
    rows = mixing.mix(docs, mixing.cycled_weights(docs, WEIGHTS)).join(docs.select("doc_id", "source"), "doc_id").collect()
    order = ["B", "a", "b", "é", None]
    want = dict(zip(order, shared_out([sum(sizes[s]) for s in order], [WEIGHTS[i % 3] for i in range(5)], 3), strict=True))
    assert len(rows) == sum(map(len, sizes.values()))
    taken: dict[str | None, int] = defaultdict(int)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["source_size"] == sum(sizes[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= 5 for s in order)


def test_rates_are_exponential_in_size(spark):
    docs = corpus(spark, {"a": [10] * 4000 + [20] * 4000 + [40] * 4000, "b": [10] * 100})
    sources = spark.createDataFrame([(False, "a", 10.0), (False, "b", 19.0)], "none boolean, name string, weight double")
    mixed = mixing.mix(docs, sources.select(F.struct("none", "name").alias("origin"), "weight")).filter("source_size > 1000")
    rate = {r["size"]: r["rate"] for r in mixed.groupBy("size").agg(F.avg("copies").alias("rate")).collect()}
    assert rate[40] < 1
    assert rate[20] == pytest.approx(rate[10] ** 2, abs=2e-3)
    assert rate[40] == pytest.approx(rate[20] ** 2, abs=2e-3)


def test_odd_rows_and_reruns(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (1, "d", "x"), (2, None, "x"), (3, "", None), (None, "e f", None), (4, "so long " * 50_000, "y"),
            (5, "?", "unweighed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = mixing.cycled_weights(docs, WEIGHTS).filter("origin.name <> 'unweighed'")
    first, second = (sorted(map(str, mixing.mix(d, weights).collect())) for d in (docs, docs.repartition(5)))
    assert first == second and len(first) == len(rows)
    assert mixing.mix(docs, weights).filter("copies > 0").filter("size = 0 or doc_id = 5").count() == 0
    assert mixing.mix(docs.limit(0), weights).count() == 0
    assert mixing.mix(docs, weights.limit(0)).agg(F.sum("copies")).first()[0] == 0
