"""The bound on what two texts share by their differences from a third, on made-up texts around the threshold."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tickerlake.llm.near_copies import differences, possible, shingle_sets


def test_bound_keeps_every_link_and_drops_most_others(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = [" ".join(base)]
    for _ in range(300):
        own = list(base)
        for _ in range(rng.randrange(2, 12)):
            at = rng.randrange(len(own))
            own[at:at + 1] = rng.choice([[], [f"x{rng.randrange(40)}"], [own[at], "y"]])
        texts.append(" ".join(own))
    texts += ["", "one", "nothing like the others at all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = differences(docs.select(F.lit(0).cast("long").alias("a"), F.col("doc_id").alias("b")), docs, 2)
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts), 2)]
    sized = apart.join(spark.createDataFrame([(i, len(s)) for i, s in enumerate(sets)], "id long, size long"), "id")
    sides = [sized.select(F.lit(1).alias("k"), *(F.col(c).alias(f"{side}_{c}") for c in sized.columns)) for side in "ab"]
    kept = {(r["a_id"], r["b_id"]) for r in sides[0].join(sides[1], "k").filter(F.col("a_id") < F.col("b_id")).filter(possible(80)).select(
        "a_id", "b_id").collect()}
    pairs = [(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if sets[i] and sets[j]]
    linked = {(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    assert linked <= kept and len(linked) > 5000
    assert len(kept - linked) < len(pairs) / 50
