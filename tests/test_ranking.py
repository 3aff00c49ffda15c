"""Skew-safe helpers: top-k per group and exact quantiles, with one group holding most rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tickerlake.functions.quantiles import exact_quantiles
from tickerlake.functions.ranking import top_k, top_k_global
from pyspark.sql import functions as F


def hot_table(spark, n=20000, seed=7):
    rng = np.random.default_rng(seed)
    groups = np.where(rng.random(n) < 0.6, "HOT", rng.choice(["A", "B", "C", "D"], n))
    values = rng.integers(0, 500, n).astype(float)
    pdf = pd.DataFrame({"g": groups, "v": values, "id": np.arange(n)})
    return spark.createDataFrame(pdf), pdf


def test_top_k_per_group_matches_sort(spark):
    df, pdf = hot_table(spark)
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("id")], 5).toPandas().sort_values(["g", "rank"])
    want = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True]).groupby("g").head(5)
    assert list(got["id"]) == list(want["id"])
    assert list(got["rank"]) == [1, 2, 3, 4, 5] * 5


def test_top_k_global_matches_sort(spark):
    df, pdf = hot_table(spark)
    got = top_k_global(df, [F.col("v").desc(), F.col("id")], 7).toPandas()
    want = pdf.sort_values(["v", "id"], ascending=[False, True]).head(7)
    assert list(got["id"]) == list(want["id"]) and list(got["rank"]) == list(range(1, 8))


def test_exact_quantiles_match_numpy(spark):
    df, pdf = hot_table(spark)
    probs = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    got = exact_quantiles(df, "g", "v", probs, partitions=6).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        assert got.loc[g, "n"] == len(part)
        for name, p in probs.items():
            assert np.isclose(got.loc[g, name], np.quantile(part["v"], p))
