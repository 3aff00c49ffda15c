"""Top-k per group without sorting a whole group in one task.

``top_k(df, keys, order, k)`` keeps the first ``k`` rows of each group under
``order`` and numbers them ``rank`` 1..k.  A window partitioned by the group
alone would sort every row of a hot group in one task; here each group is
first cut to ``k`` rows inside ``salt`` sub-groups (a hash of the row), and
only the at most ``k * salt`` survivors of a group meet in the final window.
The result is exact: a row of the global top ``k`` is in the top ``k`` of its
own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, salt: int = 32,
          rank: str = "rank") -> DataFrame:
    """First ``k`` rows per ``keys`` under ``order`` (which must be a total order), ranked from 1."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(salt)))
    pre = Window.partitionBy(*keys, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(pre)).filter(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return cut.withColumn(rank, F.row_number().over(final).cast("int")).filter(F.col(rank) <= k)


def top_k_global(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of the whole table, ranked from 1.

    ``orderBy().limit()`` plans as a take-ordered (each partition keeps its own
    ``k`` best, then one merge of those), so the final window sees ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
