"""The per-symbol scan: one sorted pass over each symbol's rows in a pandas task.

``scan(df, kernel, outputs)`` groups ``df`` by symbol (reusing an existing
hash partitioning on symbol), sorts each group by time and appends the
columns ``kernel`` returns.  Only the columns the kernel needs cross into
Python; everything else stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_SPARK_TYPES = {"double": T.DoubleType(), "long": T.LongType(), "int": T.IntegerType(),
                "string": T.StringType(), "boolean": T.BooleanType(), "date": T.DateType()}


def scan(df: DataFrame, kernel: Callable[[pd.DataFrame], dict[str, np.ndarray]], outputs: dict[str, str],
         key: str = "symbol", time: str = "time") -> DataFrame:
    """Append the kernel's columns to every row of ``df`` (all input columns are kept)."""
    fields = list(df.schema.fields) + [T.StructField(n, _SPARK_TYPES[t], True) for n, t in outputs.items()]
    schema = T.StructType(fields)
    names = [f.name for f in fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="stable").reset_index(drop=True)
        cols = kernel(pdf)
        for n, t in outputs.items():
            v = cols[n]
            if t in ("long", "int"):
                v = pd.array(np.where(np.isnan(v), np.nan, v), dtype="Int64" if t == "long" else "Int32") \
                    if np.issubdtype(np.asarray(v).dtype, np.floating) else v
            pdf[n] = v
        return pdf[names]

    return df.groupBy(key).applyInPandas(run, schema)


def emit(df: DataFrame, kernel: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType,
         key: str = "symbol", time: str = "time") -> DataFrame:
    """Run ``kernel`` over each sorted symbol group; it may return any number of rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="stable").reset_index(drop=True)
        out = kernel(pdf)
        return out[[f.name for f in schema.fields]]

    return df.groupBy(key).applyInPandas(run, schema)


def arr(pdf: pd.DataFrame, c: str) -> np.ndarray:
    return pdf[c].to_numpy(dtype="float64", na_value=np.nan)
