"""Cleaning and data-quality checks on bar tables.

Per-symbol statistics use windows partitioned by symbol (a symbol's daily
series is bounded by the calendar); whole-table profiles are single global
aggregates that Spark computes partially per task and merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import windows as W
from tickerlake.schemas import schema_problems

C = F.col


def fill_missing(bars: DataFrame, method: str = "ffill", column: str = "close") -> DataFrame:
    """``close_filled``: last known value carried forward, the symbol's mean, or rows dropped."""
    if method == "ffill":
        filled = F.last(column, ignorenulls=True).over(W.cumulative())
    elif method == "mean":
        filled = F.coalesce(C(column), F.avg(column).over(W.whole()))
    elif method == "drop":
        bars, filled = bars.filter(C(column).isNotNull()), C(column)
    else:
        raise ValueError(f"unknown fill method {method!r}")
    return bars.select("symbol", "time", column, filled.alias(f"{column}_filled"))


def daily_return(column: str = "close") -> Column:
    return F.try_divide(C(column), W.prev(column)) - 1.0


def iqr_filter(bars: DataFrame, k: float = 1.5) -> DataFrame:
    """Drop bars whose daily return lies outside [Q1 - k IQR, Q3 + k IQR] of the symbol; null returns stay."""
    df = bars.withColumn("ret", daily_return())
    q = F.percentile("ret", F.array(F.lit(0.25), F.lit(0.75))).over(W.whole())
    df = df.withColumn("_q", q)
    iqr = C("_q")[1] - C("_q")[0]
    keep = C("ret").isNull() | C("ret").between(C("_q")[0] - k * iqr, C("_q")[1] + k * iqr)
    return df.filter(keep).select("symbol", "time", "ret")


def zscore_outliers(bars: DataFrame, threshold: float = 3.0, column: str = "close") -> DataFrame:
    w = W.whole()
    df = bars.withColumns({"_m": F.avg(column).over(w), "_s": F.stddev_samp(column).over(w)})
    df = df.withColumn("z", F.when(C("_s") > 0, (C(column) - C("_m")) / C("_s")))
    return df.filter(F.abs("z") > threshold).select("symbol", "time", column, "z")


def validate_bars(raw: DataFrame, merged: DataFrame) -> DataFrame:
    """Per-symbol quality report over raw fetches and merged sessions."""
    raw_stats = raw.groupBy("symbol").agg(F.count("*").alias("rows"))
    distinct_raw = raw.distinct().groupBy("symbol").agg(F.count("*").alias("_distinct"))
    lo, hi, o, c, v = C("low"), C("high"), C("open"), C("close"), C("volume")
    ok = (lo <= o) & (o <= hi) & (lo <= c) & (c <= hi)
    gap = F.datediff(C("time"), W.prev("time"))
    m = merged.withColumn("_gap", gap).groupBy("symbol").agg(
        F.count("*").alias("merged_rows"),
        F.count_if(c.isNull()).alias("null_close"),
        F.count_if(hi < lo).alias("high_lt_low"),
        F.count_if(~ok).alias("bad_ohlc"),
        F.count_if(v == 0).alias("zero_volume"),
        F.count_if(v < 0).alias("negative_volume"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    out = raw_stats.join(distinct_raw, "symbol").join(m, "symbol")
    return out.select("symbol", "rows", "merged_rows", "null_close", "high_lt_low", "bad_ohlc", "zero_volume",
                      "negative_volume", (C("rows") - C("_distinct")).alias("exact_repeats"), "max_gap_days")


def default_rules() -> dict[str, Column]:
    """Row rules of the bar ingest: non-positive volume and an inverted high/low range."""
    return {"volume": C("volume") <= 0, "range": C("high") < C("low")}


def quarantine_split(bars: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Flag each bar with the rules it breaks; a symbol with any broken rule is rejected whole."""
    rules = rules or default_rules()
    names = sorted(rules)
    reasons = F.filter(F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names]),
                       lambda x: x.isNotNull())
    df = bars.withColumn("reasons", reasons)
    df = df.withColumn("accepted", ~F.bool_or(F.size("reasons") > 0).over(W.whole()))
    return df


def schema_drift(batch_schema: T.StructType, baseline: T.StructType) -> dict:
    """Classify a batch schema: 'safe' (same), 'warning' (added columns) or 'breaking' (missing or retyped)."""
    problems = schema_problems(batch_schema, baseline)
    base_names = {f.name for f in baseline.fields}
    added = [f.name for f in batch_schema.fields if f.name not in base_names]
    status = "breaking" if problems else ("warning" if added else "safe")
    return {"status": status, "problems": problems, "added": added}


def gap_audit(merged: DataFrame, calendar: DataFrame, as_of: str = "2025-12-31", stale_days: int = 5) -> DataFrame:
    """Per symbol: calendar sessions with no bar between its first and last bar, and staleness.

    A dense day index (one row per calendar day of the covered span, so bounded
    by the calendar, not by the bar table) carries the running number of
    sessions up to each day; each symbol's span is then two equi-joins, and the
    missing count is sessions in the span minus the symbol's bars on sessions.
    """
    cal = calendar.select("time").distinct().withColumn("_s", F.lit(1))
    spans = merged.groupBy("symbol").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    days = (spans.agg(F.min("first_time").alias("a"), F.max("last_time").alias("b"))
            .select(F.explode(F.sequence("a", "b")).alias("time")))
    days = days.join(cal, "time", "left").withColumn("_s", F.coalesce(C("_s"), F.lit(0)))
    days = days.withColumn("_le", F.sum("_s").over(W.Window.orderBy("time").rowsBetween(W.Window.unboundedPreceding, 0)))
    first = days.select(C("time").alias("first_time"), (C("_le") - C("_s")).alias("_lt_first"))
    last = days.select(C("time").alias("last_time"), C("_le").alias("_le_last"))
    on_cal = (merged.select("symbol", "time").join(cal.select("time"), "time", "left_semi")
              .groupBy("symbol").agg(F.count("*").alias("_on_cal")))
    out = spans.join(first, "first_time").join(last, "last_time").join(on_cal, "symbol", "left")
    days_since = F.datediff(F.lit(as_of).cast("date"), C("last_time"))
    missing = C("_le_last") - C("_lt_first") - F.coalesce(C("_on_cal"), F.lit(0))
    return out.select("symbol", "first_time", "last_time", missing.cast("long").alias("missing"),
                      days_since.alias("days_since_last"), (days_since > stale_days).alias("stale"))


def restatement_check(raw: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Symbols whose re-fetched closes differ from the previous fetch of the same session."""
    fetches = raw.select("symbol", "time", "fetched_at", "close").distinct()
    w = W.Window.partitionBy("symbol", "time").orderBy("fetched_at")
    df = fetches.withColumn("_old", F.lag("close").over(w)).filter(C("_old").isNotNull() & C("close").isNotNull())
    df = df.withColumn("_rel", F.abs(F.try_divide(C("close"), C("_old")) - 1.0))
    out = df.groupBy("symbol").agg(F.count("*").alias("pairs"), F.max("_rel").alias("max_rel_change"),
                                   F.min(F.when(C("_rel") > tolerance, C("time"))).alias("first_changed"))
    return out.withColumn("needs_reload", F.coalesce(C("max_rel_change") > tolerance, F.lit(False)))


_ORDERABLE = (T.NumericType, T.DateType)


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: non-null count, null share, min, max (as text) and mean of numeric columns.

    One global aggregate computes every statistic in a single pass; NaN counts
    as a value greater than all others for min and max, and is left out of means.
    """
    aggs = [F.count("*").alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = C(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if isinstance(f.dataType, _ORDERABLE):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        if isinstance(f.dataType, T.NumericType):
            x = F.when(~F.isnan(c), c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c
            aggs.append(F.avg(x).alias(f"m{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        orderable = isinstance(f.dataType, _ORDERABLE)
        rows.append(F.struct(
            F.lit(f.name).alias("column"), C(f"n{i}").alias("non_null"),
            F.try_divide((C("_rows") - C(f"n{i}")).cast("double"), C("_rows").cast("double")).alias("null_share"),
            (C(f"lo{i}").cast("string") if orderable else F.lit(None).cast("string")).alias("min"),
            (C(f"hi{i}").cast("string") if orderable else F.lit(None).cast("string")).alias("max"),
            (C(f"m{i}").cast("double") if isinstance(f.dataType, T.NumericType) else F.lit(None).cast("double")).alias("mean"),
        ))
    return one.select(F.inline(F.array(*rows)))


def symbol_catalog(df: DataFrame) -> DataFrame:
    """Per symbol: rows, first and last time."""
    return df.groupBy("symbol").agg(F.count("*").alias("rows"), F.min("time").alias("first_time"),
                                    F.max("time").alias("last_time"))
