"""Window specifications and full-window rolling expressions.

``ordered(key)`` is the per-symbol time order; ``rows(n)`` the frame of the
current bar and the ``n - 1`` before it.  The rolling helpers return null
until the frame holds ``n`` non-null inputs, which is how every moving
statistic here treats warm-up and gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

EXACT = "decimal(30,18)"


def ordered(key: str | list[str] = "symbol", time: str = "time") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy(time)


def rows(n: int, key: str | list[str] = "symbol", time: str = "time") -> WindowSpec:
    return ordered(key, time).rowsBetween(-(n - 1), 0)


def cumulative(key: str | list[str] = "symbol", time: str = "time") -> WindowSpec:
    return ordered(key, time).rowsBetween(Window.unboundedPreceding, 0)


def whole(key: str | list[str] = "symbol") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys)


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full(n: int, x: Column | str, value: Column, key="symbol", time="time") -> Column:
    """``value`` when the last ``n`` rows all carry a non-null ``x``, else null."""
    return F.when(F.count(col(x)).over(rows(n, key, time)) == n, value)


def rolling_mean(x: Column | str, n: int, key="symbol", time="time") -> Column:
    w = rows(n, key, time)
    return full(n, x, F.avg(col(x)).over(w), key, time)


def rolling_sum(x: Column | str, n: int, key="symbol", time="time") -> Column:
    return full(n, x, F.sum(col(x)).over(rows(n, key, time)), key, time)


def rolling_max(x: Column | str, n: int, key="symbol", time="time") -> Column:
    return full(n, x, F.max(col(x)).over(rows(n, key, time)), key, time)


def rolling_min(x: Column | str, n: int, key="symbol", time="time") -> Column:
    return full(n, x, F.min(col(x)).over(rows(n, key, time)), key, time)


def rolling_std(x: Column | str, n: int, sample: bool = True, key="symbol", time="time") -> Column:
    f = F.stddev_samp if sample else F.stddev_pop
    return full(n, x, f(col(x)).over(rows(n, key, time)), key, time)


def rolling_var(x: Column | str, n: int, key="symbol", time="time") -> Column:
    return full(n, x, F.var_samp(col(x)).over(rows(n, key, time)), key, time)


def prev(x: Column | str, k: int = 1, key="symbol", time="time") -> Column:
    return F.lag(col(x), k).over(ordered(key, time))


def nxt(x: Column | str, k: int = 1, key="symbol", time="time") -> Column:
    return F.lead(col(x), k).over(ordered(key, time))


def safe_div(a: Column, b: Column) -> Column:
    """``a / b``; null when ``b`` is zero or either side is null (ANSI-safe)."""
    return F.try_divide(a, b)


def with_exact_windows(df: DataFrame, x: str, lengths, means: bool = True, above: bool = True,
                       key: str = "symbol", time: str = "time", prefix: str = "ma") -> DataFrame:
    """Append ``{prefix}{n}`` (exact n-row mean as double) and/or ``above{n}`` for every ``n`` in ``lengths``.

    A sliding ``ROWS BETWEEN n-1 PRECEDING`` frame re-aggregates its whole
    frame for every row (O(rows x n)).  Here one running frame per symbol
    carries the decimal sum and the count of non-null values (O(rows)); the
    n-row window is the running value minus the running value n rows back,
    which is exact in decimal arithmetic.  A window is full when it holds n
    non-null values; ``above{n}`` is ``n * x > sum`` compared exactly, false
    (never null) otherwise.
    """
    d = F.col(x).cast(EXACT)
    run = cumulative(key, time)
    df = df.withColumns({"_cs": F.coalesce(F.sum(d).over(run), F.lit(0).cast(EXACT)),
                         "_cc": F.count(F.col(x)).over(run)})
    back = ordered(key, time)
    cols = {}
    for n in lengths:
        cols[f"_ws{n}"] = F.col("_cs") - F.coalesce(F.lag("_cs", n).over(back), F.lit(0).cast(EXACT))
        cols[f"_wc{n}"] = F.col("_cc") - F.coalesce(F.lag("_cc", n).over(back), F.lit(0))
    df = df.withColumns(cols)
    out = {}
    for n in lengths:
        full = F.col(f"_wc{n}") == n
        if means:
            out[f"{prefix}{n}"] = F.when(full, (F.col(f"_ws{n}") / F.lit(n)).cast("double"))
        if above:
            out[f"above{n}"] = F.coalesce(full & (d * F.lit(n).cast("decimal(4,0)") > F.col(f"_ws{n}")), F.lit(False))
    drop = ["_cs", "_cc"] + [f"_ws{n}" for n in lengths] + [f"_wc{n}" for n in lengths]
    return df.withColumns(out).drop(*drop)


def with_long_extremes(df: DataFrame, x: str, n: int, key: str = "symbol", time: str = "time",
                       high: str = "_hi", low: str = "_lo") -> DataFrame:
    """Append ``high`` and ``low``: max and min of ``x`` over this row and the ``n - 1`` before it.

    Null unless all ``n`` rows carry a non-null ``x``.  A sliding max frame is
    re-evaluated over its whole frame for every row; here the extremes come
    from doubling: ``m[2k](t) = greatest(m[k](t), m[k](t - k))`` for powers of
    two up to ``p <= n``, then ``greatest(m[p](t), m[p](t - (n - p)))`` (the two
    spans overlap, which max and min ignore).  That is about ``log2(n)`` lag
    passes over one sort, O(rows log n), and exact.
    """
    back = ordered(key, time)
    run = cumulative(key, time)
    df = df.withColumns({"_xc": F.count(F.col(x)).over(run), "_mx1": F.col(x), "_mn1": F.col(x)})
    k = 1
    while 2 * k <= n:
        df = df.withColumns({
            f"_mx{2 * k}": F.greatest(F.col(f"_mx{k}"), F.lag(f"_mx{k}", k).over(back)),
            f"_mn{2 * k}": F.least(F.col(f"_mn{k}"), F.lag(f"_mn{k}", k).over(back)),
        }).drop(f"_mx{k}", f"_mn{k}")
        k *= 2
    rest = n - k
    full_window = (F.col("_xc") - F.coalesce(F.lag("_xc", n).over(back), F.lit(0))) == n
    hi = F.col(f"_mx{k}") if rest == 0 else F.greatest(F.col(f"_mx{k}"), F.lag(f"_mx{k}", rest).over(back))
    lo = F.col(f"_mn{k}") if rest == 0 else F.least(F.col(f"_mn{k}"), F.lag(f"_mn{k}", rest).over(back))
    return df.withColumns({high: F.when(full_window, hi), low: F.when(full_window, lo)}).drop(
        "_xc", f"_mx{k}", f"_mn{k}")
