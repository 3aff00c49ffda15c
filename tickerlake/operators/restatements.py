"""Daily bars whose fetches stand on different price bases.

After a dividend or split the source restates all earlier prices, but a fetch
re-reads only the last days.  Older stored bars then keep the old basis, and the
series jumps.  Two fetches in a row share at least a session, whose two closes
give the factor between their bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.bars import by_symbol
from tickerlake.sources.tables import PRICE_COLUMNS, nan_to_null

C = F.col


def rebased_history(bars: DataFrame) -> DataFrame:
    """One row per (symbol, time) from its latest fetch, with prices on the basis of the symbol's latest fetch.

    ``adj_factor`` is what open, high, low and close were multiplied by: the
    product, over all later fetches of the symbol, of the close in the fetch
    over the close in the one before it, on the latest session where both are
    above 0.  Fetches without such a session count as 1.  All windows are per
    symbol, so the fetched rows are exchanged once.
    """
    close = C("close")
    usable = F.when((close > 0) & (close < float("inf")), close)
    rows = by_symbol(bars.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})).dropDuplicates(["symbol", "time", "fetched_at"])
    rows = rows.withColumn("_fetch", F.dense_rank().over(Window.partitionBy("symbol").orderBy("fetched_at")))

    session = Window.partitionBy("symbol", "time").orderBy("_fetch")
    shared = F.lag("_fetch").over(session) == C("_fetch") - 1
    rows = rows.withColumns({"_factor": F.when(shared, usable / F.lag(usable).over(session)),
                             "_latest": F.lead("_fetch").over(session).isNull()})
    last_shared = F.max(F.when(C("_factor").isNotNull(), C("time"))).over(Window.partitionBy("symbol", "_fetch"))
    rows = rows.withColumn("_factor", F.when(C("time") == last_shared, C("_factor")))

    later = Window.partitionBy("symbol").orderBy(C("_fetch").desc()).rangeBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("_factor").over(later), F.lit(1.0))
    out = rows.withColumn("adj_factor", factor).filter("_latest")
    return out.select("symbol", "time", *((C(c) * C("adj_factor")).alias(c) for c in PRICE_COLUMNS), "volume", "fetched_at", "adj_factor")


def rescaled_symbols(rebased: DataFrame) -> DataFrame:
    """The symbols with bars on an older basis: how many, up to which session, and the factor of the oldest."""
    moved = rebased.filter("adj_factor <> 1")
    return moved.groupBy("symbol").agg(F.count("*").alias("bars"), F.max("time").alias("last_session"),
                                       F.min_by("adj_factor", "time").alias("oldest_factor"))


def with_changes(stored: DataFrame | None, fetched: DataFrame) -> DataFrame:
    """``stored`` and ``fetched`` bars with what each fetched bar did: added, corrected or unchanged; null for stored ones.

    ``stored`` has one row per (symbol, time) and ``fetched`` one per (symbol,
    time, fetch_date).  Each is compared with the one before it, so any number of
    fetches takes one pass.  ``last`` marks the rows that make the new table.
    """
    rows = fetched if stored is None else fetched.unionByName(stored, allowMissingColumns=True)
    values = F.struct(*PRICE_COLUMNS, "volume")
    key = Window.partitionBy("symbol", "time").orderBy("fetch_date")
    before = F.lag(values).over(key)
    change = F.when(before.isNull(), "added").when(before.eqNullSafe(values), "unchanged").otherwise("corrected")
    return rows.withColumns({"change": F.when(C("fetch_date").isNotNull(), change), "last": F.lead("symbol").over(key).isNull()})
