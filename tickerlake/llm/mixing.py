"""Mixing the sources of a corpus to target weights by entropy balancing.

Every document gets a rate, the number of times that the mix should hold it.
Of all rates that give each source its target number of words, those closest to
one per document in relative entropy are chosen.  They are exponential in a
document's size, ``exp(slope * size)``, up to the highest rate allowed, and a
source's slope is the minimum of a convex dual problem that Newton's method finds.

Documents of one source and size have the same rate, so the iterations run on the
counts of documents by source and size, not on the documents.  Rates then become
whole copies: first per count, so that a source's total meets its target within
a few words, then per document by a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stage import staged, text_key

MOST = 3
#: Documents of one source and size are spread over this many groups, which are numbered apart.
SLOTS = 1024
#: Newton's method ends when each source is within this share of its target.
CLOSE = 1e-6
TURNS = 100
#: Turns of rounding that one job takes.
CORRECTIONS = 6


def origin(source: str = "source") -> Column:
    """A source as a key that is never null; sorted by code point, with null last."""
    name = F.col(source).cast("string")
    return F.struct(name.isNull().alias("none"), F.coalesce(name, F.lit("")).alias("name"))


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(origin, weight) of every source: the weights in turn, in the order of the sources."""
    ordered = staged(docs.select(origin().alias("origin")).distinct().repartitionByRange("origin").sortWithinPartitions(
        "origin").select("origin", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "sources")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    place = F.pmod(F.col("at") + F.col("shift"), F.lit(len(weights))).cast("int")
    return ordered.join(parts, "part").select("origin", F.array(*map(F.lit, weights))[place].cast("double").alias("weight"))


def targets(sources: DataFrame, most: int = MOST) -> DataFrame:
    """``sources`` (origin, source_size, weight) with the target of each.

    Targets share out the size of all sources by weight.  None exceeds ``most``
    times its source's size; what is over goes to the others by weight.
    """
    limit, level = most * F.col("source_size"), 0.0
    while True:
        full = limit <= F.col("weight") * level
        found = sources.agg(F.sum("source_size").alias("total"), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)).alias("given"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not found["weight"]:
            return sources.withColumn("target", F.when(F.col("weight") > 0, limit).otherwise(0).cast("double"))
        raised = (found["total"] - found["given"]) / found["weight"]
        if raised <= level:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))
        level = raised


def slopes(cells: DataFrame, sources: DataFrame, most: int = MOST) -> DataFrame:
    """(origin, slope) for which the rates of ``cells`` (origin, size, n) give each of ``sources`` its target.

    Newton steps on the logarithm of a source's words; one that leaves the range
    known to hold the solution is replaced by halving that range.
    """
    least = cells.filter("size > 0").groupBy("origin").agg(F.min("size").alias("least"))
    ratio = F.log(F.col("target") / F.col("source_size"))
    steepest = F.log(F.lit(float(most))) / F.col("least")  # every document has the highest rate
    state = sources.filter("target > 0").join(least, "origin").select(
        "origin", "target", F.when(F.col("target") >= most * F.col("source_size"), steepest).otherwise(0.0).alias("slope"),
        F.least(ratio / F.col("least"), F.lit(0.0)).alias("low"), F.when(ratio > 0, steepest).otherwise(0.0).alias("high"))
    rate = F.exp(F.col("slope") * F.col("size"))
    words = F.sum(F.col("n") * F.col("size") * F.least(rate, F.lit(float(most))))
    growth = F.sum(F.when(rate < most, F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0))
    for _ in range(TURNS):
        at = cells.filter("size > 0").join(state, "origin").groupBy("origin", "target", "slope", "low", "high").agg(
            words.alias("words"), growth.alias("growth"))
        at = at.withColumns({"low": F.when(F.col("words") <= F.col("target"), F.col("slope")).otherwise(F.col("low")),
                             "high": F.when(F.col("words") >= F.col("target"), F.col("slope")).otherwise(F.col("high")),
                             "done": F.abs(F.col("words") - F.col("target")) <= CLOSE * F.col("target")})
        step = F.col("slope") - F.try_divide(F.log(F.col("words") / F.col("target")) * F.col("words"), F.col("growth"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        state = staged(at.select("origin", "target", F.when(F.col("done"), F.col("slope")).when(inside, step).otherwise(
            (F.col("low") + F.col("high")) / 2).alias("slope"), "low", "high", "done"), "slopes")
        if state.filter("not done").isEmpty():
            break
    return state.select("origin", "slope")


def whole_copies(cells: DataFrame, most: int = MOST) -> DataFrame:
    """``cells`` (origin, size, n, target, rate) with the whole copies that all documents of each have together.

    Each cell is rounded by itself.  Then, in turns, every source adds or
    removes copies of the largest size that still fits into what it lacks or has
    too much, until none does.  A task holds the cells of a source: k different
    sizes take a source of k * k / 2 words at least, so they stay few.
    """
    own = Window.partitionBy("origin")
    room = F.when(F.col("off") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    fits = (F.col("room") > 0) & (F.col("size") > 0) & (F.col("size") <= F.abs("off"))
    change = F.signum("off") * F.least(F.col("room"), F.floor(F.abs("off") / F.col("size")))
    cells = cells.withColumn("copies", F.round(F.col("n") * F.col("rate")).cast("long"))
    while True:
        for _ in range(CORRECTIONS):
            cells = cells.withColumn("off", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(own)).withColumn("room", room)
            cells = cells.withColumn("chosen", F.max(F.when(fits, F.col("size"))).over(own) == F.col("size"))
            cells = cells.withColumn("copies", F.col("copies") + F.when(F.col("chosen"), change.cast("long")).otherwise(0))
        cells = staged(cells, "copies")
        if cells.filter("chosen").isEmpty():
            return cells.drop("off", "room", "chosen")


def mix(docs: DataFrame, weights: DataFrame, most: int = MOST) -> DataFrame:
    """How many copies of each document a mix of the sources holds.

    ``weights`` gives (origin, weight), see ``origin``; a source without one is
    left out of the mix.  Returns per document doc_id, text_key, size (its
    words), source_size (those of its source), target (its source's) and copies,
    from 0 to ``most``.  A null source is a source of its own; a null or empty text
    has no words and no copies; rows that repeat a doc_id are documents of their
    own.  Equal input gives equal copies.  Other columns are ignored; an empty
    table gives an empty result.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    sized = docs.select("doc_id", text_key().alias("text_key"), origin().alias("origin"), size.alias("size"))
    sized = staged(sized.withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(SLOTS)).cast("int")), "sizes")
    slots = staged(sized.groupBy("origin", "size", "slot").agg(F.count("*").alias("slot_n")), "slots")
    cells = staged(slots.groupBy("origin", "size").agg(F.sum("slot_n").alias("n")), "cells")
    sources = cells.groupBy("origin").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")).join(weights, "origin", "left")
    sources = staged(targets(staged(sources.fillna(0.0, ["weight"]), "weighted"), most), "targets")

    rate = F.least(F.exp(F.col("slope") * F.col("size")), F.lit(float(most)))
    rated = cells.join(sources, "origin").join(slopes(cells, sources, most), "origin", "left").withColumn(
        "rate", F.when((F.col("size") > 0) & F.col("slope").isNotNull(), rate).otherwise(0.0))
    rounded = whole_copies(rated.drop("slope", "weight"), most)

    upto = Window.partitionBy("origin", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    shared = slots.join(rounded, ["origin", "size"]).withColumn("upto", F.sum("slot_n").over(upto))
    share = "cast(copies as decimal(18,0)) * cast({} as decimal(18,0)) div n"
    shared = shared.withColumn("copies", F.expr(share.format("upto")) - F.expr(share.format("upto - slot_n")))
    order = Window.partitionBy("origin", "size", "slot").orderBy(F.xxhash64("text_key", "doc_id"), "doc_id", "text_key")
    placed = sized.withColumn("place", F.row_number().over(order)).join(shared, ["origin", "size", "slot"])
    copies = F.floor(F.col("copies") / F.col("slot_n")) + (F.col("place") <= F.col("copies") % F.col("slot_n")).cast("long")
    return placed.select("doc_id", "text_key", "size", "source_size", "target", copies.alias("copies"))
