"""Near-duplicate documents by b-bit MinHash.

Every document's set of word shingles is reduced to the minima of many hash
functions.  Bands of whole minima propose pairs; of each minimum, once its bits
are mixed, only the low two are kept for comparing them, so a pair's similarity
is estimated by counting bits, corrected for the quarter of unequal minima whose
low bits agree by chance.  Unmixed, the low bits of two shingles' hashes would
agree for all hash functions or for none.  Pairs that may reach the threshold are confirmed on the full sets.

Groups of thousands of near copies are never expanded into all pairs.  A
band's members are first compared with its smallest one, then, in a few turns,
with one member that this has left in another component.  Only members still in
different components after that are compared with each other, in one of the bands
they share.  Each band's members are first set against its largest component's
root: how two texts differ from the same third one bounds what they share closely
enough to leave out nearly all pairs just under the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import components
from tickerlake.llm.stage import near, staged
from tickerlake.llm.words import SPACE, chain, mix, split_words

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 32, 5
#: The bands' minima give a first estimate of a pair's similarity; those of all hash functions a finer one.
BANDED, HASHES = BANDS * ROWS, 1024
TURNS = 2
BLOCK = 4096
#: Bits in the map of a text's differences from its center.
MAP = 512
_LANES = 0x5555555555555555
_ODD = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_PLUS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct ``n``-word shingles of each text as sorted keys; a text of fewer words is one shingle, one of none empty."""
    words = split_words(texts, SPACE)
    runs, out = chain(words.keys, n), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        own = runs[a:b - n + 1] if b - a >= n else chain(words.keys[a:b], b - a)[:b > a]
        out.append(np.unique(own))
    return out


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of every hash function over each of the sets, none empty: one row per set."""
    out = np.empty((HASHES, len(sets)), np.uint32)
    sizes = np.array([len(s) for s in sets])
    cuts = np.cumsum(sizes)
    a = 0
    while a < len(sets):
        b = max(a + 1, int(np.searchsorted(cuts, cuts[a] - sizes[a] + 50_000)))
        values = np.concatenate(sets[a:b]).astype(np.uint32)
        first = cuts[a:b] - sizes[a:b] - (cuts[a] - sizes[a])
        for k in range(HASHES):
            out[k, a:b] = np.minimum.reduceat(values * _ODD[k] + _PLUS[k], first)
        a = b
    return out.T


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit key of its shingle set, band keys and packed low bits."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>, more array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes = np.arange(0, 64, 2, dtype=np.uint64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part.column(1), shingle)
                full = [k for k, s in enumerate(sets) if len(s)]
                least = minima([sets[k] for k in full])
                grouped = least[:, :BANDED].reshape(len(full), BANDS, ROWS).astype(np.uint64)
                keys = chain(np.moveaxis(grouped, 2, 0), ROWS)[0] + np.arange(BANDS, dtype=np.uint64)
                low = mix(least.astype(np.uint64)) & np.uint64(3)
                bits = (low.reshape(len(full), HASHES // 32, 32) << lanes).sum(axis=2, dtype=np.uint64)
                bands, packed, more = [[]] * len(sets), [[]] * len(sets), [[]] * len(sets)
                for k, own, low in zip(full, mix(keys).view(np.int64).tolist(), bits.view(np.int64).tolist(), strict=True):
                    bands[k], packed[k], more[k] = own, low[:BANDED // 32], low[BANDED // 32:]
                sums = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64).tolist() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s[0] for s in sums], pa.int64()),
                     pa.array([s[1] for s in sums], pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                     pa.array(packed, pa.list_(pa.int64())), pa.array(more, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits", "more"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, schema)


def _unequal(x: Column, y: Column) -> Column:
    """How many of the two-bit fields of two numbers differ."""
    x = x.bitwiseXOR(y)
    return F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(F.lit(_LANES)))


def _estimated(unequal: Column, hashes: int, percent: int) -> Column:
    """Whether a similarity of ``percent`` is at most four standard deviations above the one that ``unequal`` low bits suggest."""
    equal = 0.25 + 0.75 * percent / 100
    return (1 - unequal / hashes - 0.25) / 0.75 >= percent / 100 - 4 * (equal * (1 - equal) / hashes) ** 0.5 / 0.75


def likely(percent: int) -> Column:
    """Whether sizes and the bands' low bits of two sketches a and b allow a similarity of ``percent``."""
    unequal = F.lit(0)
    for k in range(BANDED // 32):
        unequal = unequal + _unequal(F.col("a_bits")[k], F.col("b_bits")[k])
    small, large = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    return (100 * small >= percent * large) & _estimated(unequal, BANDED, percent)


def likelier(percent: int) -> Column:
    """``likely`` by the low bits of the other hash functions."""
    unequal = F.aggregate(F.zip_with("a_more", "b_more", _unequal), F.lit(0), lambda total, n: total + n)
    return _estimated(unequal, HASHES - BANDED, percent)


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the text of both."""
    pairs = staged(pairs.select("a", "b").distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")
    texts = staged(near(texts, "id", wanted).join(wanted, "id", "left_semi"), "texts")
    return pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a").select("a", "b", "a_text", "b_text")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least ``percent``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                left, right = shingle_sets(part.column(2), shingle), shingle_sets(part.column(3), shingle)
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)]
                good = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(shared, left, right, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    return _with_texts(pairs, docs).mapInArrow(compare, "a long, b long")


PARTS = ("gone", "new")
DIFFERENCES = "center long, id long, center_size long, center_key long, " + ", ".join(
    f"{part}_n long, {part}_extra long, {part}_bits array<long>" for part in PARTS)


def differences(pairs: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """How the shingle set of each text b differs from that of its center a: what is gone and what is new.

    Both parts are given by their size, a bitmap of ``MAP`` bits, and how many
    shingles share a bit with another of the part.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                centers, own = shingle_sets(part.column(2), shingle), shingle_sets(part.column(3), shingle)
                columns: list[list] = [[len(c) for c in centers], [int(c.sum(dtype=np.uint64).view(np.int64)) for c in centers]]
                for from_sets, without in ((centers, own), (own, centers)):
                    rest = [np.setdiff1d(x, y, assume_unique=True) for x, y in zip(from_sets, without, strict=True)]
                    places = [np.unique(mix(r) % np.uint64(MAP)) for r in rest]
                    maps = np.zeros((len(rest), MAP), bool)
                    for row, place in zip(maps, places, strict=True):
                        row[place.astype(np.int64)] = True
                    columns += [[len(r) for r in rest], [len(r) - len(x) for r, x in zip(rest, places, strict=True)],
                                np.packbits(maps, axis=1).view(np.int64).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(c, pa.list_(pa.int64()) if k in (4, 7) else pa.int64()) for k, c in enumerate(columns))],
                    names=[column.split()[0] for column in DIFFERENCES.split(", ")])

    return _with_texts(pairs, docs).mapInArrow(compare, DIFFERENCES)


def possible(percent: int) -> Column:
    """Whether the differences of a and b from the same center allow a similarity of ``percent``.

    Two texts share what neither lacks of the center, and what is new in both.
    The bitmaps never put the shared part of two differences too low, so no pair
    that reaches ``percent`` is left out.
    """
    shared = F.col("a_center_size") - F.col("a_gone_n") - F.col("b_gone_n")
    for part in PARTS:
        bits = F.lit(0)
        for k in range(MAP // 64):
            bits = bits + F.bit_count(F.col(f"a_{part}_bits")[k].bitwiseAND(F.col(f"b_{part}_bits")[k]))
        shared = shared + F.least(f"a_{part}_n", f"b_{part}_n", bits + F.least(f"a_{part}_extra", f"b_{part}_extra"))
    return (F.col("a_center_key") != F.col("b_center_key")) | ((100 + percent) * shared >= percent * (F.col("a_size") + F.col("b_size")))


def near_copies(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle``-word shingles (A-Z in
    lower case, words between ASCII white space) overlap by ``percent`` of
    their union; component_id is the smallest doc_id that links lead to, and
    that document is kept.  A text without words is linked with nothing, nor is
    a row without doc_id (kept, with a null component).  Rows that repeat a
    doc_id count as one document with the links of each.  Other columns are
    ignored; an empty table gives an empty result.
    """
    sketches = staged(signatures(docs, shingle), "sketches")
    sets = sketches.filter("doc_id is not null and n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("id"))
    equal = sketches.filter("doc_id is not null").join(sets, ["n_shingles", "set_a", "set_b"])
    equal = staged(equal.filter("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")).distinct(), "equal")
    alone = sketches.filter("doc_id is not null and n_shingles > 0").join(
        equal.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    alone = staged(alone.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bits", "more", "bands")
                   .dropDuplicates(["id"]), "alone")
    bands = alone.select("id", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("members")).filter("members > 1")
    members = staged(bands.join(first, "band"), "members")

    def sketch(side: str) -> DataFrame:
        return alone.select(F.col("id").alias(side), F.col("size").alias(f"{side}_size"), F.col("bits").alias(f"{side}_bits"))

    stars = members.filter("id <> a").select("a", F.col("id").alias("b")).distinct()
    stars = stars.join(sketch("a"), "a").join(sketch("b"), "b").filter(likely(percent))
    links = staged(confirmed(stars, docs, shingle, percent), "stars")
    for turn in range(TURNS + 1):
        roots = components(links)
        rooted = members.filter("members > 2").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        split = rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least <> most")
        rooted = staged(rooted.join(split.select("band", "least"), "band"), "rooted")
        if turn == TURNS or rooted.isEmpty():
            break
        chosen = F.struct(F.xxhash64("id", F.lit(turn)), "id", "root")
        leaders = rooted.filter("root <> least").groupBy("band").agg(F.min(chosen).alias("leader"))
        pairs = rooted.join(leaders, "band").filter("root <> leader.root").select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
        pairs = pairs.distinct().join(sketch("a"), "a").join(sketch("b"), "b").filter(likely(percent))
        found = staged(confirmed(pairs, docs, shingle, percent), "found")
        if found.isEmpty():
            break
        links = staged(links.unionByName(found), "linked")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    centers = rooted.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("center"))
    rest = rooted.filter("id <> a").join(centers, "band")
    apart = staged(differences(rest.select(F.col("center").alias("a"), F.col("id").alias("b")), docs, shingle), "differences")
    known = ["id", "root", "size", "bits", "more", "bands", *(c for c in apart.columns if c not in ("id", "center"))]
    rest = rest.join(apart, ["id", "center"]).join(alone, "id").select(
        "band", *known, F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    sides = [rest.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         *(F.col(c).alias(f"{side}_{c}") for c in (*known, "own"))) for side in ("a", "b")]
    crossing = (F.col("a_id") < F.col("b_id")) & (F.col("a_root") != F.col("b_root")) & (
        (F.col("low") == F.col("high")) | (F.col("a_own") != F.col("b_own")))
    once = F.array_min(F.array_intersect("a_bands", "b_bands")) == F.col("band")
    others = sides[0].join(sides[1], ["band", "low", "high"]).filter(
        crossing & likely(percent) & possible(percent) & likelier(percent) & once).select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    more = confirmed(others, docs, shingle, percent)

    roots = components(links.unionByName(more).unionByName(equal))
    return sketches.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"), F.col("root").isNull().alias("kept"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they were."""
    gone = near_copies(docs, shingle, percent).filter("not kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"))
    return rows.join(gone, "id", "left_anti").select("document.*")
