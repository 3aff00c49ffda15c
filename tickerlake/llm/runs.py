"""Periodic runs of words: stretches that repeat a phrase back to back.

Two positions at distance q start a run of period q when the words from them on
agree for at least q words and no position between them agrees with them for as
long.  To find such neighbours, a text's positions are put in suffix order and
united with their neighbours there by decreasing length of the common prefix.  A
union-find keeps every class's positions in text order, so the pairs that become
neighbours in a union are exactly the candidates.

Only positions whose next ``SEED`` words occur again in the text can take part,
which leaves few of them in ordinary prose.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import SPACE, Words, chain, mix, runs_within, split_words

#: Words in the shortest run.  Its later period then holds half of them, so its positions share at least SEED words.
SHORTEST = 12
SEED = SHORTEST // 2
#: Texts are handled together up to about this many characters, or one by one beyond it.
CHARACTERS = 4_000_000


def suffix_order(phrase: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common): positions sorted by the phrases from them on, and how many phrases each shares with the next.

    ``place`` are ascending positions and ``phrase`` numbers theirs; a position
    that is not in ``place`` differs from all others.
    """
    size = len(place)
    where = np.full(int(place[-1]) + 2 if size else 1, -1, np.int64)
    where[place] = np.arange(size)
    ranks, step = [np.unique(phrase, return_inverse=True)[1]], 1

    def after(level: np.ndarray, of: np.ndarray, distance: np.ndarray | int) -> np.ndarray:
        """Ranks ``distance`` positions after the places ``of``; outside ``place`` each position has a high one of its own."""
        at = place[of] + distance
        to = where[np.minimum(at, len(where) - 1)]
        return np.where(to >= 0, level[to], size + np.arange(len(of)))

    everything = np.arange(size)
    while size and ranks[-1].max() < size - 1:
        pair = ranks[-1] * np.int64(2 * size) + after(ranks[-1], everything, step)
        ranks.append(np.unique(pair, return_inverse=True)[1])
        step *= 2
    order = np.argsort(ranks[-1], kind="stable")
    left, right, common = order[:-1], order[1:], np.zeros(max(size - 1, 0), np.int64)
    for level in reversed(ranks):
        a, b = place[left] + common, place[right] + common
        a, b = where[np.minimum(a, len(where) - 1)], where[np.minimum(b, len(where) - 1)]
        same = (a >= 0) & (b >= 0) & (level[a] == level[b])
        common[same] += step
        step //= 2
    return order, common


def neighbours(place: np.ndarray, common: np.ndarray) -> list[tuple[int, int, int]]:
    """(earlier, later, common) of positions that become neighbours at a distance of at most their common length.

    ``place`` is in suffix order and ``common[k]`` what its entries k and k + 1 have in common; 0 keeps them apart.
    """
    root, members, found = list(range(len(place))), [[p] for p in place.tolist()], []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    lengths = common.tolist()
    for k in np.argsort(-common, kind="stable")[:np.count_nonzero(common)].tolist():
        length, a, b = lengths[k], find(k), find(k + 1)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        root[b], large, small = a, members[a], members[b]
        last = None
        for i, p in enumerate(small):
            at = bisect(large, p)
            if at and large[at - 1] != last and p - large[at - 1] <= length:
                found.append((large[at - 1], p, length))
            if at < len(large) and large[at] - p <= length and (i + 1 == len(small) or small[i + 1] > large[at]):
                found.append((p, large[at], length))
            large.insert(at, p)
            last = p
        members[b] = []
    return found


def find_runs(words: Words) -> np.ndarray:
    """Every run of the texts as a row (start, length, period), by start and period; starts count through all texts."""
    text = words.text_of_word()
    fits = np.flatnonzero(runs_within(words.first, SEED))
    phrase = mix(chain(words.keys, SEED)[fits] + mix(text[fits].astype(np.uint64)))
    _, number, times = np.unique(phrase, return_inverse=True, return_counts=True)
    again = times[number] > 1
    place, number = fits[again], number[again]
    order, common = suffix_order(number, place)
    place, number = place[order], number[order]
    if not len(place):
        return np.zeros((0, 3), np.int64)
    common = np.where(common > 0, common + SEED - 1, 0)
    # A phrase whose closest occurrences lie further apart than any two of them agree starts no run.
    heads = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    sizes = np.diff(np.append(heads, len(place)))
    by_place = np.lexsort((place, np.repeat(np.arange(len(heads)), sizes)))
    gaps = np.append(np.diff(place[by_place]), 0)
    gaps[np.append(heads[1:], len(place)) - 1] = np.iinfo(np.int64).max
    hopeful = np.repeat(np.minimum.reduceat(gaps, heads) <= np.maximum.reduceat(np.append(common, 0), heads), sizes)
    kept = np.flatnonzero(hopeful)
    found = np.array(neighbours(place[kept], np.append(common, 0)[kept][:-1]), np.int64).reshape(-1, 3)
    first, later, length = found.T
    leftmost = (first == words.first[text[first]]) | (words.keys[first - 1] != words.keys[later - 1])
    period = later - first
    found = np.stack([first, period + length, period], 1)[leftmost & (period + length >= SHORTEST)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that a run repeats after its first period."""
    edges = np.zeros(len(words.keys) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    bounds = np.stack([words.starts, words.ends], 1).reshape(-1)
    spans = pa.StringArray.from_buffers(
        max(len(bounds) - 1, 0), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(words.data)))
    offsets = np.append(0, np.cumsum(kept))[words.first].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, spans.take(pa.array(2 * np.flatnonzero(kept)))), " ")


def periodic_runs(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The periodic runs of every text and the text without their repetitions.

    Returns the column ``keep`` of ``docs``, runs (start, length and period in
    words, by start and period) and collapsed.  A run is a stretch of at least
    12 words and two periods in which words one period apart are identical; it
    has its smallest period and no neighbouring word extends it.  Words are cut
    at ASCII white space and compared with their case.  collapsed joins the
    words by one space, less those that some run holds after its first period.

    Every row is handled by itself, repeated ones too; a null text has no words
    and gives an empty collapsed text.  Other columns are ignored.  A task holds
    one text, or several of ``CHARACTERS`` characters together, at a time.
    """
    schema = "kept {}, runs array<struct<start:long,length:long,period:long>>, collapsed string".format(
        docs.schema[keep].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHARACTERS, "right")))
                part = batch.slice(at, end - at)
                words = split_words(part.column(1), SPACE, fold=False)
                found = find_runs(words)
                text = np.searchsorted(words.first, found[:, 0], "right") - 1
                columns = [found[:, 0] - words.first[text], found[:, 1], found[:, 2]]
                rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, rows), collapsed(words, found)],
                    names=["kept", "runs", "collapsed"])
                at = end

    return docs.select(F.col(keep).alias("kept"), "text").mapInArrow(run, schema).withColumnRenamed("kept", keep)
