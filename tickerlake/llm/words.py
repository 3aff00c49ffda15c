"""Whole-batch word splitting and hashing over Arrow text columns.

Word statistics over a large corpus spend their time cutting texts into words
and turning words into keys.  The helpers here do both for a whole Arrow batch
at once on its UTF-8 bytes: a word's key is a 64-bit polynomial hash read from
one running sum over the bytes, so the cost per byte does not depend on the
number of words.  Keys are equal in every process and on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 18
_FILTER = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_MULTIPLIER, _BLOCK + 1)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 1 << 64), _BLOCK + 1)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
#: A 64-bit value per byte, by whether A-Z share those of a-z.
_BYTE = {True: _VALUES[_FOLDED], False: _VALUES}


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags marking the bytes in the given inclusive ranges as word separators."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """The words of a batch of texts: byte bounds and keys, and each text's first word (one more entry than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    keys: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """For every word, the position of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def word(self, i: int) -> bytes:
        """The word's bytes with A-Z in lower case."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().lower()


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, one after another, and the offsets of each text; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit keys of ascending, disjoint, non-empty byte spans; with ``fold``, A-Z count as a-z."""
    keys, values = np.empty(len(starts), np.uint64), _BYTE[fold]
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _BLOCK, "right"))
        if j <= i:  # one span longer than a block: shift and add its parts
            total, shift = np.uint64(0), np.uint64(1)
            for at in range(base, ends[i], _BLOCK):
                part = values[data[at:min(at + _BLOCK, ends[i])]]
                total = total + (part * _POWER[:len(part)]).sum(dtype=np.uint64) * shift
                shift = shift * _POWER[_BLOCK]
            keys[i] = total
            i += 1
            continue
        running = np.zeros(ends[j - 1] - base + 1, np.uint64)
        np.cumsum(values[data[base:ends[j - 1]]] * _POWER[:len(running) - 1], out=running[1:])
        keys[i:j] = (running[ends[i:j] - base] - running[starts[i:j] - base]) * _INVERSE[starts[i:j] - base]
        i = j
    return mix(keys + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array | pa.ChunkedArray, separator: np.ndarray = SPACE, fold: bool = True) -> Words:
    """Cut every text of the column into words (maximal runs without separator bytes) and hash them.

    With ``fold``, words that differ only in the case of A-Z have the same key.
    """
    data, bounds = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64))
    outside = separator[data]
    inside = ~outside
    edge = inside.copy()
    edge[1:] &= outside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    edge[heads] = inside[heads]
    starts = np.flatnonzero(edge)
    edge = inside.copy()
    edge[:-1] &= outside[1:]
    tails = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    edge[tails] = inside[tails]
    ends = np.flatnonzero(edge) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds), hash_spans(data, starts, ends, fold))


def chain(keys: np.ndarray, n: int) -> np.ndarray:
    """Keys of the runs of ``n`` consecutive keys along the first axis, by first position (``n - 1`` fewer than ``keys``)."""
    size = max(len(keys) - n + 1, 0)
    out = np.zeros((size, *keys.shape[1:]), np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += keys[k:k + size]
    return mix(out + np.uint64(n))


def runs_within(first: np.ndarray, n: int) -> np.ndarray:
    """Which run positions of ``chain(keys, n)`` lie inside one text."""
    total = int(first[-1])
    ok = np.ones(max(total - n + 1, 0), bool)
    for k in range(1, n):
        at = first[1:-1] - k
        ok[at[(at >= 0) & (at < len(ok))]] = False
    return ok


@dataclass
class Lookup:
    """Finds which of many keys are in a small sorted set; a bit table turns most others away first."""

    keys: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Lookup:
        seen = np.zeros(_FILTER, bool)
        seen[keys & np.uint64(_FILTER - 1)] = True
        return cls(np.unique(keys), seen)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``keys`` of members, their places in the set)."""
        at = np.flatnonzero(self.seen[keys & np.uint64(_FILTER - 1)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[place] == keys[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[same], place[same]
