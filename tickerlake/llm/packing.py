"""Packing tokenised documents into training sequences of near-equal length.

A document first fills whole sequences; its remainder joins others.  The
remainders of many documents are spread over as few windows as can hold them
by multiway Karmarkar-Karp differencing: the two partial partitions that are
most out of balance are merged with their imbalances opposed, until one is
left.  Documents may be cut, so the little that a window then holds beyond its
size is cut off and fills the room left in others.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

SIZE = 2048
GROUP = 2048
END = 1
#: This string has an id of its own in the vocabulary, also where a text holds it.
END_OF_TEXT = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[int, Encoder] = {}


class UnevenSpacing(Exception):
    """White space that does not come as single characters between words."""


class Encoder(dict):
    """Token ids of texts under a byte-level BPE vocabulary, as bytes, remembering those of each word.

    The vocabulary's split pattern never joins a character with white space
    after it, and a line break before a word is a token of its own.  So where
    white space comes as single characters, a text's ids are those of its
    words, each with the blank before it.  Other texts are encoded whole.
    """

    def __init__(self, ranks: str, remembered: int = 1_000_000) -> None:
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines())
        self.coder = tiktoken.Encoding("packing", pat_str=PATTERN, special_tokens={END_OF_TEXT: 50256},
                                       mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.remembered = remembered

    def __missing__(self, word: str) -> bytes:
        body = word.removeprefix("\n")
        if not body or body[0].isspace() or body[-1].isspace():
            raise UnevenSpacing
        ids = self.plain(word if word[:1] == "\n" else f" {word}")
        if len(self) < self.remembered:
            self[word] = ids
        return ids

    def plain(self, text: str) -> bytes:
        marked = END_OF_TEXT in text
        return array("I", self.coder.encode(text, allowed_special="all") if marked else self.coder.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        words = f"\n{text}".replace("\n", " \n").split(" ")
        try:
            return np.frombuffer(b"".join(map(self.__getitem__, words[1:])), np.uint32)[1:]
        except UnevenSpacing:
            return np.frombuffer(self.plain(text), np.uint32)


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Spread items over ``windows`` sets with near-equal sums of length (Karmarkar-Karp); the items of each set."""
    left, right = [-1] * len(lengths), [-1] * len(lengths)
    heap: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    for i, length in enumerate(lengths):
        sums, sets = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[0], sets[0] = length, i
        heap.append((-length, i, sums, sets))
    heapq.heapify(heap)
    turn = len(lengths)
    while len(heap) > 1:
        (_, _, sums, sets), (_, _, others, other_sets) = heapq.heappop(heap), heapq.heappop(heap)
        sums, others, other_sets = sums + others[::-1], others[::-1], other_sets[::-1]
        both = np.flatnonzero((sets >= 0) & (other_sets >= 0))
        merged = np.where(sets >= 0, sets, other_sets)
        merged[both] = np.arange(len(left), len(left) + len(both))
        left.extend(sets[both].tolist())
        right.extend(other_sets[both].tolist())
        order = np.argsort(-sums, kind="stable")
        sums, merged = sums[order], merged[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums, merged))
        turn += 1
    out = []
    for top in heap[0][3].tolist() if heap else []:
        items, stack = [], [top] if top >= 0 else []
        while stack:
            node = stack.pop()
            if node < len(lengths):
                items.append(node)
            else:
                stack += [left[node], right[node]]
        out.append(items)
    return out


def fill_windows(lengths: list[int], size: int = SIZE) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start in it, length) that hold every item once, none longer than ``size``."""
    total = sum(lengths)
    windows = max(1, total // size)
    while windows * size < total:
        windows += 1
    out, cut = [], []
    for items in balance(lengths, windows):
        pieces, free = [], size
        for item in items:
            taken = min(free, lengths[item])
            if taken:
                pieces.append((item, 0, taken))
            if taken < lengths[item]:
                cut.append((item, taken, lengths[item] - taken))
            free -= taken
        out.append((pieces, free))
    for pieces, free in out:
        while free and cut:
            item, start, length = cut.pop()
            taken = min(free, length)
            pieces.append((item, start, taken))
            free -= taken
            if taken < length:
                cut.append((item, start + taken, length - taken))
    return [pieces for pieces, _ in out if pieces]


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack(docs: DataFrame, rank_file: str, size: int = SIZE, group: int = GROUP) -> DataFrame:
    """One row per piece of a document: where it starts, its length and checksum, and its sequence and place in it.

    ``rank_file`` is a byte-level BPE vocabulary in tiktoken's format.  Every document ends with token 1; a null or empty text is that token
    alone.  Sequences hold ``size`` tokens at most and are filled within a
    task, ``group`` remainders at a time, so each task wastes less than one
    sequence per group.  Rows that repeat a doc_id are packed each on its own;
    other columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_text(encoding="utf-8"))
    version = zlib.crc32(shared.value.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _encoders:
            _encoders[version] = Encoder(shared.value)
        encoder, sequence = _encoders[version], TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        waiting: list[tuple[int | None, np.ndarray, int]] = []

        def add(document: tuple[int | None, np.ndarray, int], start: int, length: int, offset: int) -> None:
            doc_id, ids, first = document
            part = ids[start:start + length]
            rows.append((doc_id, first + start, length, zlib.crc32(part.tobytes()), first + len(ids), sequence, offset))

        def flush() -> None:
            nonlocal sequence
            for pieces in fill_windows([len(ids) for _, ids, _ in waiting], size) if waiting else []:
                offset = 0
                for item, start, length in pieces:
                    add(waiting[item], start, length, offset)
                    offset += length
                sequence += 1
            waiting.clear()

        def done() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=NAMES)
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END))
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    add((doc_id, ids, 0), start, size, 0)
                    sequence += 1
                if whole < len(ids):
                    waiting.append((doc_id, ids[whole:].copy(), whole))
                if len(waiting) >= group:
                    flush()
                if len(rows) >= 50_000:
                    yield done()
        flush()
        yield done()

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, SCHEMA)


NAMES = [column.split()[0] for column in SCHEMA.split(", ")]
