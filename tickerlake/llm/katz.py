"""A Katz backoff language model over a corpus, and the probability it gives each document.

Every word of the training texts and every pair of neighbouring words is
counted.  Pair counts are lowered by Good-Turing discounts; what the discounts
free is spread over the pairs never seen, by a backoff weight per history that
makes its probabilities sum to one.

Pairs move in blocks.  A block holds the distinct pairs that some texts share
with one slot of the pair table, and which text each occurrence is from.  All
blocks of a slot meet to be counted, then all counted blocks of the same texts
meet to be summed up, so no word or pair is a row of its own on the way.  The most
frequent words, a fixed number, are broadcast; what held-out texts need to know
of other words is looked up by joins, whose keys cannot be hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.stage import staged
from tickerlake.llm.words import chain, mix, split_words

FREQUENT = 1 << 20
#: Frequent words have their rank as code, the end of a text has the highest of so many bits; the codes of all other words are even negative hashes.
BITS = 21
END = (1 << BITS) - 1
DISCOUNTED = 5
#: Bytes of text whose pairs share blocks, tokens per slot, and occurrences of a history per slot it is spread over.
TEXTS, SLOT, SPREAD = 1 << 23, 1 << 21, 1 << 16
_SIGN = np.uint64(1 << 63)


class Table:
    """Values of sorted keys, 0 for keys that are not in it."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each key is in the table, its place)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[place] == keys, place

    def get(self, keys: np.ndarray) -> np.ndarray:
        found, place = self.find(keys)
        return np.where(found, self.values[place], 0) if len(self.keys) else np.zeros(len(keys), self.values.dtype)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(even negative keys of the words, first word of each text)."""
    words = split_words(texts)
    return (words.keys & ~np.uint64(1) | _SIGN).view(np.int64), words.first


def _codes(keys: np.ndarray, first: np.ndarray, ranks: Table) -> np.ndarray:
    """The code of every token, each text closed by an end token."""
    found, place = ranks.find(keys)
    return np.insert(np.where(found, ranks.values[place], keys) if len(ranks.keys) else keys, first[1:], END)


def pair_keys(history: np.ndarray, token: np.ndarray) -> np.ndarray:
    """A 64-bit key per pair of codes."""
    return chain(np.stack([history, token]).view(np.uint64), 2)[0]


def pack(values: np.ndarray) -> bytes:
    """64-bit integers in few bytes: compressed with their high and low bytes apart."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers that ``pack`` put into ``data``."""
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def pack_codes(codes: np.ndarray) -> bytes:
    """Codes in nearly ascending order; their differences are smaller than they are."""
    return pack(np.diff(codes, prepend=0))


def unpack_codes(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(data, size))


def _table(schema: pa.Schema, columns: dict[str, object]) -> pa.Table:
    """Rows with the given columns, null in all others."""
    arrays = {name: pa.array(values, schema.field(name).type) for name, values in columns.items()}
    size = len(next(iter(arrays.values())))
    return pa.table([arrays.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)


def discounts(ones: list[int]) -> np.ndarray:
    """Good-Turing discount factors of the counts 0 to ``DISCOUNTED + 1`` from how many pairs have the counts 1, 2, ...

    The last one holds for all higher counts.  Where the counts of counts are
    too irregular for a factor between 0 and 1, half an occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 2)
    beyond = (DISCOUNTED + 1) * ones[DISCOUNTED] / ones[0] if ones[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * ones[r] / (r * ones[r - 1]) - beyond) / (1 - beyond) if ones[r - 1] and beyond != 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(_words(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])
    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """(the most frequent words, at most ``FREQUENT`` and none of a tie left out; their counts; the lowest count among them)."""
    kinds = counts.groupBy("n").agg(F.count("*").alias("entries")).orderBy(F.desc("n")).toArrow()
    above = kinds["n"].to_numpy()[np.cumsum(kinds["entries"].to_numpy()) <= FREQUENT]
    least = int(above[-1]) if len(above) else np.iinfo(np.int64).max
    found = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "key").toArrow()
    return found["key"].to_numpy(), found["n"].to_numpy(), least


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``TEXTS`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXTS)) + 1
    for start, end in zip([0, *edges], [*edges, len(batch)], strict=True):
        yield batch.slice(start, end - start)


#: A row per text (doc_id, its place among the texts from row ``start`` on), and one per block.
ASKED = ("slot long, start long, place long, doc_id long, pairs long, tokens long, history binary, token binary, taught binary, "
         "times binary, owner binary")
_LONG, _BYTES = pa.int64(), pa.binary()
_ASKED = pa.schema([(c.split()[0], _BYTES if c.endswith("binary") else _LONG) for c in ASKED.split(", ")])
#: The same once counted, a row per history (how many pairs have the counts 1, 2, ...; its followers' counts plus one) and one per pair with a rare word.
SEEN = [f"seen{r}" for r in range(1, DISCOUNTED + 2)]
COUNTED = ("start long, place long, doc_id long, pairs long, tokens long, history binary, times binary, owner binary, n binary, own binary, "
           "unseen long, token binary, before long, after long, followers long, " + ", ".join(f"{c} long" for c in SEEN))
_COUNTED = pa.schema([(c.split()[0], _BYTES if c.endswith("binary") else _LONG) for c in COUNTED.split(", ")])


def score_texts(docs: DataFrame, use: Column) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score; learned from the rows ``use`` marks.

    Words are runs without ASCII white space, A-Z in lower case; every text
    ends with one more token.  base_score adds up each token's own log10
    probability with one added to every count; score is the model's log10
    probability of the text.  A null text is empty; repeated rows are scored
    each on its own.
    """
    spark = docs.sparkSession
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(use, F.lit(False)).alias("taught"))
    words = staged(_count_words(marked.filter("taught")), "words")
    totals = words.agg(F.sum("n"), F.count("*")).first()
    rows, texts = marked.agg(F.count("*"), F.count_if("taught")).first()
    tokens, kinds = (totals[0] or 0) + texts, totals[1] + (texts > 0)
    mass = tokens + kinds + 1  # of all counts with one added, one unseen kind included
    slots = 1 + rows * max(tokens // max(texts, 1), 512) // SLOT
    top, counts, least = _frequent(words)
    held = spark.sparkContext.broadcast((Table(top, np.arange(len(top))), Table(np.append(np.arange(len(top)), END), np.append(counts, texts))))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ranks, known), row = held.value, TaskContext.get().partitionId() << 33
        for part in (part for batch in batches for part in _cut(batch)):
            keys, first = _words(part.column(1))
            token = _codes(keys, first, ranks)
            history = np.append(END, token[:-1])
            owner = np.repeat(np.arange(len(part)), np.diff(first) + 1)
            spread = mix(token.view(np.uint64)) % (known.get(history) // SPREAD + 1).astype(np.uint64)
            slot = (mix(history.view(np.uint64)) + spread) % np.uint64(slots)
            # Codes that agree in their low bits may mix here; a pair then comes twice in a block, which does no harm.
            order = np.argsort(slot << np.uint64(2 * BITS) | ((history & END) << BITS | token & END).view(np.uint64), kind="stable")
            slot, history, token, owner = slot[order], history[order], token[order], owner[order]
            new = np.append(True, (np.diff(history) != 0) | (np.diff(token) != 0) | (np.diff(slot) != 0))
            at = np.flatnonzero(new)
            times = np.diff(np.append(at, len(token)))
            taught = np.add.reduceat(part.column(2).to_numpy(zero_copy_only=False)[owner].astype(np.int64), at)
            edges = np.flatnonzero(np.append(True, np.diff(slot[at]) != 0))
            blocks = []
            for low, high in zip(edges, [*edges[1:], len(at)], strict=True):
                pairs, end = at[low:high], at[high] if high < len(at) else len(token)
                blocks.append({"slot": int(slot[pairs[0]]), "start": row, "pairs": high - low, "tokens": end - pairs[0], "history": pack_codes(history[pairs]),
                               "token": pack_codes(token[pairs]), "taught": pack(taught[low:high]), "times": pack(times[low:high]),
                               "owner": pack(owner[pairs[0]:end])})
            place = np.arange(len(part))
            yield from _table(_ASKED, {"slot": (row + place) % slots, "start": np.full(len(part), row), "place": place, "doc_id": part.column(0)}).to_batches()
            yield from pa.Table.from_pylist(blocks, _ASKED).to_batches()
            row += len(part)

    def count(group: pa.Table) -> pa.Table:
        is_text = pc.is_valid(group["place"])
        out = [_table(_COUNTED, {c: group.filter(is_text)[c].combine_chunks() for c in ("start", "place", "doc_id")})]
        blocks = group.filter(pc.invert(is_text)).to_pylist()
        if not blocks:
            return out[0]
        history, token = (np.concatenate([unpack_codes(b[c], b["pairs"]) for b in blocks]) for c in ("history", "token"))
        taught = np.concatenate([unpack(b["taught"], b["pairs"]) for b in blocks])
        _, at, place = np.unique(pair_keys(history, token), return_index=True, return_inverse=True)
        n = np.bincount(place, taught).astype(np.int64)
        before, own_place = np.unique(history, return_inverse=True)
        own = np.where(history < 0, np.bincount(own_place, taught).astype(np.int64)[own_place], 0)
        seen, end = n[place], 0
        for b in blocks:
            part = slice(end, end := end + b["pairs"])
            unseen = token[part][seen[part] == 0]
            b |= {"n": pack(seen[part]), "own": pack(own[part]), "unseen": len(unseen), "token": pack_codes(unseen)}
        out.append(pa.Table.from_pylist(blocks, _COUNTED))
        at, n = at[n > 0], n[n > 0]
        after, place = token[at], own_place[at]
        followers = np.bincount(place, np.where(after >= 0, held.value[1].get(after) + 1, 0), len(before)).astype(np.int64)
        having = {c: np.bincount(place, n == r, len(before)).astype(np.int64) for r, c in enumerate(SEEN, 1)}
        some = np.bincount(place, minlength=len(before)) > 0
        out.append(_table(_COUNTED, {c: v[some] for c, v in ({"before": before, "followers": followers} | having).items()}))
        out.append(_table(_COUNTED, {"before": history[at][after < 0], "after": after[after < 0]}))
        return pa.concat_tables(out)

    counted = staged(marked.mapInArrow(ask, ASKED).groupBy("slot").applyInArrow(count, COUNTED), "pairs")
    ones = counted.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in SEEN)).first()
    factors = discounts(list(ones))

    # One occurrence per history is set aside for pairs never seen.
    rare = words.filter(F.col("n") < least)
    free = sum((F.col(c) * float(r * (1 - factors[r])) for r, c in enumerate(SEEN[:DISCOUNTED], 1)), F.lit(0.0))
    followed = counted.filter("followers is not null").select("before", free.alias("free"), "followers").unionByName(
        counted.filter("after is not null").select("before", "after").join(rare.withColumnRenamed("key", "after"), "after").select(
            "before", F.lit(0.0).alias("free"), (F.col("n") + 1).alias("followers")))
    # What an unseen pair adds for its history: the backoff weight times the history's count plus one.
    backoff = followed.groupBy("before").agg(F.log10((1 + F.sum("free")) / (1 - F.sum("followers") / mass)).alias("value"))
    often = backoff.filter("before >= 0").toArrow()
    weighed = spark.sparkContext.broadcast(Table(often["before"].to_numpy(), often["value"].to_numpy()))

    def unseen_pairs(b: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(histories of the block, their pairs' counts, histories and tokens of its unseen pairs)."""
        history, n = unpack_codes(b["history"], b["pairs"]), unpack(b["n"], b["pairs"])
        return history, n, history[n == 0], unpack_codes(b["token"], b["unseen"])

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                _, _, history, token = unseen_pairs(b)
                keys = np.unique(np.concatenate([history[history < 0] | 1, token[token < 0]]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), b["start"])), pa.array(keys)], names=["start", "key"])

    asked = counted.filter("unseen > 0").select("start", "pairs", "history", "n", "unseen", "token").mapInArrow(wanted, "start long, key long").distinct()
    values = rare.select("key", F.log10(F.col("n") + 1).alias("value")).unionByName(
        backoff.filter("before < 0").select(F.col("before").bitwiseOR(F.lit(1)).alias("key"), "value"))

    def total(group: pa.Table) -> pa.Table:
        texts_of = group.filter(pc.is_valid(group["place"])).sort_by("place")
        looked_up = group.filter(pc.is_valid(group["key"]))
        more = Table(looked_up["key"].to_numpy(), looked_up["value"].to_numpy())
        size, known = len(texts_of), held.value[1]
        n_tokens, n_known, base, score = np.zeros((4, size))
        for b in group.filter(pc.is_valid(group["pairs"])).to_pylist():
            history, n, before, after = unseen_pairs(b)
            owner, times = unpack(b["owner"], b["tokens"]), unpack(b["times"], b["pairs"])
            own = np.where(history >= 0, known.get(history), unpack(b["own"], b["pairs"]))
            gain = np.log10(np.maximum(n, 1) * factors[np.minimum(n, DISCOUNTED + 1)])
            gain[n == 0] = weighed.value.get(before) + more.get(before | 1) + np.where(
                after >= 0, np.log10(known.get(after) + 1), more.get(after)) - np.log10(mass)
            single = np.log10(own + 1)
            n_tokens += np.bincount(owner, minlength=size)
            # Every token is the history of one pair, so its own probability is added up there.
            for out, value in ((n_known, own > 0), (base, single - np.log10(mass)), (score, gain - single)):
                out += np.bincount(owner, np.repeat(value, times), size)
        return pa.table({"doc_id": texts_of["doc_id"], "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
                         "train_tokens": np.full(size, tokens), "base_score": base, "score": score})

    blocks = counted.filter("start is not null").drop("before", "after", "followers", *SEEN)
    return blocks.unionByName(asked.join(values, "key"), allowMissingColumns=True).groupBy("start").applyInArrow(
        total, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
