"""Corpus operations against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import decontaminate, exact, jobs, katz, language, licences, near_copies, packing, quality, toxicity, warc
from tickerlake.llm.components import components
from tickerlake.session import checkpoint_root

LONG = "long words keep coming " * 20_000
#: Made-up texts: nulls, empty and very long ones, repeated rows, a repeated id, a missing id, uneven white space.
ROWS = [(1, "one two  three four five six seven"), (2, "one two\tthree four five six seven"), (3, None), (4, ""), (5, LONG), (6, LONG),
        (7, "one two three four five six eight"), (8, "?!"), (9, "Ünïcode ist schön und gut"), (10, " one "), (10, " one "), (None, "alone")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, id long, items string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, None, 0.5, 1, "x") for i, t in ROWS], COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (5, 0, None), (7, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("b", "TWO three four"), ("a", "six"), ("c", None), ("d", "nothing like it")], "item_id string, text string")


def operations(labels, benchmark):
    ranks = jobs.default_vocabulary()
    return {
        "exact": lambda d: exact.exact_copies(d), "near": lambda d: near_copies.near_copies(d, 2),
        "language": lambda d: language.identify(d, language.learn_profiles(d, F.lit(True)), ["doc_id"]),
        "quality": lambda d: quality.score_quality(d, labels, F.lit(True)),
        "toxicity": lambda d: toxicity.score_toxicity(d, labels, F.lit(True)),
        "overlaps": lambda d: decontaminate.overlaps(d, benchmark), "katz": lambda d: katz.score_texts(d, F.lit(True)),
        "packing": lambda d: packing.pack(d, ranks), "licences": lambda d: licences.licence_notices(d)}


@pytest.mark.parametrize("name", ["exact", "near", "language", "quality", "toxicity", "overlaps", "katz", "packing", "licences"])
def test_odd_rows_and_empty_tables(docs, none, labels, benchmark, name):
    run = operations(labels, benchmark)[name]
    rows = run(docs).collect()
    if name not in ("packing", "licences"):
        assert len(rows) == len(ROWS)
    assert run(none).count() == 0


@pytest.mark.parametrize("stage", [exact.drop_copies, language.drop_unidentified, lambda d: near_copies.drop_near_copies(d, 2)])
def test_stages_keep_columns(docs, none, stage):
    out = stage(docs)
    assert out.columns == docs.columns
    assert 0 < out.count() < len(ROWS)
    assert stage(none).count() == 0


def test_equal_texts_and_shared_fingerprints(docs):
    for primes in (exact.PRIMES, (3, 5)):
        rows = exact.exact_copies(docs, primes).collect()
        found = {r["doc_id"]: r for r in rows}
        assert {i: found[i]["keep_id"] for i in (1, 2, 3, 4, 5, 6, 7)} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}
        assert sum(r["kept"] for r in rows if r["doc_id"] == 10) == 1
        assert found[2]["text_sha256"] == hashlib.sha256(b"one two three four five six seven").hexdigest()


def test_chunk_hashes_combine():
    whole, parts = exact.Fingerprint(exact.PRIMES[0]), exact.Fingerprint(exact.PRIMES[0], chunk=7)
    data = os.urandom(1000)
    assert whole.of(data) == parts.of(data)
    assert whole.combine(whole.of(data[:300]), whole.of(data[300:]), 700) == whole.of(data)


def test_near_copies_equal_all_pairs(spark):
    chance = random.Random(3)
    texts = []
    for _ in range(25):
        base = [chance.choice("abcdefghijklmnop") + str(chance.randrange(40)) for _ in range(60)]
        for _ in range(chance.randrange(1, 7)):
            own = list(base)
            for _ in range(chance.randrange(0, 6)):
                own[chance.randrange(60)] = "changed"
            texts.append(" ".join(own))
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(root))


def linked(texts, n=2, percent=80):
    """The smallest text number that links of ``percent`` similar shingle sets lead to, by comparing all pairs."""
    sets = [{tuple(w[i:i + n]) for i in range(len(w) - n + 1)} for w in (t.split() for t in texts)]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= percent * len(a | b)]
    root, last = list(range(len(texts))), None
    while root != last:
        last = list(root)
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    return root


def test_short_near_copies_equal_all_pairs(spark):
    chance, texts = random.Random(5), []
    for group in range(120):
        words = [f"w{group}x{k}" for k in range(12)]
        for _ in range(6):
            start = chance.randrange(3)
            texts.append(" ".join(words[start:start + chance.randrange(5, 13)]))
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(linked(texts)))


def test_sketches_of_short_texts_pass_at_the_threshold(spark):
    texts = [(2 * k + more, " ".join(f"w{k}x{i}" for i in range(5 + more))) for k in range(1000) for more in (0, 1)]
    rows = near_copies.signatures(spark.createDataFrame(texts, "doc_id long, text string"), 2)
    a, b = (rows.filter(F.col("doc_id") % 2 == side).select(
        F.floor(F.col("doc_id") / 2).alias("k"), F.col("n_shingles").alias(f"{name}_size"), F.col("bits").alias(f"{name}_bits"),
        F.col("more").alias(f"{name}_more")) for side, name in enumerate("ab"))
    assert a.join(b, "k").filter(near_copies.likely(80) & near_copies.likelier(80)).count() >= 998


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    found = {r["id"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, 101: 100}


def test_overlap_spans(docs, benchmark):
    found = {r["doc_id"]: r for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert [tuple(s) for s in found[1]["spans"]] == [(1, 4), (5, 6)]
    assert found[1]["items"] == ["a", "b"] and found[1]["n_words"] == 7 and found[3]["n_words"] == 0 and not found[5]["items"]


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs.filter("doc_id <> 10"), jobs.default_vocabulary()).collect()
    for doc_id, text in ROWS:
        if doc_id in (None, 10):
            continue
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32)
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            assert r["start"] == at and zlib.crc32(ids[at:at + r["length"]].tobytes()) == r["ids_crc32"]
            at += r["length"]
        assert at == len(ids)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= packing.SIZE


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x", "<p>ä</p>"), (2, "http://b.example/", "<p>ä</p>"), (3, None, None), (4, "http://a.example/x", "a\r\n\r\nWARC/1.1\r\n\r\n")]
    folder = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, F.lit("2025-01-31T12:00:00Z"))
    rows = warc.ordered_history(warc.read_archives(spark, folder)).collect()
    assert [r["page_id"] for r in rows] == [3, 1, 4, 2]
    for r in rows:
        data = (pages[r["page_id"] - 1][2] or "").encode()
        assert r["payload_bytes"] == len(data) and r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if r["page_id"] == 1 else ("response", None))


def test_losers_tree_merges():
    chance = random.Random(1)
    for k in range(6):
        runs = [sorted((chance.randrange(50), r, i) for i in range(chance.randrange(9))) for r in range(k)]
        assert list(warc.merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


@pytest.mark.parametrize("frequent", [2, katz.FREQUENT])
def test_backoff_probabilities_sum_to_one(spark, monkeypatch, frequent):
    """The probabilities after a history, read from scores of texts around it; "u" is a word never seen in training."""
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    taught = ["a b a b c", "b a c d", "a b", "d", "a a b d c a"]
    kinds, histories = ["a", "b", "c", "d", "u"], ["a", "b", "c", "d"]
    asked = sorted({"", "u", *kinds, *(f"u {w} u" for w in kinds), *(f"u {x}" for x in histories),
                    *(f"u {x} {w} u" for x in histories for w in kinds)})
    rows = [(k, t, True) for k, t in enumerate(taught)] + [(100 + k, t, False) for k, t in enumerate(asked)]
    found = {r["doc_id"]: r for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, use boolean"), F.col("use")).collect()}
    score = {t: found[100 + k]["score"] for k, t in enumerate(asked)}
    base = {t: found[100 + k]["base_score"] for k, t in enumerate(asked)}
    own = {w: base[w] - base[""] for w in kinds}
    assert sum(10 ** p for p in [*own.values(), base[""]]) == pytest.approx(1)
    for x in histories:
        after = [score[f"u {x} {w} u"] - score[f"u {w} u"] + own[w] - own[x] for w in kinds]
        after.append(score[f"u {x}"] - score["u"] + base[""] - own[x])
        assert sum(10 ** p for p in after) == pytest.approx(1)


def test_pairs_of_rare_words_are_counted(spark):
    common = " ".join(f"w{k}" for k in range(17_000))
    rows = [(1, common), (2, common), (3, "rare pair"), (4, "pair rare")]
    found = {r["doc_id"]: r for r in katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 4).collect()}
    assert found[3]["base_score"] == pytest.approx(found[4]["base_score"]) and found[3]["score"] > found[4]["score"] + 3


def test_scores_equal_counting_by_hand(spark, monkeypatch):
    """Made-up texts whose pairs fall into many slots, with rare words, unknown words and an empty text."""
    monkeypatch.setattr(katz, "FREQUENT", 12)
    monkeypatch.setattr(katz, "SLOT", 2_000)
    chance = random.Random(5)
    texts = [[f"w{int(60 * chance.random() ** 3)}" for _ in range(chance.randrange(40))] for _ in range(60)] + [["new", "w1", "new"], []]
    taught = [k % 3 > 0 and k < 60 for k in range(len(texts))]
    token, pair = Counter(), Counter()
    for words, use in zip(texts, taught, strict=True):
        if use:
            token.update([*words, "."])
            pair.update(zip([".", *words], [*words, "."], strict=True))
    factors = katz.discounts([sum(n == r for n in pair.values()) for r in range(1, katz.DISCOUNTED + 2)])
    mass = token.total() + len(token) + 1
    base = {w: (token[w] + 1) / mass for words in texts for w in [*words, "."]}
    lowered = {p: factors[min(n, katz.DISCOUNTED + 1)] * n / (token[p[0]] + 1) for p, n in pair.items()}
    weight = {h: (1 - sum(v for p, v in lowered.items() if p[0] == h)) / (1 - sum(base.get(p[1], (token[p[1]] + 1) / mass) for p in pair if p[0] == h))
              for h in base}
    rows = [(k, " ".join(words), use) for k, (words, use) in enumerate(zip(texts, taught, strict=True))]
    found = katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string, use boolean"), F.col("use")).collect()
    assert len(found) == len(texts)
    for r in found:
        words = [*texts[r["doc_id"]], "."]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(token[w] > 0 for w in words), token.total())
        assert r["base_score"] == pytest.approx(sum(np.log10(base[w]) for w in words))
        assert r["score"] == pytest.approx(sum(np.log10(lowered.get((h, w), weight[h] * base[w])) for h, w in zip([".", *words], words, strict=False)))


def test_pairs_take_few_bytes(spark):
    """Chance words: nearly every pair is new, the worst case for what is kept of them."""
    chance = np.random.default_rng(1)
    rows = [(k, " ".join(f"w{w}" for w in (20_000 * chance.random(1_000) ** 2).astype(int))) for k in range(400)]
    known = set(Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    assert katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).count() == 400
    written = set(Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet")) - known
    assert 0 < sum(f.stat().st_size for f in written) < 3 * 400_000


def test_held_out_accuracy(spark, sf001):
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    right = [langs[r["doc_id"]] == r["lang_pred"] for r in jobs.languages(spark, sf001).collect() if r["held_out"]]
    assert np.mean(right) > 0.97
    good = [labels[r["doc_id"]]["quality"] == r["predicted"] for r in jobs.quality_scores(spark, sf001).collect()
            if r["held_out"] and r["doc_id"] in labels]
    assert np.mean(good) > 0.95
    toxic = [labels[r["doc_id"]]["toxic"] == r["predicted"] for r in jobs.toxicity_scores(spark, sf001).collect()
             if r["held_out"] and r["doc_id"] in labels]
    assert np.mean(toxic) > 0.93


def test_notices_are_told_apart(spark):
    rows = [(1, "A story.\nReleased under the MIT License.\nThe end."), (2, "\nAll rights reserved."), (3, "He had a license to fish and all the time.")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"]) for r in found] == [(1, 1, "mit"), (2, 1, "reserved")]
