"""Archives, texts and columns as other tools leave them; all rows are made up for the tests."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm import jobs, language, packing, warc


def test_archives_with_one_gzip_member_per_record(monkeypatch):
    monkeypatch.setattr(warc, "PIECE", 7)
    blocks = [b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * n for n in (0, 5, 4000)]
    whole = [b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in blocks]
    for data in (b"".join(map(gzip.compress, whole)), gzip.compress(b"".join(whole)), gzip.compress(whole[0]) + gzip.compress(b"".join(whole[1:]))):
        found = list(warc.records(data))
        assert [block for _, _, block in found] == blocks
        assert [start for start, _, _ in found] == [0, len(whole[0]), len(whole[0]) + len(whole[1])]


def test_end_mark_inside_a_text():
    with open(jobs.default_vocabulary()) as ranks:
        encoder = packing.Encoder(ranks.read())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("<|endoftext|>", "one <|endoftext|> two", "one<|endoftext|>two  three", "a\n<|endoftext|>\n<|endoftext|> b", "<|endoftext", "no mark"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_with_clashing_columns(spark):
    texts = {"en": "the cat and the dog went to the house of the man", "de": "der Hund und die Katze gehen in das Haus des Mannes"}
    docs = spark.createDataFrame([(i, lang, f"{text} {i}", 9) for lang, text in texts.items() for i in range(20)], "doc_id long, lang string, text string, n int")
    docs = docs.withColumns({"share": F.lit("x"), "code": F.lit(1), "lang_pred": F.lit(None)})
    kept = language.drop_unidentified(docs)
    assert kept.columns == docs.columns and kept.count() == 40
    found = language.identify(docs, language.learn_profiles(docs, F.lit(True)), ["lang"])
    assert found.filter("lang = lang_pred").count() == 40
