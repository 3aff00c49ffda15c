"""Licence notices in documents, by family.

A sparse logistic regression over word n-grams, one per family, reads each
paragraph and each of its lines.  A prediction counts only if the text also
shares most of a template's words in order, so ordinary text that merely mentions
a licence is left alone.  A text worded like a licence notice that no family
explains well enough is ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import NOT_ALPHANUMERIC, Lookup, chain, split_words

#: Common notices of each licence family; of long headers the telling sentences.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "This project is released under the Apache License 2.0.",
               "Distributed under the terms of the Apache License, Version 2.0.",
               "License-Identifier: Apache",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"],
    "boost": ["Distributed under the Boost Software License, Version 1.0.", "License-Identifier: BSL"],
    "bsd": ["Use of this source code is governed by a BSD-style license.",
            "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "License-Identifier: BSD"],
    "creative-commons": ["Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "License-Identifier: CC"],
    "eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License",
                "Licensed under the Eclipse Public License.", "License-Identifier: EPL"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software under the terms of the GNU General Public License, version 2.",
            "Licensed under the GNU Lesser General Public License.",
            "Licensed under the GNU Affero General Public License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "License-Identifier: GPL", "License-Identifier: LGPL", "License-Identifier: AGPL"],
    "isc": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "License-Identifier: ISC"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "License-Identifier: MIT"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, Version 2.0.", "License-Identifier: MPL"],
    "public-domain": ["This is free and unencumbered software released into the public domain.",
                      "License-Identifier: Unlicense"],
    "reserved": ["All rights reserved.", "Copyright, all rights reserved."],
}
#: Word pairs without which no text matches ``LICENCE_LIKE``.
OPENINGS = [f"{verb} under" for verb in ("licensed", "licenced", "released", "distributed", "available", "published", "provided")] + [
    "governed by", "license identifier", "to use"]
LICENCE_LIKE = re.compile(
    r"\blicen[sc]ed\W+under\b|\blicense\W+identifier\b|\bpermission\W+to\W+use\W+copy\b|"
    r"\b(?:(?:released|distributed|available|published|provided)\W+under|governed\W+by)(?:\W+\w+){0,12}?\W+licen[sc]e\b", re.IGNORECASE)
BACKGROUND = 20_000
FALSE_ALARMS = 0.001
SHARED = 0.6


def grams(keys: np.ndarray) -> np.ndarray:
    """Distinct keys of the single words, pairs and triples of a run of words."""
    return np.unique(np.concatenate([chain(keys, n) for n in (1, 2, 3)]))


class Notices:
    """One logistic regression per licence family over the n-grams of the templates, and the templates' word pairs."""

    def __init__(self, background: list[str], templates: dict[str, list[str]] = TEMPLATES, seed: int = 7) -> None:
        self.families = sorted(templates)
        notices = [(k, split_words(pa.array([t]), NOT_ALPHANUMERIC).keys) for k, f in enumerate(self.families) for t in templates[f]]
        self.pairs = [(k, np.unique(chain(keys, 2))) for k, keys in notices]
        openings = split_words(pa.array(OPENINGS), NOT_ALPHANUMERIC)
        sets = [pairs for _, pairs in self.pairs] + [chain(openings.keys[a:a + 2], 2) for a in openings.first[:-1]]
        self.telling = Lookup.of(np.concatenate(sets))
        self.part = np.stack([np.isin(self.telling.keys, own) / len(own) for own in sets], 1)
        self.known = Lookup.of(np.concatenate([grams(keys) for _, keys in notices]))
        chance, rows, target = np.random.default_rng(seed), [], []
        for k, keys in notices:
            for share in [1.0] * 5 + [0.85] * 20:  # whole, and with words lost
                kept = keys[chance.random(len(keys)) < share]
                rows.append(self._places(grams(kept)) if len(kept) else np.zeros(0, np.int64))
                target.append(k)
        words = split_words(pa.array(background, pa.string()), NOT_ALPHANUMERIC)
        lines = [words.keys[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True) if b > a]
        others = [self._places(grams(line)) for line in lines if self._shared(line).max() < SHARED]
        self.weights = np.zeros((len(self.known.keys) + 1, len(self.families)))
        self.least = 0.5
        half = len(others) // 2
        self._fit(rows + others[:half], np.array(target + [-1] * half))
        if others[half:]:  # the level that held-out ordinary paragraphs almost never reach
            level = np.quantile([self.scores(o).max() for o in others[half:]], 1 - FALSE_ALARMS)
            self.least = float(min(max(level, 0.5), 0.9))

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return self.known.places(keys)[1]

    def _shared(self, keys: np.ndarray) -> np.ndarray:
        """Per family, the largest share of a template's word pairs that a text has."""
        out = np.zeros(len(self.families))
        has = self.part[np.unique(self.telling.places(chain(keys, 2))[1])].sum(axis=0)
        np.maximum.at(out, [k for k, _ in self.pairs], has[:len(self.pairs)])
        return out

    def likely(self, keys: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """The units, given per word in ascending order, that share enough with a template or have one of ``OPENINGS``."""
        at, place = self.telling.places(chain(keys, 2))
        inside = unit[at] == unit[at + 1]
        hits = np.unique(np.stack([unit[at[inside]], place[inside]], 1), axis=0)
        if not len(hits):
            return hits[:, 0]
        starts = np.flatnonzero(np.append(True, hits[1:, 0] != hits[:-1, 0]))
        return hits[starts, 0][np.add.reduceat(self.part[hits[:, 1]], starts).max(axis=1) >= SHARED - 1e-9]

    def _fit(self, rows: list[np.ndarray], target: np.ndarray, rounds: int = 2000) -> None:
        row, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
        times = np.bincount(column, minlength=len(self.known.keys)) + 1.0
        rate = 4 / max(len(r) for r in rows)
        for k in range(len(self.families)):
            weights, wanted = self.weights[:, k], (target == k).astype(float)
            for _ in range(rounds):
                away = wanted - 1 / (1 + np.exp(-(weights[-1] + np.bincount(row, weights[column], len(rows)))))
                weights[:-1] += rate * np.bincount(column, away[row], len(times)) / times
                weights[-1] += rate * away.mean() * 4

    def scores(self, places: np.ndarray) -> np.ndarray:
        """The probability of each family for a paragraph with these n-grams."""
        return 1 / (1 + np.exp(-(self.weights[places].sum(axis=0) + self.weights[-1])))

    def classify(self, keys: np.ndarray) -> tuple[str, float, float]:
        """(family or ``unknown``, probability, share of the closest template's word pairs) of a text's words."""
        scores, shared = self.scores(self._places(grams(keys))), self._shared(keys)
        near = shared >= SHARED - 1e-9
        best = int(np.where(near, scores, scores - 1).argmax())
        family = self.families[best] if scores[best] >= self.least and near[best] else "unknown"
        return family, float(scores[best]), float(shared[best])

    def find(self, lines: list[tuple[int, np.ndarray, bool]], text: list[str]) -> list[tuple[int, str, float, float, str]]:
        """(line, family, score, shared, text) of each notice in a paragraph.

        ``lines`` are (line, words, whether it is likely a notice).  A notice that
        a line holds as fully as the paragraph is that line, any other the whole
        paragraph.
        """
        first, last = lines[0][0], lines[-1][0]
        content = "\n".join(text[first:last + 1])
        read = [(line, *self.classify(keys), text[line]) for line, keys, likely in lines if likely]
        found = [row for row in read if row[1] != "unknown"]
        all_of_it = (first, *self.classify(np.concatenate([keys for _, keys, _ in lines])), content)
        if all_of_it[1] != "unknown" and not any(row[1] == all_of_it[1] and row[3] >= all_of_it[3] for row in found):
            found = [row for row in found if row[1] != all_of_it[1]] + [all_of_it]
        if not found:
            found = [row for row in read if LICENCE_LIKE.search(row[4])]
        if not found and LICENCE_LIKE.search(content):
            found = [(first, "unknown", *all_of_it[2:])]
        return sorted(found)


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (the line it starts at, from 0), family, score, shared and the text.

    Paragraphs end at lines without words.  A notice is a whole paragraph or one
    line of it; all that share enough with a template are classified, no others
    could be confirmed.  Notices of no known family are ``unknown``.  Ordinary
    paragraphs to learn from come from at most about ``BACKGROUND`` documents.
    Null and empty texts have no paragraphs; rows that repeat are read each on
    their own.
    """
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    share = min(1.0, BACKGROUND / 10 / max(docs.select("doc_id").count(), 1))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(BACKGROUND)
    lines = sample.select(F.explode(F.slice(F.split("text", "\n"), 2, 10)).alias("line")).limit(BACKGROUND)
    model = docs.sparkSession.sparkContext.broadcast(Notices([row["line"][:2000] for row in lines.collect()]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column(1), NOT_ALPHANUMERIC)
            rows, text = [], words.text_of_word()
            breaks = np.flatnonzero(words.data == 10)
            line = np.searchsorted(breaks, words.starts) + text
            paragraph = np.cumsum(np.append(0, (np.diff(text) > 0) | (np.diff(line) > 1)))[:len(text)]
            lines, wholes = (model.value.likely(words.keys, unit) for unit in (line, paragraph))
            lines, wholes = set(lines.tolist()), set(wholes.tolist())
            for k in sorted(wholes):
                a, b = np.searchsorted(paragraph, [k, k + 1]).tolist()
                cuts = [a, *(np.flatnonzero(np.diff(line[a:b])) + a + 1).tolist(), b]
                content = batch.column(1)[int(text[a])].as_py()
                head = words.starts[words.first[text[a]]]
                before = int(np.searchsorted(breaks, head)) + int(text[a]) - len(re.match(r"[\x00-/:-@\[-`{-\x7f]*", content)[0].split("\n")) + 1
                parts = [(int(line[i]) - before, words.keys[i:j], int(line[i]) in lines) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
                rows += [(batch.column(0)[int(text[a])].as_py(), *row) for row in model.value.find(parts, content.split("\n"))]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "paragraph", "family", "score", "shared", "text"])

    return docs.mapInArrow(scan, "doc_id long, paragraph long, family string, score double, shared double, text string")
