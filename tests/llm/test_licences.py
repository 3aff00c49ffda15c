"""Licence notices over several lines, of more families and of none, in texts made up for the tests."""

from __future__ import annotations

from tickerlake.llm import licences

HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def notices(spark, texts):
    rows = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return sorted((r["doc_id"], r["paragraph"], r["family"], r["text"]) for r in rows)


def test_a_notice_over_several_lines_is_one_paragraph(spark):
    found = notices(spark, [f"\nA tool.\n\n{HEADER}\n\nThe end.", "One line.\nLicensed under the MIT License.\nAll rights reserved."])
    assert found == [(0, 3, "gpl", HEADER), (1, 1, "mit", "Licensed under the MIT License."), (1, 2, "reserved", "All rights reserved.")]


def test_more_families_and_unknown_licences(spark):
    texts = ["// SPDX-License-Identifier: MIT", "SPDX-License-Identifier: MPL-2.0", "Licensed under the ISC License.",
             "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed",
             "Released under the Grey Heron License.", "SPDX-License-Identifier: Heron-1.0", "The album was released under the new label."]
    assert [(i, family) for i, _, family, _ in notices(spark, texts)] == [
        (0, "mit"), (1, "mozilla"), (2, "isc"), (3, "mozilla"), (4, "unknown"), (5, "unknown")]
