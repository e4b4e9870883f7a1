"""Tests for license detection on standard license text. Copyright holders are fictitious."""

from __future__ import annotations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    create_documents_df,
    collect_ordered_column,
)
from tests.support import get_query_plan
from tillhouse.cli import main
from tillhouse.llm import licenses
from tillhouse.llm.license_rules import SENTENCE_PATTERNS
from tillhouse.llm.licenses import recognise_licenses
from tillhouse.llm.queries import CORPUS_JOBS, read_corpus_table, document_licenses

BSD_HEADER = """/* Copyright (c) 2020, Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n * notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the copyright holder nor the names of its contributors may be
 * used to endorse or promote products derived from this software without permission.
"""
BSD_DISCLAIMER = """ * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES. */
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software, to deal in the Software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2 of
the License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY."""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0."
CC = (
    "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence"
)

CASES = [
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + "Do no evil. "
        + BSD_DISCLAIMER,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (MIT.replace("\n", "\r\n").upper(), ["MIT"], "permissive"),
    (MIT.split("#\n")[0], [], "unknown"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        GPL.replace("GNU General", "GNU Lesser General"),
        ["LGPL-2.0-or-later"],
        "copyleft",
    ),
    ("Distributed under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    ("Released under the GPL.", ["GPL"], "copyleft"),
    (MPL, ["MPL-2.0"], "copyleft"),
    ("Released under the Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Distributed under BSD-3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Available under MPL-2.0.", ["MPL-2.0"], "copyleft"),
    (CC, ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "See https://creativecommons.org/licenses/by-sa/3.0/",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Photo (CC BY 2.0)", ["CC-BY-2.0"], "permissive"),
    ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"], "permissive"),
    (
        "License: MIT\n\nData is licensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    ("Released under the MIT License. " * 3, ["MIT"], "permissive"),
    ("This text is in the public domain.", ["Public-Domain"], "public_domain"),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("Not released under BSD-3-Clause.", [], "unknown"),
    ("Prices are not subject to change. They are not in the public eye.", [], "none"),
    ("Licensed under the Example Source License.", [], "unknown"),
    ("She studied at MIT and has a driving licence. © 2020 Example", [], "none"),
    (
        "Some words. " * 30_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    *[(text, [], "none") for text in EDGE_CASE_TEXTS],
]

# Minimal examples of each known sentence pattern, synthetic or truncated for testing.
GRANT_PHRASES = [
    "licenced under",
    "released under",
    "distributed under",
    "published under the",
    "available under",
    "provided under",
    "modify it under",
    "modify this document under",
    "governed by",
    "subject to the terms of",
    "license",
]
LICENSE_NAMES = [
    "agpl or later",
    "lgpl or later",
    "gpl or later",
    "agpl",
    "lgpl",
    "gpl",
    "gfdl",
    "apache",
    "mpl",
    "epl",
    "bsl",
    "mit",
    "isc",
    "4 clause bsd",
    "new bsd",
    "simplified bsd",
    "bsd",
    "cc by",
    "unlicense",
    "example license",
]
MINIMAL_SENTENCES = [
    *(f"{grant} {name}" for grant in GRANT_PHRASES for name in LICENSE_NAMES),
    "not in the public domain",
    "is in the public domain",
    "this file to you under the apache",
    "cc0 1.0",
    "cc zero 1.0",
    "cc by 4.0",
    "cc attribution 4.0",
    "creative commons by 4.0",
    "mit license",
    "is provided as is",
    "all rights reserved",
    "copyright 2020",
    "© 2020 example",
    "distributed in the hope that it will be useful but without any warranty",
    "should have received a copy of the gpl",
    "you may obtain a copy of the license at",
    "distributed on an as is basis without warranties or conditions",
    "see the license for the specific language governing permissions",
    "permission is hereby granted free of charge to any person obtaining a copy",
    "copyright notice and this permission notice shall be included in all",
    "distribute this software for any purpose with or without fee is hereby",
    "redistribution and use in source and binary forms with or without",
    "redistributions of source code must retain the",
    "redistributions in binary form must reproduce the",
    "all advertising materials mentioning features or use of this software",
    "be used to endorse or promote products derived from this software",
    "permission is granted to anyone to use this software for any purpose",
    "the origin of this software must not be misrepresented",
    "unencumbered software released into the public",
    "in no event shall anyone be liable",
]


@pytest.fixture(scope="module")
def found(spark) -> list:
    docs = add_conflicting_columns(
        create_documents_df(spark, [case[0] for case in CASES]), "licensing sentences"
    )
    return collect_ordered_column(recognise_licenses(docs), "licensing")


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_from_ordered_sentence_matches(found, number):
    assert (found[number].licenses, found[number].license_class) == CASES[number][1:]


def test_returns_matched_sentence_ids(found):
    expected = "copyright reserved bsd_grant bsd_source bsd_binary as_is no_liability"
    assert found[1].sentences == expected.split()


def test_keyword_prefilter_accepts_all_known_patterns(spark, monkeypatch):
    texts = [
        text.replace(" ", separator)
        for text in MINIMAL_SENTENCES
        for separator in (" ", "_", "\n * ")
    ]
    docs = create_documents_df(spark, texts)
    prefiltered = collect_ordered_column(recognise_licenses(docs), "licensing")
    monkeypatch.setattr(licenses, "CUES", ("",))
    assert prefiltered == collect_ordered_column(recognise_licenses(docs), "licensing")
    assert all(row.sentences for row in prefiltered)
    matched_patterns = {
        name.split("-")[0] for row in prefiltered for name in row.sentences
    }
    assert matched_patterns == {name for name, _ in SENTENCE_PATTERNS}


def test_empty_table(spark):
    assert recognise_licenses(create_documents_df(spark, [])).collect() == []


def test_job_detects_all_license_notices_without_python_udf_or_shuffle(spark, sample):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    result_df = document_licenses(spark, sample)
    docs = read_corpus_table(spark, sample, "documents")
    expected = {
        doc.doc_id: {
            license_by_notice[notice]
            for notice in license_by_notice
            if notice in doc.text
        }
        for doc in docs.collect()
    }
    assert {row.doc_id: set(row.licenses) for row in result_df.collect()} == expected
    assert set().union(*expected.values()) == set(license_by_notice.values())
    assert "Exchange" not in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)


def test_job_runs_from_cli(spark, sample, out):
    main(["document_licenses", "--source", sample, "--result", out], CORPUS_JOBS)
    assert (
        spark.read.parquet(out).count()
        == read_corpus_table(spark, sample, "documents").count()
    )
