"""Tests for license detection. Copyright holders and years in the notices are fictitious."""

import pytest

from beanmart.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule
from beanmart.llm.licenses import scan_licenses
from tests.llm.corpora import collect_sorted, numbered_documents, prose

BSD_HEADER = """/* Copyright (c) 2031 Example Inc. and friends
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS". */'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in it. The above copyright notice and this permission
# notice shall be included in all copies."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""

CASES = {
    "three clauses": (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    "two clauses": (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    "clauses out of order": (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "full text in comments": (MIT, ["MIT"], "permissive"),
    "or later": (GPL, ["GPL-2.0-or-later"], "copyleft"),
    "one version": (
        "Licensed under the GNU General Public Licence, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "short with a plus": ("License: LGPLv2.1+", ["LGPL-2.1-or-later"], "weak-copyleft"),
    "no version": ("Distributed under the GPL.", ["GPL"], "copyleft"),
    "tag": ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], "permissive"),
    "abbreviation": (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "longest terms": (
        "Licensed under CC BY-NC-SA 4.0.",
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "spelled out": (
        "Available under a Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    "the stricter of two": (
        "Released under MIT. Text licensed under CC BY-ND.",
        ["CC-BY-ND", "MIT"],
        "restricted",
    ),
    "a claim alone": (
        "© 2031 Example. All rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "dedication": (
        "This work is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    "denied": ("This file is not licensed under the MIT License.", [], "unknown"),
    "unheard of": ("Licensed under the Teapot License.", [], "unknown"),
    "mere talk": (
        "They studied at MIT, lost a driving license and slept under a tree.",
        [],
        "none",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        f"{prose(1, 2000)}\n{notice}\n{prose(2, 30)}" for notice, _, _ in CASES.values()
    ]
    return dict(
        zip(
            CASES,
            collect_sorted(scan_licenses(numbered_documents(spark, texts))),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_classifies_notice_embedded_in_long_text(scanned, case):
    assert (scanned[case].licenses, scanned[case].license_category) == CASES[case][1:]


def test_reports_sentences_not_matched_by_any_rule(scanned):
    header_ids = ["copyright", "all-rights-reserved", "bsd-permission"]
    assert scanned["two clauses"].sentence_ids == [
        *header_ids,
        "bsd-source",
        "bsd-binary",
        "as-is",
    ]
    assert scanned["two clauses"].unmatched_ids == []
    assert scanned["clauses out of order"].unmatched_ids == [
        "bsd-permission",
        "bsd-binary",
        "bsd-source",
    ]


def test_supports_custom_patterns_and_rules(spark):
    sentence_patterns = {"brew": "you may brew this", "share": "share the pot"}
    rules = [
        LicenseRule("Teapot-SA", "copyleft", "brew share"),
        LicenseRule("Teapot", "permissive", "brew"),
    ]
    docs = numbered_documents(
        spark,
        [
            "You may brew this. Enjoy! Share the pot.",
            "Share the pot. You may brew this.",
        ],
    )
    rows = collect_sorted(
        scan_licenses(docs, sentence_patterns, rules, keywords=["brew", "pot"])
    )
    assert [row.licenses for row in rows] == [["Teapot-SA"], ["Teapot"]]


def test_rules_and_patterns_use_same_sentence_ids():
    assert {
        sentence_id for rule in RULES for sentence_id in rule.sequences()[0]
    } == set(SENTENCE_PATTERNS)
