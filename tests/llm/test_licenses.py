"""Tests for license scanning: rule matching and resolution of overlapping detections."""

import re
from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from ovenroute.llm import licenses, queries
from ovenroute.llm.licenses import Scanner, parse_rules, standard_rules
from tests.llm.corpora import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)

BSD_LICENSE_TEXT = "Redistribution and use in source and binary forms, with or without modification, are fine."
LICENSE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "Dual: GPLv2 or the Apache License, Version 2.0": ["gpl-2.0", "apache-2.0"],
    "Released under the MIT License.": ["mit", "mit"],
    "This is not licensed under the MIT license.": [],
    BSD_LICENSE_TEXT: ["bsd-2-clause"],
    f"{BSD_LICENSE_TEXT} No name may be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "Copyright (c) 2019. Tous droits réservés.": ["copyright", "reserved"],
    "Ein Wirt mit Lizenz, an Apache helicopter, a public domain name.": [],
    generate_text(Random(11), 5000): [],
}


@pytest.fixture(scope="module")
def scanner() -> Scanner:
    return Scanner(standard_rules())


@pytest.mark.parametrize("text", LICENSE_CASES, ids=lambda text: text[:40])
def test_scan_returns_most_specific_label(scanner, text):
    assert [
        match.rule.label for match in scanner.scan(text.encode())[2]
    ] == LICENSE_CASES[text]


def test_keyword_prefilter_preserves_all_detections(scanner):
    rules = standard_rules()
    assert len(rules) > 300
    for rule in rules:
        outer_pattern = rule.pattern
        for _ in range(3):
            outer_pattern = re.sub(r"\([^()]*\)", "\0", outer_pattern)
        assert "|" not in outer_pattern and re.search(
            f"{rule.keyword}(?![?*{{])", outer_pattern
        )
    unfiltered_scanner = Scanner([replace(rule, keyword="") for rule in rules])
    text = " ".join(LICENSE_CASES).encode()
    assert [m[1:] for m in unfiltered_scanner.scan(text)[2]] == [
        m[1:] for m in scanner.scan(text)[2]
    ]


def test_priority_overrides_length_and_equal_priority_matches_may_overlap_but_not_nest():
    rules = """
        [priority 2, confidence 1]
        strong <a b>
        [priority 1, confidence 1]
        overlapped <b> ~3 e
        first <c d e>
        second <c> d e
        nested <d>
        crossing <e f>
    """
    _, _, matches = Scanner(parse_rules(rules)).scan("é A b, c d e f".encode())
    assert [(match.rule.label, match.start, match.end) for match in matches] == [
        ("strong", 1, 3),
        ("first", 3, 6),
        ("crossing", 5, 7),
    ]


def test_fixed_phrases_are_counted_at_every_word_position(spark, tmp_path):
    rng = Random(12)
    fragments = [
        "CC",
        "by",
        "é",
        "General Public",
        "license",
        "all rights reserved",
        *" \n-_  ",
        " ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + make_edge_case_rows()
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        matches = {
            start: label
            for phrase, label in licenses.PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        ] += 1
    findings = queries.license_findings(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in findings) == expected
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        for row in findings
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in findings)
