"""Tests for licence scanning on synthetic notices, with pruning checked against a brute-force search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from bidsieve.llm.license_templates import (
    MIT_TEXT,
    TEMPLATES,
    LicenseTemplate,
    read_templates,
)
from bidsieve.llm.licenses import LicenseMatcher, scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)

MATCHER = LicenseMatcher(TEMPLATES, 0.8)


def compute_max_dice_score(template: list[str], words: list[str]) -> float:
    template_bigrams = Counter(pairwise(template))
    return max(
        2
        * (Counter(pairwise(words[first : last + 1])) & template_bigrams).total()
        / (last - first + template_bigrams.total())
        for first, last in combinations(range(len(words)), 2)
    )


# These notices are synthetic test data and do not license anything.
@pytest.mark.parametrize(
    ("notice", "licenses"),
    [
        ("Released under the MIT License.", ["MIT"]),
        ("RELEASED!! UNDER!! THE!!\nMIT!! LICENSE.!!", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
        (
            "All rights reserved. Licensed under the Apache License, Version 2.0.",
            ["Apache-2.0", "All-Rights-Reserved"],
        ),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the "
            "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1.",
            ["LGPL-2.1"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("The rights are all reserved under the table at MIT.", []),
    ],
)
def test_detects_notices_embedded_in_text(notice, licenses):
    assert [
        match.license
        for match in MATCHER.scan(
            f"{generate_text(300, 1)} {notice} {generate_text(300, 2)}"
        )
    ] == licenses


def test_every_template_is_its_own_best_match():
    for template in TEMPLATES:
        assert [match[:3] for match in MATCHER.scan(template.text)] == [
            (template.license, template.category, 1)
        ]


def test_edited_license_score_is_bigram_dice_coefficient():
    (match,) = MATCHER.scan("one two " + MIT_TEXT.replace("substantial", "large"))
    num_bigrams = match.words - 1
    assert (match.license, match.first_word, match.dice) == (
        "MIT",
        2,
        (num_bigrams - 2) / num_bigrams,
    )


def test_prefers_edited_license_over_shorter_contained_license():
    bsd3_text = max(
        (template.text for template in TEMPLATES if template.license == "BSD-3-Clause"),
        key=len,
    )
    text = "All rights reserved." + bsd3_text.replace("copyright holder", "Institute")
    assert [match.license for match in MATCHER.scan(text)] == [
        "BSD-3-Clause",
        "All-Rights-Reserved",
    ]


def test_templates_from_directory_match_heavily_edited_text(tmp_path):
    # Both licence texts are synthetic test data.
    for seed, name in enumerate(["GPL-3.0.txt", "House-1.0.txt", "notes.md"]):
        (tmp_path / name).write_text(generate_text(3000, seed), "utf-8")
    templates = read_templates(str(tmp_path))
    assert [template[:2] for template in templates] == [
        ("GPL-3.0", "copyleft"),
        ("House-1.0", "unknown"),
    ]
    edited = [
        "other" if index % 20 == 9 else word
        for index, word in enumerate(generate_text(3000, 1).split())
    ]
    (match,) = LicenseMatcher(templates, 0.8).scan(
        " ".join(["one", "two", *edited, "three"])
    )
    assert match == ("House-1.0", "unknown", (2999 - 2 * 150) / 2999, 2, 3000)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_best_match_with_repeated_bigrams(threshold):
    rng = random.Random(1)
    for _ in range(200):
        template, words = rng.choices("abc", k=rng.randint(2, 12)), rng.choices(
            "abcx", k=25
        )
        matcher = LicenseMatcher(
            [LicenseTemplate("L", "any", " ".join(template))], threshold
        )
        scores = [match.dice for match in matcher.scan(" ".join(words))]
        best_score = compute_max_dice_score(template, words)
        assert max(scores, default=None) == (
            best_score if best_score >= threshold else None
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_best_match(threshold):
    rng = random.Random(0)
    for _ in range(300):
        template = [f"w{index}" for index in range(rng.randint(2, 18))]
        edits = (
            rng.choices([[word], [], [word, "x"], ["y"]], [20, 1, 1, 1])[0]
            for word in template
        )
        words = ["a", "b", *(word for edit in edits for word in edit), "c"]
        best_score = compute_max_dice_score(template, words)
        matcher = LicenseMatcher(
            [LicenseTemplate("L", "any", " ".join(template))], threshold
        )
        matches = matcher.scan(" ".join(words))
        assert [match.dice for match in matches[:1]] == (
            [best_score] if best_score >= threshold else []
        )


def test_scan_returns_every_row_and_does_not_truncate_long_texts(spark):
    licensed_doc = (30, f"{generate_text(30_000, 3)}\nAll rights reserved.")
    scanned_df = scan_licenses(
        documents(spark, [*EDGE_CASE_DOCUMENTS, licensed_doc, licensed_doc])
    )
    unmatched_rows = [(doc_id, None, None, None) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    expected = Counter(
        [*unmatched_rows, *[(30, "All-Rights-Reserved", "restricted", 1.0)] * 2]
    )
    assert (
        collect_row_counts(scanned_df, "doc_id", "license", "category", "dice")
        == expected
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
