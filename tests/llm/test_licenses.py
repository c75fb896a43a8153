"""Tests for license scanning, checked against brute-force passage-to-template matching."""

import re
import textwrap
from functools import cache
from itertools import combinations
from pathlib import Path

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    get_physical_plan,
    generate_prose,
    uses_python_workers,
    load_sample_documents,
)
from tests.support import collect_sorted_rows
from touchline.llm import licenses, queries
from touchline.llm.license_templates import TEMPLATES, Template


@cache
def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


@cache
def required(wording):
    return set().union(*map(bigrams, re.findall(r"(?s)\[\[(.*?)\]\]", wording)))


def find_closest_license(text, min_dice):
    segments = re.split(r"(?<=[.!?])\s+|\n", text)
    spans = combinations(range(len(segments) + 1), 2)
    passages = [bigrams(" ".join(segments[start:end])) for start, end in spans]
    scores = [
        (
            -2
            * len(passage & template_bigrams)
            / (len(passage) + len(template_bigrams)),
            name,
        )
        for name, template_bigrams, required_bigrams in [
            (name, bigrams(t), required(t)) for name, t in TEMPLATES
        ]
        for passage in passages
        if required_bigrams <= passage
    ]
    neg_dice, name = min(scores)
    return (name, pytest.approx(-neg_dice)) if -neg_dice >= min_dice else (None, None)


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    templates = [" ".join(text.split()) for _, text in TEMPLATES[::7] + TEMPLATES[-9:]]
    texts = [
        apply_random_edits(text, n_edits, seed=n_edits)
        for text in templates
        for n_edits in (0, 1, 2)
    ]
    result_df = licenses.scan_licenses(
        documents(spark, enumerate(texts)), min_dice=min_dice
    )
    expected = [
        (i, *find_closest_license(text, min_dice)) for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "license", "dice") == expected


def test_detects_notices_in_long_text_and_comments(spark):
    header = "\n".join(f"# {line}" for line in TEMPLATES[-1].text.splitlines())
    texts = [
        f"{generate_prose(1, 20_000)}\nRELEASED under the MIT licence!\n{generate_prose(2, 50)}",
        f"{header}\n\n{generate_prose(3, 300)}",
        f"{generate_prose(4, 40)}. Copyright (c) 2020 Nobody Ltd. All rights reserved.\n"
        "Licensed under CC BY-NC 4.0.",
        "We argued about the license and our rights all day.",
    ]
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "license", "licenses") == [
        (0, "MIT", ["MIT"]),
        (1, "MPL-2.0", ["MPL-2.0"]),
        (2, "CC-BY-NC-4.0", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
        (3, None, []),
    ]


def test_detects_wrapped_licenses_in_text_without_blank_lines(spark):
    cases = [
        (*template, width) for template in TEMPLATES[-9:] for width in (12, 40, 72)
    ]
    texts = [
        f"{generate_prose(1, 500)}\n{textwrap.fill(text, width, break_long_words=False)}\n{generate_prose(2, 500)}"
        for _, text, width in cases
    ]
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df) == [
        (i, name, 1.0, [name]) for i, (name, _, _) in enumerate(cases)
    ]


def test_lists_adjacent_nested_and_repeated_notices(spark):
    mit_lines = textwrap.wrap(TEMPLATES[-2].text, 60)
    texts = [
        "\n".join([*mit_lines, "Also licensed under CC BY-NC 4.0.", "Thank you."]),
        "\n".join([*mit_lines[:3], "All rights reserved.", *mit_lines[3:]]),
        "Released under\nthe MIT License.\n" * 5000,
    ]
    result_df = licenses.scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [
        (0, ["CC-BY-NC-4.0", "MIT"]),
        (1, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (2, ["MIT"]),
    ]


def test_published_license_texts_match_only_their_own_license(spark):
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    cases = [(file.stem, file.read_text(encoding="utf-8")) for file in files]
    cases += [
        (
            name,
            f"{generate_prose(1, 300)}\n{textwrap.fill(' '.join(text.split()))}\n{generate_prose(2, 300)}",
        )
        for name, text in cases
    ]
    result_df = licenses.scan_licenses(
        documents(spark, enumerate(text for _, text in cases))
    )
    rows = collect_sorted_rows(result_df, "doc_id", "license", "licenses")
    detected = [
        (best, set(names) - {"LicenseRef-All-Rights-Reserved"})
        for _, best, names in rows
    ]
    assert files and detected == [(name, {name}) for name, _ in cases]


def test_common_notices_and_headers_require_license_name(spark):
    notices = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Widget is distributed under the terms of the Apache License 2.0.": [
            "Apache-2.0"
        ],
        "This library is released under the 3-clause BSD license.": ["BSD-3-Clause"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives "
        "4.0 International License.": ["CC-BY-NC-ND-4.0"],
        "Widget is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.": [
            "AGPL-3.0"
        ],
        "This project is licensed under the terms of the Zlib License.": [],
    }
    result_df = licenses.scan_licenses(documents(spark, enumerate(notices)))
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == list(
        enumerate(notices.values())
    )


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        Template("b", "Nur für Gäste"),
        Template("a", "nur für gäste"),
        Template("c", ""),
    ]
    result_df = licenses.scan_licenses(
        documents(spark, [(1, "NUR FÜR GÄSTE.")]), templates
    )
    assert collect_sorted_rows(result_df) == [(1, "a", 1.0, ["a"])]


def test_edge_cases_and_empty_input(spark):
    result_df = licenses.scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS))
    assert collect_sorted_rows(result_df.drop("doc_id")) == [(None, None, [])] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert collect_sorted_rows(licenses.scan_licenses(documents(spark, []))) == []


def test_query_detects_licenses_without_python_workers_or_shuffle(spark, sample_dir):
    result_df = queries.license_scan(spark, sample_dir)
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    licenses_by_doc = dict(collect_sorted_rows(result_df, "doc_id", "licenses"))
    for doc_id, text in load_sample_documents(sample_dir):
        if "Licensed under the Apache License, Version 2.0." in text.split("\n"):
            assert "Apache-2.0" in licenses_by_doc[doc_id]
        if not re.search("(?i)licen|rights|under", text):
            assert not licenses_by_doc[doc_id]
    assert any(licenses_by_doc.values())
