"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
from base64 import b64encode, urlsafe_b64encode
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    uses_python_workers,
    load_sample_documents,
)
from tests.support import in_order, collect_sorted_rows
from touchline.llm import queries, secrets
from touchline.llm.expressions import filter_spans_by_kind, span_list

RANDOM_KEY = "q7Zp2LxV9bTk4RmW8sYc1HnD6fGj"
HEX_KEY = "9c1f04e7b2a85d36f0e4c7a1"
EDGE_CASE_TEXTS = [
    f"é😀 Token = \"{HEX_KEY}\" then API_KEY:short and apikey': 'long.enough",
    f"password=12345 passwd=123456 {HEX_KEY[:-1]} AKIA{'X' * 15} AKIA{'X' * 16}",
    "secret=token=abcdef ſecret=abcdef toKen=abcdef token\n=abcdef",
    f"AKIA{'1' * 30}",
    "token=abcdef 日本 " * 3000,
]


def detect_secret_kinds(spark, *texts, **options):
    scanned_df = secrets.scan_secrets(documents(spark, enumerate(texts)), **options)
    return [
        [span.kind for span in row.spans]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def test_pattern_spans_match_brute_force_on_edge_cases(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, 100)]
    scanned_df = secrets.scan_secrets(documents(spark, rows))
    spans_df = scanned_df.select(
        "doc_id", span_list(filter_spans_by_kind("spans", list(secrets.PATTERNS)))
    )
    expected = [
        (i, brute_force.format_spans(brute_force.find_secret_spans(text or "")))
        for i, text in rows
    ]
    assert collect_sorted_rows(spans_df) == in_order(expected)


def test_query_matches_brute_force_without_shuffle_or_python_workers(spark, sample_dir):
    result_df = queries.secret_scan(spark, sample_dir)
    assert not uses_python_workers(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    expected = []
    for doc_id, text in load_sample_documents(sample_dir):
        spans = brute_force.find_secret_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in secrets.PATTERNS]
        expected.append(
            (doc_id, *counts, brute_force.sha256(brute_force.format_spans(spans)))
        )
    assert collect_sorted_rows(result_df.drop("spans")) == in_order(expected)
    assert result_df.filter("n_assign + n_access + n_hex = 0 AND spans != ''").isEmpty()


@pytest.mark.parametrize("kind", secrets.CHARACTER_CLASSES)
def test_sliding_window_entropy_matches_brute_force(spark, kind):
    def compute_entropy(window):
        return -sum(
            n / len(window) * log2(n / len(window)) for n in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                kind.alphabet[: rng.randint(1, 70)], k=kind.window + extra_chars
            )
        )
        for extra_chars in (0, 0, 1, 2, 5, 30, 30, 400)
    ]
    peak_entropy_col = secrets.peak_entropy(F.col("text"), kind)
    actual = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", peak_entropy_col)
    )
    for text, (_, entropy_bits) in zip(texts, actual):
        windows = [
            text[start : start + kind.window]
            for start in range(len(text) - kind.window + 1)
        ]
        assert entropy_bits == pytest.approx(
            max(map(compute_entropy, windows)), abs=1e-6
        )


def test_entropy_detects_padded_keys_but_not_long_words(spark):
    padded_key = f"{'z' * 500}{RANDOM_KEY}{'z' * 500}"
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "news/2024/the-match-of-the-season-in-review",
    ]
    assert detect_secret_kinds(spark, RANDOM_KEY, padded_key, *non_secrets) == [
        ["entropy"],
        ["entropy"],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "encode", [b64encode, lambda raw: urlsafe_b64encode(raw).rstrip(b"=")]
)
def test_random_keys_of_15_to_32_bytes_are_redacted(spark, encode):
    # Generate synthetic keys from a seeded RNG.
    rng, sizes = random.Random(1), range(15, 33)
    rows = [(n, f"use {encode(rng.randbytes(n)).decode()} now") for n in [*sizes] * 500]
    redacted_rows = collect_sorted_rows(
        secrets.redact_secrets(documents(spark, rows), "#"), "doc_id", "text"
    )
    redacted_counts = Counter(
        size for size, text in redacted_rows if text == "use # now"
    )
    assert min(redacted_counts[size] for size in sizes) >= 0.96 * 500


def test_distinguishes_short_keys_with_symbols_from_paths_and_identifiers(spark):
    keys = ["q7Zp2LxV9b+k4RmW8sYc", "qZpLxVbTk_RmWsYcHnDf"]
    non_secrets = [
        "/usr/lib/python3/dist-packages",
        "Report_2024-Q3_Final-Draft",
        "toUpperCaseWithLocale",
    ]
    assert detect_secret_kinds(spark, *keys, *non_secrets) == [
        ["entropy"],
        ["entropy"],
        [],
        [],
        [],
    ]


def test_allow_list_suppresses_only_entropy_matches(spark):
    assert detect_secret_kinds(
        spark, f"sha256-{RANDOM_KEY}", f"{RANDOM_KEY}EXAMPLE"
    ) == [[], []]
    assert detect_secret_kinds(spark, HEX_KEY) == [["hex", "entropy"]]
    assert detect_secret_kinds(spark, HEX_KEY, RANDOM_KEY, allow_list=["."]) == [
        ["hex"],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    expected_by_text = {
        f'﻿😀 token = "{HEX_KEY}"﻿, {RANDOM_KEY}': '﻿😀 #"﻿, #',
        f"{HEX_KEY}﻿end": "#﻿end",
        "token=abcdef 日本 " * 300: "# 日本 " * 300,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs_df = documents(spark, enumerate(expected_by_text))
    redacted_df = secrets.redact_secrets(docs_df, marker="#")
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )
    assert collect_sorted_rows(redacted_df.drop("text")) == collect_sorted_rows(
        docs_df.drop("text")
    )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(secrets.scan_secrets(documents(spark, []))) == []
