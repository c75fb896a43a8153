"""Tests for substring deduplication against a brute-force index of every window."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_prose,
    load_sample_documents,
)
from tests.support import in_order, collect_sorted_rows
from touchline.llm import queries
from touchline.llm.substring_dedup import remove_repeated_substrings


def assert_matches_brute_force(spark, rows, window=50, **options):
    deduplicated_df = remove_repeated_substrings(
        documents(spark, rows), window, **options
    )
    summary_df = deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), F.sha2("kept", 256)
    )
    assert collect_sorted_rows(summary_df) == in_order(
        brute_force.repeated_substrings(rows, window)
    )


def test_duplicate_span_boundaries(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"{passage}{passage}"),
        (2, f"({passage[:-1]})"),
        (3, f"<{passage}>{passage}"),
        (4, passage),
        (5, "0123456789" * 3),
        (6, "9876543210" * 3),
        (7, "0123456789" * 3 + "9876543210" * 3),
    ]
    deduplicated_df = remove_repeated_substrings(documents(spark, rows))
    results_by_id = {row.doc_id: row for row in deduplicated_df.collect()}
    assert [
        doc_id for doc_id, row in sorted(results_by_id.items()) if row.n_removed
    ] == [3, 4]
    assert (results_by_id[3].spans, results_by_id[3].kept) == (
        [(1, 51), (52, 102)],
        b"<>",
    )
    assert (results_by_id[4].spans, results_by_id[4].kept) == ([(0, 50)], b"")


def test_matches_brute_force_on_edge_cases(spark):
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (20, apply_random_edits(generate_prose(10, 60_000), 50, seed=1)),
        ],
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"few": 1}, {"few": 3, "crowd": 8}, {"crowd": 1, "lot_bytes": 2000}],
    ids=["by holder", "by anchor", "mixed", "by window"],
)
def test_each_partitioning_strategy_matches_brute_force(spark, options):
    rng = random.Random(1)
    passages = [generate_prose(seed, 30, vocabulary=40) for seed in range(12)]
    texts = [
        apply_random_edits(
            " ".join(rng.choices(passages, range(1, 13), k=3)), rng.randrange(6), seed
        )
        for seed in range(120)
    ]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(999), 120), texts)), **options
    )


@pytest.mark.parametrize("window", [8, 13, 300])
def test_custom_window_sizes_match_brute_force(spark, window):
    rng = random.Random(window)
    weights = [window, 1]
    texts = [
        "".join(rng.choices("aé", weights, k=rng.randrange(900))) for _ in range(25)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.repeated_substrings(load_sample_documents(sample_dir))
    assert collect_sorted_rows(
        queries.repeated_substrings(spark, sample_dir)
    ) == in_order(expected)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
