"""Tests for the token-group Jaccard join, checked against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_prose,
    load_sample_documents,
)
from tests.support import assert_same_rows, in_order, collect_sorted_rows
from touchline.llm import jaccard, queries
from touchline.llm.token_groups import TokenSet, TokenGroup

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def generate_near_duplicates():
    """Generate clusters of edited copies with a shared header.

    Many pairs fall just above or below the similarity threshold.
    """
    rng, texts = random.Random(1), []
    for seed in range(10):
        cluster = [generate_prose(seed, rng.randint(30, 150))]
        for i in range(rng.randint(1, 45)):
            cluster.append(
                apply_random_edits(
                    rng.choice(cluster), rng.randrange(4), seed * 100 + i
                )
            )
        texts += [f"one header that every text has {text}" for text in cluster]
    return list(zip(rng.sample(range(9999), len(texts)), texts))


def assert_matches_brute_force(spark, rows, n_words=4, percent=85, **options):
    result_df = jaccard.find_near_duplicates(
        documents(spark, rows), n_words, percent, **options
    )
    expected = [row[:3] for row in brute_force.near_duplicates(rows, n_words, percent)]
    assert collect_sorted_rows(result_df, *COLUMNS) == in_order(expected)


def test_edge_cases_short_texts_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    short = [
        "One two",
        "one\tTWO",
        "one two three",
        "two one",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
    ]
    borderline = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    long_variant = apply_random_edits(generate_prose(10, 60_000), 100, seed=1)
    assert_matches_brute_force(
        spark,
        [*EDGE_CASE_DOCUMENTS, *enumerate([*short, *borderline, long_variant], 100)],
    )


@pytest.mark.parametrize(
    "n_words, percent, group_size", [(4, 85, 1), (5, 80, 5), (1, 95, 256)]
)
def test_matches_brute_force_across_group_sizes(spark, n_words, percent, group_size):
    assert_matches_brute_force(
        spark, generate_near_duplicates(), n_words, percent, group_size=group_size
    )


def test_link_counts_match_brute_force(spark):
    rows = [*generate_near_duplicates(), (None, None)]
    result_df = jaccard.count_links(documents(spark, rows), 4, 85, group_size=6)
    expected = [(row[0], row[3]) for row in brute_force.near_duplicates(rows, 4, 85)]
    assert collect_sorted_rows(result_df) == in_order(expected)


def test_large_cluster_needs_about_one_comparison_per_group(spark, monkeypatch):
    pair_counts = []
    original_meet = jaccard._JoinTables.meet

    def meet_spy(join_tables, pairs, compare):
        pair_counts.append(pairs.distinct().count())
        return original_meet(join_tables, pairs, compare)

    monkeypatch.setattr(jaccard._JoinTables, "meet", meet_spy)
    rows = [
        (doc_id, f"{generate_prose(1, 100)} ending{doc_id % 50}")
        for doc_id in range(1000)
    ]
    result_df = jaccard.find_near_duplicates(documents(spark, rows), group_size=10)
    assert collect_sorted_rows(
        result_df.select("component_id", "component_size").distinct()
    ) == [(0, 1000)]
    assert sum(pair_counts) < 2 * 100


def test_group_search_prunes_queries_by_token_union():
    def build_group(*token_sets):
        members = [
            TokenSet(node, len(tokens), np.array(tokens))
            for node, tokens in enumerate(token_sets)
        ]
        return TokenGroup.from_bytes(TokenGroup.of(members, 80).to_bytes())

    indexed_group = build_group(range(0, 10), range(5, 15))
    query_group = build_group(range(0, 9), range(2, 13), range(9, 19))
    assert [
        (query, list(matches))
        for query, matches in indexed_group.search(query_group, 80)
    ] == [
        (0, [0]),
        (1, []),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicates(load_sample_documents(sample_dir), 4, 85)
    result_df = queries.near_duplicates(spark, sample_dir)
    assert collect_sorted_rows(result_df, *COLUMNS) == in_order(
        row[:3] for row in expected
    )


def test_dedup_keeps_one_full_row_per_component(spark):
    text = generate_prose(1, 200)
    other = generate_prose(2, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, other),
    ]
    deduped_df = jaccard.drop_near_duplicates(
        documents(spark, [*rows, (8, None), (9, None)])
    )
    assert_same_rows(
        deduped_df, documents(spark, [rows[1], rows[4], (8, None), (9, None)])
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])
