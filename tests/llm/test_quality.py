"""Tests for the quality ledger, filtering policies and rule ablations."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_physical_plan,
    generate_prose,
    load_sample_documents,
)
from tests.support import in_order, collect_sorted_rows
from touchline.llm import quality, queries

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CLEAN_TEXT = generate_prose(1, 200)
# Synthetic texts, most deliberately corrupted, mapped to the rules they should fail.
EXPECTED_FAILURES = {
    CLEAN_TEXT: [],
    generate_prose(2, 49): ["too_short"],
    generate_prose(3, 50): [],
    "buy this now. " * 40: ["repeated_windows"],
    CLEAN_TEXT.replace(" ", " | "): ["symbol_heavy"],
    CLEAN_TEXT.replace("é", "e").upper(): ["shouting"],
    CLEAN_TEXT.replace("é", "e")
    .upper()
    .replace(" ", "# "): ["symbol_heavy", "shouting"],
    " ".join(f"{number}." for number in range(100, 200)): ["few_letters"],
    CLEAN_TEXT.replace(".", ""): ["unpunctuated"],
}


def expected_base_rows(rows):
    return in_order(
        (doc_id, *brute_force.compute_base_quality(text or "")) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(documents(spark, enumerate(EXPECTED_FAILURES)))


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "a b c a b c d\n\na b\na b\r\na b\n \n "),
        (21, "w w w w"),
    ]
    ledger_df = quality.build_ledger(documents(spark, rows))
    result_df = ledger_df.withColumn(
        "base_failed", ~quality.passes_policy(quality.BASE)
    )
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == expected_base_rows(rows)


def test_query_matches_brute_force_and_agrees_with_labels(spark, sample_dir):
    result_df = queries.quality_ledger(spark, sample_dir)
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == expected_base_rows(
        load_sample_documents(sample_dir)
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    predictions = collect_sorted_rows(labelled_df, "kept", "quality")
    assert sum(
        predicted == bool(label) for predicted, label in predictions
    ) > 0.95 * len(predictions)


def test_each_failed_rule_sets_its_own_bit(ledger):
    expected_masks = [
        (sum(map(quality.rule_bit, rules)),) for rules in EXPECTED_FAILURES.values()
    ]
    assert [
        row[1:] for row in collect_sorted_rows(ledger, "doc_id", "failures")
    ] == expected_masks


def test_ablations_count_documents_rejected_by_a_single_rule(ledger):
    ablations = {
        row.rule: tuple(row[1:]) for row in quality.compute_ablations(ledger).collect()
    }
    assert list(sorted(ablations)) == sorted(quality.RULES)
    assert ablations["shouting"] == (True, 2, 1, 200, 0)
    assert ablations["too_short"] == (True, 1, 1, 49, 0)
    assert ablations["unpunctuated"] == (False, 1, 1, 200, 0)
    assert ablations["odd_word_length"] == (True, 0, 0, 0, None)


def test_compare_policies_counts_documents_by_outcome(ledger):
    comparison_df = quality.compare_policies(ledger, quality.STANDARD, quality.STRICT)
    actual = collect_sorted_rows(
        comparison_df, "kept_before", "kept_after", "n_documents"
    )
    assert actual == [(False, False, 6), (True, False, 1), (True, True, 2)]


def test_filter_evaluates_udf_once_and_preserves_passing_rows(spark):
    docs_df = documents(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "short")],
    )
    filtered_df = quality.filter_documents(docs_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("length(text) > 9")
    )


def test_handles_empty_input(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert (
        collect_sorted_rows(ledger_df)
        == collect_sorted_rows(quality.compute_ablations(ledger_df))
        == []
    )
