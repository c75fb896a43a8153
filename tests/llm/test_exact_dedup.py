"""Tests for block-based exact deduplication."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_prose
from tests.support import assert_same_rows, in_order, collect_sorted_rows
from touchline.llm import exact_dedup, queries, queries_sql


def assert_matches_brute_force(spark, rows, **options):
    result_df = exact_dedup.find_exact_duplicates(documents(spark, rows), **options)
    assert collect_sorted_rows(result_df.drop("text_hash")) == in_order(
        brute_force.exact_duplicates(rows)
    )


def test_edge_cases_and_long_documents_differing_by_one_byte(spark):
    text = generate_prose(10, 60_000)
    variants = [
        text + "\n",
        text + "!",
        "!" + text[1:],
        text[:200_000] + "!" + text[200_001:],
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_DOCUMENTS, *enumerate(variants, 100)], block_bytes=1 << 15
    )


def test_small_blocks_distinguish_prefixes_orderings_and_levels(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab\x00 ", k=rng.randrange(11))) for _ in range(1500)]
    assert_matches_brute_force(spark, list(enumerate(texts)), block_bytes=2)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_dedup_keeps_one_full_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "a\tb"),
        (1, "ab"),
        (None, "a b"),
        (4, "c"),
        (4, "c"),
        (None, "d"),
    ]
    deduped_df = exact_dedup.drop_exact_duplicates(documents(spark, rows))
    assert_same_rows(deduped_df, documents(spark, [(2, "a\tb"), (4, "c"), (None, "d")]))


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])
