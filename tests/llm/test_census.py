"""Tests for partitioning a corpus into chunks and counting tokens across them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from touchline.llm.arrays import mix64
from touchline.llm.census import CorpusChunks, Tokens
from touchline.llm.corpus import keep_documents, text_hash

N_DISTINCT = 300


@pytest.fixture
def much_repeated(spark, tmp_path):
    """Return ``N_DISTINCT`` unique documents plus 30,000 duplicates of one row with a null id."""
    doc_id = F.when(F.col("id") < N_DISTINCT, F.col("id"))
    text = F.coalesce(doc_id.cast("string"), F.lit("again"))
    df = spark.range(N_DISTINCT + 30_000, numPartitions=4)
    df.select(doc_id.alias("doc_id"), text.alias("text")).write.parquet(
        str(tmp_path / "docs")
    )
    return spark.read.parquet(str(tmp_path / "docs"))


def count_documents_by_length(docs):
    """Return each document's length and the number of documents with that length."""

    def hash_lengths(chunk):
        return Tokens(
            mix64(np.diff(chunk.offsets).astype(np.uint64)), np.arange(len(chunk.ranks))
        )

    def build_result(chunk, tokens, stats):
        return pa.table(
            {"length": np.diff(chunk.offsets), "n": stats.counts.astype(np.int64)}
        )

    return CorpusChunks(docs).with_census(
        hash_lengths, build_result, "length bigint, n bigint"
    )


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_duplicate_rows_are_counted_once(much_repeated):
    expected = [(1, 10)] * 10 + [(2, 90)] * 90 + [(3, 200)] * 200 + [(5, 1)]
    assert (
        sorted(collect_sorted_rows(count_documents_by_length(much_repeated)))
        == expected
    )


def test_both_passes_reuse_one_text_shuffle(much_repeated):
    plan = get_executed_plan(count_documents_by_length(much_repeated))
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1, plan
    assert "hashpartitioning" not in plan, plan


def test_deduplicates_before_shuffling_full_rows(much_repeated, as_if_large):
    deduped_df = keep_documents(
        much_repeated, much_repeated.select("doc_id", text_hash())
    )
    plan = get_executed_plan(deduped_df)
    assert deduped_df.count() == N_DISTINCT + 1
    assert plan.count("Exchange") == 2, plan
    assert plan.index("Exchange") < plan.index("1, Partial"), plan
