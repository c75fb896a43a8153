"""Per-stage and end-to-end tests for the corpus pipeline. All credentials are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows
from touchline.llm import queries
from touchline.llm.tokenizing import TOKEN_DTYPE

STAGES = dict(corpus_pipeline.STAGES)


def test_packed_tokens_reflect_filtering_deduplication_and_redaction(spark, tmp_path):
    long_text = generate_prose(1, 900)
    medium_text = generate_prose(2, 300)
    short_text = generate_prose(3, 100)
    rows = [
        (1, long_text),
        (2, long_text.replace(" ", "  ")),
        (3, medium_text),
        (4, apply_random_edits(medium_text, 2, seed=1)),
        (5, f"{short_text} password=made-up-value end"),
        (6, "too short"),
        (7, "spam and eggs " * 50),
        (8, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    token_ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    ):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, TOKEN_DTYPE).tolist()
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        2: rows[1][1],
        3: medium_text,
        5: f"{short_text} [REDACTED] end",
    }


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 7),
        ("exact_dedup", 11),
        ("jaccard_join", 14),
        ("secret_scan", 16),
    ],
)
def test_stage_preserves_schema_and_retained_edge_case_rows(spark, name, n_rows):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    result_df = STAGES[name](spark, docs_df, "")
    retained_rows = collect_sorted_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert len(retained_rows) == n_rows and set(retained_rows) <= set(
        collect_sorted_rows(docs_df)
    )


def test_redaction_recomputes_length_only_for_modified_texts(spark):
    docs_df = documents(spark, [(1, "é token=made-up-value"), (2, "clean"), (3, None)])
    expected_df = documents(spark, [(1, "é [REDACTED]"), (2, "clean"), (3, None)])
    assert_same_rows(corpus_pipeline.redact_secrets(spark, docs_df, ""), expected_df)


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
