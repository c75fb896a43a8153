"""Tests for BPE-dropout encoding against SentencePiece and a naive reference encoder."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    load_sample_documents,
)
from tests.support import in_order, collect_sorted_rows
from touchline.llm import queries, subwords
from touchline.llm.arrays import mix64

TEXT = (
    "The quick brown fox,  unimpressed,\tignores    international competitions."
    + "ab" * 50
)


@pytest.fixture(scope="module")
def model_path():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def reference_encode(processor, text, doc_seed, dropout):
    """Encode the whole text with BPE-dropout, rescanning all merge candidates at every step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    dropped_merges = set()
    while True:
        candidates = [
            (-processor.get_score(piece_id), start, index, piece_id)
            for index, ((start, left), (_, right)) in enumerate(pairwise(symbols))
            if (piece_id := processor.piece_to_id(left + right))
            and (start, piece_id) not in dropped_merges
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, start, index, piece_id = min(candidates)
        if mix64((doc_seed + (start << 32)) % 2**64 ^ piece_id) >> 32 < round(
            dropout * 2**32
        ):
            dropped_merges.add((start, piece_id))
        else:
            symbols[index : index + 2] = [(start, processor.id_to_piece(piece_id))]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, sample_dir, model_path, library
):
    rows = [*EDGE_CASE_DOCUMENTS, (20, TEXT), *load_sample_documents(sample_dir)[:200]]
    rows = [(doc_id, text and text.replace("▁", "")) for doc_id, text in rows]
    encoded_df = subwords.encode(documents(spark, rows), model_path, dropout=0)
    assert collect_sorted_rows(encoded_df) == in_order(
        (doc_id, library.encode(text or "")) for doc_id, text in rows
    )


def test_dropout_matches_reference_encoder(spark, model_path, library):
    text = TEXT.replace("\t", " ")
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(5)])
    doc_seeds = collect_sorted_rows(
        docs_df.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text"))
    )
    encoded_df = subwords.encode(docs_df, model_path, dropout=0.3, seed=7)
    assert collect_sorted_rows(encoded_df) == [
        (i, reference_encode(library, text, doc_seed, 0.3)) for i, doc_seed in doc_seeds
    ]


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip(spark, model_path, dropout):
    encoded_df = subwords.encode(
        documents(spark, EDGE_CASE_DOCUMENTS), model_path, dropout
    )
    expected = in_order((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS)
    assert collect_sorted_rows(subwords.decode(encoded_df, model_path)) == expected


def test_segmentation_depends_on_seed_but_not_partitioning(spark, model_path):
    def encode_documents(seed, partitions):
        docs_df = documents(
            spark, [(doc_id, generate_prose(1, 200)) for doc_id in range(6)], partitions
        )
        return collect_sorted_rows(subwords.encode(docs_df, model_path, seed=seed))

    baseline = encode_documents(seed=1, partitions=1)
    assert baseline == encode_documents(seed=1, partitions=4)
    assert (
        len(
            {tuple(row[1]) for row in baseline + encode_documents(seed=2, partitions=1)}
        )
        == 12
    )


def test_sentencepiece_decodes_query_output(spark, sample_dir, library):
    actual = collect_sorted_rows(
        queries.subword_dropout(spark, sample_dir), "doc_id", "ids", "lossless"
    )
    expected = in_order((*row, True) for row in load_sample_documents(sample_dir))
    assert [
        (doc_id, library.decode(ids), lossless) for doc_id, ids, lossless in actual
    ] == expected


def test_decode_handles_edge_case_ids_and_empty_input(spark, model_path, library):
    hello_ids = library.encode("hello")
    invalid_utf8_id = library.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, *hello_ids, 2]),
        (3, [*hello_ids, None, 10**6]),
        (4, [invalid_utf8_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = subwords.decode(encoded_df, model_path)
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "hello"),
        (3, "hello ⁇  ⁇ "),
        (4, "�"),
    ]
    empty_df = subwords.encode(documents(spark, []), model_path)
    assert collect_sorted_rows(subwords.decode(empty_df, model_path)) == []
