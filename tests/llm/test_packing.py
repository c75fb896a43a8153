"""Tests for sequence packing, checked against ``tokenizers`` and by reconstructing documents."""

import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, load_sample_documents
from tests.support import in_order, collect_sorted_rows
from touchline.llm import packing, queries
from touchline.llm.tokenizing import (
    TOKEN_DTYPE,
    BatchTokenizer,
    read_tokenizer_definition,
)

FRAGMENTS = [*" \n\t  \x85\x1cé日😀1.'", "  ", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_batch_token_ids_match_reference_tokenizer(tokenizer_path, normalizer):
    base_definition = json.loads(read_tokenizer_definition(tokenizer_path))
    definition = json.dumps({**base_definition, "normalizer": normalizer})
    reference = Tokenizer.from_str(definition)
    tokenizer = BatchTokenizer(definition)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def check(texts):
        ids, offsets = tokenizer.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [list(row) for row in np.split(ids, offsets[1:-1])] == expected

    check()


@pytest.mark.parametrize("length", [100, 2048])
def test_packs_every_row_once_without_gaps(spark, tokenizer_path, ids_of, length):
    pieces = packing.pack_documents(
        documents(spark, EDGE_CASE_DOCUMENTS), tokenizer_path, 1, length
    )
    position, restored = 0, []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert divmod(position, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= length - piece.offset
        if piece.start == 0:
            restored.append((piece.doc_id, [], piece.doc_tokens))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(np.frombuffer(piece.ids, TOKEN_DTYPE))
        position += piece.length
    expected = [(doc_id, [*ids_of(text), 1]) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert in_order(restored) == in_order(
        (doc_id, ids, len(ids)) for doc_id, ids in expected
    )


@pytest.mark.parametrize(
    "n_documents, last", [(10, [1, 1]), (11, [1, 1, 1, 7, 7, 7, 7, 7])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_path, n_documents, last
):
    docs = documents(spark, [(doc_id, "") for doc_id in range(n_documents)])
    pieces = packing.pack_documents(docs, tokenizer_path, end_id=1, sequence_length=8)
    full, short = (
        packing.assemble_sequences(pieces, 7, 8).orderBy("sequence_id").collect()
    )
    assert [list(np.frombuffer(row.ids, TOKEN_DTYPE)) for row in (full, short)] == [
        [1] * 8,
        last,
    ]
    assert [boundary.offset for boundary in full.boundaries] == list(range(8))


def test_query_checksums_match_reference_token_ids(spark, sample_dir, ids_of):
    ids_by_doc = {
        doc_id: [*ids_of(text), 1] for doc_id, text in load_sample_documents(sample_dir)
    }
    token_counts = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, sample_dir).orderBy("doc_id", "start").collect()
    ):
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.start == token_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, TOKEN_DTYPE))
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(expected_ids) for doc_id, expected_ids in ids_by_doc.items()
    }


def test_empty_input(spark, tokenizer_path):
    pieces = packing.pack_documents(documents(spark, []), tokenizer_path, 1)
    assert collect_sorted_rows(packing.assemble_sequences(pieces, 0)) == []


@pytest.mark.parametrize("cache_bytes", [0, 200, 1 << 20])
def test_token_ids_do_not_depend_on_cache_state(tokenizer_path, cache_bytes):
    reference = Tokenizer.from_file(tokenizer_path)
    tokenizer = BatchTokenizer(reference.to_str(), cache_bytes)
    long_text = " ".join(f"word{i}" for i in range(700))
    batches = [
        ["one two"],
        ["one two"],
        [""],
        ["two one", "", long_text],
        ["été two  one\n"],
        [long_text],
    ]
    for texts in batches:
        ids, offsets = tokenizer.encode(pa.array([text.encode() for text in texts]))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
