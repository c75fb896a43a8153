"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    load_sample_documents,
)
from tests.support import in_order, collect_sorted_rows
from touchline.llm import pii, queries
from touchline.llm.crf import SequenceBatch
from touchline.llm.expressions import SPANS_SCHEMA, filter_spans_by_kind, span_list
from touchline.llm.pii_examples import parse_annotated_line, load_starter_examples

EDGE_CASE_TEXTS = [
    "é😀 a@b.c_d@e.f x@y z@@w.v first.last+tag@mail.example.org. a@b@c.d",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000255.0.0.01 1.2.3 9999.1.2.3.4",
    "4111 1111-1111 1111, 4111111111111112, 1 4111111111111111, 000000000000, 00000000000",
    "+1 (202) 555-0100. +12345678 +123456789 +1234567890123456 +4111111111111111",
    "10.0.0.1@example.com +000000000000",
]
HELD_OUT = [
    "Yesterday Dr. {name|Wendeline Strake} gave a talk.",
    "Dear {name|Fenwick}, thanks for writing.",
    "Good morning, my name is {name|Osric Dunmore}.",
    "Ask Mrs. {name|Quillon} for the key.",
    "The parcel went to {address|48 Juniper Road} instead.",
    "Our shop is at {address|1250 West Orchard Avenue}.",
    "Ring {local_phone|(503) 555-0126} for a table.",
    "Phone {local_phone|0161 496 0754} to book.",
    "Bookings on {local_phone|919-555-0138} only.",
    "The card shows {ssn|923-55-0187} in red.",
    "Send it to {spelled_email|kim [at] example [dot] net} soon.",
    "Traffic from {ipv6|2001:db8:77::5e1:9} was dropped.",
    "A letter from Herr {name|Jost Winterhalter} arrived today.",
    "Best regards, {name|Thea Lockridge}",
    "Meet us at {address|12 Heron Lane}, behind the church.",
    "The server saw {ipv6|2001:db8:1f70::999:de8:7648} twice.",
    "You may also write to {spelled_email|pat at example dot org} later.",
    "Call {local_phone|555-0177} before you come.",
    "Annual Report Of The Harbour Trust For 2019",
    "The train leaves at 18:05 on 2025-11-02.",
    "Order 310-44-7702 has not arrived.",
    "Green Valley won 4-1 at home. Nobody expected it.",
    "They drove 30 miles down the road.",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(load_starter_examples(spark))


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 2, 5])
    emissions = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    log_z = 0
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        shifted_paths = np.pad(paths, ((0, 0), (1, 0)))[:, :-1]
        scores = (
            emissions[paths, np.arange(start, end)] + transitions[shifted_paths, paths]
        ).sum(1)
        log_z += np.log(np.exp(scores).sum())
        best_labels += list(paths[scores.argmax()])
        for path, prev_labels, probability in zip(
            paths, shifted_paths, np.exp(scores) / np.exp(scores).sum()
        ):
            marginals[path, np.arange(start, end)] += probability
            np.add.at(transition_counts, (prev_labels, path), probability)

    batch = SequenceBatch(lengths)
    assert list(batch.viterbi(emissions, transitions)) == best_labels
    expectations = batch.expectations(emissions, transitions)
    for actual, expected in zip(
        expectations, (marginals, transition_counts, log_z), strict=True
    ):
        np.testing.assert_allclose(actual, expected)


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = [parse_annotated_line(line) for line in HELD_OUT]
    predictions = tagger.tag([example["text"] for example in examples])
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {
        (i, *span.values()) for i, row in enumerate(examples) for span in row["spans"]
    }
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))
    assert tagger.tag([generate_prose(1, 5000), "", " "]) == [[], [], []]


def test_pattern_spans_match_brute_force_on_edge_cases(spark, tagger):
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, 100)]
    scanned_df = pii.scan_personal_data(documents(spark, rows), tagger)
    spans_df = scanned_df.select(
        "doc_id", span_list(filter_spans_by_kind("spans", pii.PATTERN_KINDS))
    )
    expected = [
        (i, brute_force.format_spans(brute_force.find_pii_spans(text or "")))
        for i, text in rows
    ]
    assert collect_sorted_rows(spans_df) == in_order(expected)


def test_span_offsets_are_correct_in_long_text(tagger):
    prefix = f"{generate_prose(1, 200_000)}\n{'word ' * 20_000}ask Dr. "
    assert tagger.tag([f"{prefix}Edda Marlow about it."]) == [
        [("name", len(prefix), len(prefix) + 11)]
    ]


@pytest.mark.parametrize("marked", [HELD_OUT[n] for n in (0, 1, 5, 7, 10)])
def test_chunk_boundaries_do_not_split_or_duplicate_spans(tagger, marked):
    sentence = parse_annotated_line(marked)["text"]
    line = f"{'word ' * 40}{sentence}{' word' * 40}"
    [baseline] = tagger.tag([line])
    shifts = [
        32_768 - line.index(sentence) - boundary for boundary in range(len(sentence))
    ]
    actual = tagger.tag([("word " * 7000)[-shift:] + line for shift in shifts])
    assert baseline and actual == [
        [(kind, start + shift, end + shift) for kind, start, end in baseline]
        for shift in shifts
    ]


def test_pattern_scan_takes_linear_time_on_long_runs():
    assert pii.find_pattern_spans(f"{'a' * 500_000} @ {'7' * 500_000}.1.1.1") == []


def test_query_matches_brute_force_and_does_not_flag_clean_documents(spark, sample_dir):
    actual = queries.personal_data(spark, sample_dir).toArrow()
    expected = []
    for doc_id, text in load_sample_documents(sample_dir):
        spans = brute_force.find_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in pii.PATTERN_KINDS]
        expected.append(
            (doc_id, *counts, brute_force.sha256(brute_force.format_spans(spans)))
        )
    assert collect_sorted_rows(actual.drop_columns("spans")) == in_order(expected)
    assert not [
        row for row in collect_sorted_rows(actual) if row[-1] and not any(row[1:5])
    ]


def test_redaction_covers_tagger_and_pattern_spans(spark, tagger):
    texts = [
        "Über Dr. Edda Marlow, +1 (202) 555-0100.\nMail a@example.com!",
        "plain",
        None,
    ]
    redacted_df = pii.redact_personal_data(
        documents(spark, enumerate(texts)), tagger, marker="#"
    )
    assert collect_sorted_rows(redacted_df, "text") == [
        ("plain",),
        ("Über Dr. #, #.\nMail #!",),
        (None,),
    ]


def test_handles_empty_input_and_incomplete_labels(spark, tagger):
    assert (
        collect_sorted_rows(pii.scan_personal_data(documents(spark, []), tagger)) == []
    )
    for rows in ([], [(None, None), ("Mr. Tarrow", [None, ("name", None, 3)])]):
        untrained_tagger = pii.train_tagger(
            spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
        )
        assert untrained_tagger.tag(["Mr. Tarrow"]) == [[]]
