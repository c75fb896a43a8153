"""Shuffle-free PII detection using validated regex patterns and a trained tagger.

The patterns detect e-mail addresses, IPv4 addresses, card numbers and international phone numbers.
The tagger, a conditional random field, adds the entity types labelled in its training data, such as
names and street addresses. Pattern matches take precedence over overlapping tagger spans.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import slice_batches_by_bytes
from touchline.llm.corpus import doc_id, text_or_empty
from touchline.llm.expressions import SPANS_SCHEMA, redact_spans
from touchline.llm.tagger import Span, Tagger, fit


def _has_domain(match: re.Match) -> bool:
    return match[1] is not None


def _has_valid_octets(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: re.Match) -> bool:
    return 9 <= sum(char.isdigit() for char in match[0]) <= 15


# Regex and validator for each PII kind. To keep matching linear on long inputs, the email pattern
# consumes a local part even if no domain follows, and the IP pattern never starts mid-number.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?", _has_domain),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": (r"[0-9]++(?:[ -][0-9]++)*", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERNS)

_BATCH_BYTES = 1 << 20
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def train_tagger(examples: DataFrame, max_examples: int = 5000) -> Tagger:
    """Fit the tagger on short labelled texts: a ``text`` and its ``spans`` (kind, start, end).

    Training uses at most ``max_examples`` rows, sampled by hash. Null text is treated as empty, and
    null or incomplete spans are ignored. A tagger trained without spans detects nothing.
    """
    input_df = examples.select(text_or_empty().alias("text"), "spans")
    sampled_rows = (
        input_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    raw_spans = [
        [(s["kind"], s["start"], s["end"]) for s in row.spans or [] if s]
        for row in sampled_rows
    ]
    complete_spans = [
        [span for span in spans if None not in span] for spans in raw_spans
    ]
    return fit([row.text for row in sampled_rows], complete_spans)


def scan_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (kind, start, end, in code points) for each input row.

    Spans are sorted by start, then in ``PATTERN_KINDS`` order. Null or empty text has no spans.
    Duplicate rows and rows with a null id are also scanned.
    """
    return docs.select(doc_id(), _detect_spans(tagger).alias("spans"))


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, marker: str = "[PERSONAL]"
) -> DataFrame:
    """Replace PII in ``text`` with ``marker``, preserving all rows, columns and null text."""
    return docs.withColumn(
        "text", redact_spans(F.col("text"), _detect_spans(tagger), marker)
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def _detect_spans(tagger: Tagger) -> Column:
    def scan(text_array: pa.Array) -> pa.Array:
        spans_per_doc = []
        for batch in slice_batches_by_bytes(
            [pa.record_batch({"text": text_array})], "text", _BATCH_BYTES
        ):
            texts = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            candidate_mask = pc.match_substring_regex(
                batch["text"], "[0-9@]"
            ).to_pylist()
            for text, tagged_spans, is_candidate in zip(
                texts, tagger.tag(texts), candidate_mask
            ):
                spans_per_doc.append(
                    _merge_tagged_spans(
                        find_pattern_spans(text) if is_candidate else [], tagged_spans
                    )
                )
        return pa.array(spans_per_doc, _ARROW_SPANS_TYPE)

    return F.arrow_udf(scan, SPANS_SCHEMA)(text_or_empty().cast("binary"))


def _merge_tagged_spans(
    pattern_spans: list[Span], tagged_spans: list[Span]
) -> list[Span]:
    """Combine the pattern spans with the tagged spans that do not overlap them."""
    starts = [start for _, start, _ in pattern_spans]
    prefix_max_ends = [0, *accumulate((end for _, _, end in pattern_spans), max)]
    non_overlapping = [
        span
        for span in tagged_spans
        if prefix_max_ends[bisect_left(starts, span[2])] <= span[1]
    ]
    return sorted(pattern_spans + non_overlapping, key=lambda span: span[1])
