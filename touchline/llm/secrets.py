"""Detect and redact credentials using only built-in Spark functions, with no shuffle.

Three regex patterns detect secrets with a known format. Other secrets are detected by entropy:
within each long candidate string, a window slides over every run of one character class, and the
candidate is reported if any window's entropy is close to that of random text of that class. An
allow-list suppresses false positives from the entropy check; it never suppresses a pattern match.

Null or empty text has no secrets. Every input row produces one result, including duplicates and
rows with a null id. Spans of different kinds may overlap; spans with the same start are ordered
by ``KINDS``.
"""

import re
from collections.abc import Callable, Sequence
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.arrays import let
from touchline.llm.corpus import doc_id, text_or_empty
from touchline.llm.expressions import find_all, redact_spans


class Pattern(NamedTuple):
    """A regex whose match is accepted if ``group`` has at least ``min_length`` characters."""

    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet with its window size and entropy threshold in bits per character.

    Long words and numbers can also reach the threshold, so a run must additionally match every
    regex in ``mixture``. By default, it must contain both letters and digits.
    """

    alphabet: str
    window: int
    min_bits: float
    mixture: tuple[str, ...] = ("[0-9]", "[A-Za-z]")


PATTERNS = {
    "assign": Pattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": Pattern("AKIA[A-Z0-9]{16,}"),
    "hex": Pattern("[0-9a-f]{24,}"),
}
ENTROPY = "entropy"
KINDS = (*PATTERNS, ENTROPY)

_BASE64 = ascii_letters + digits + "+/_-"
# In a 20-character window, paths and identifiers have as much entropy as keys. Keys differ by
# switching between digits, uppercase and lowercase more than once outside word boundaries.
_UNUSUAL_TRANSITION_PATTERN = (
    "[0-9](?=[a-z])|[a-z0-9](?=[A-Z](?![a-z]{2}))|[A-Z](?=[A-Z][a-z](?![a-z]{2}))"
)
_NON_WORD_PATTERNS = (
    "[a-z]",
    "[A-Z]",
    f"(?:{_UNUSUAL_TRANSITION_PATTERN}).*?(?:{_UNUSUAL_TRANSITION_PATTERN})",
)

# Each threshold is two to three standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, window=24, min_bits=3.0),
    CharacterClass(ascii_uppercase + digits, window=20, min_bits=3.45),
    CharacterClass(ascii_letters + digits, window=20, min_bits=3.75),
    CharacterClass(_BASE64, window=32, min_bits=4.3),
    CharacterClass(_BASE64, window=20, min_bits=3.65, mixture=_NON_WORD_PATTERNS),
)

# High-entropy strings that are not secrets: UUIDs, integrity hashes, placeholders, alphabets.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567|12345678",
)

_CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Sums of c * log2(c) use fixed-point arithmetic to avoid rounding drift over long strings.
_FIXED_POINT_SCALE = 1 << 32


def scan_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (kind, start, end) per row, with offsets in code points."""
    return docs.select(
        doc_id(),
        find_secret_spans(text_or_empty(), char_classes, allow_list).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, preserving all rows, columns and null texts."""
    spans = find_secret_spans(text_or_empty(), char_classes, allow_list)
    return docs.withColumn("text", redact_spans(F.col("text"), spans, marker))


def find_secret_spans(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Return the spans of all secrets in ``text``, sorted by start and then by kind."""

    def make_length_predicate(pattern: Pattern) -> Callable[[Column], Column]:
        return lambda value: (
            F.length(F.regexp_extract(value, pattern.regex, pattern.group))
            >= pattern.min_length
        )

    def is_likely_secret(candidate: Column) -> Column:
        condition = F.lit(False)
        for char_class in char_classes:
            condition |= _has_random_run(candidate, char_class)
        for allowed_regex in allow_list:
            condition &= ~candidate.rlike(allowed_regex)
        return condition

    pattern_spans = [
        _find_accepted_spans(text, kind, pattern.regex, make_length_predicate(pattern))
        for kind, pattern in PATTERNS.items()
    ]
    sorted_spans = F.sort_array(
        F.concat(
            *pattern_spans,
            _find_accepted_spans(text, ENTROPY, _CANDIDATE_PATTERN, is_likely_secret),
        )
    )
    return sorted_spans["span"]


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any sliding window in ``run``.

    For character counts c in a window of width w, entropy is log2(w) - sum(c * log2(c)) / w. Each
    step changes two counts, so the sum is updated incrementally for just those two.
    """
    weights = [
        round(_FIXED_POINT_SCALE * count * log2(max(count, 1)))
        for count in range(char_class.window + 2)
    ]
    weight_deltas = F.lit(
        [after - before for before, after in zip(weights, weights[1:])]
    )

    def build_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("least")
        )

    def build_window_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, index: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, index - char_class.window), F.lit(-1)).alias(
                    "leaves"
                ),
                (index >= char_class.window - 1).alias("full"),
            ),
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        removed_weight = F.when(
            outgoing >= 0, weight_deltas[counts[outgoing] - 1]
        ).otherwise(0)
        added_weight = weight_deltas[
            counts[incoming] - (incoming == outgoing).cast("int")
        ]
        weight = acc["weight"] - removed_weight + added_weight
        updated_counts = F.transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return build_state(
            updated_counts, weight, F.least(acc["least"], F.when(step["full"], weight))
        )

    codes = F.transform(
        F.split(run, ""), lambda char: F.instr(F.lit(char_class.alphabet), char) - 1
    )
    zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
    initial_state = build_state(
        zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    )
    min_weight = F.aggregate(
        let(codes, build_window_steps), initial_state, slide_window
    )["least"]
    return log2(char_class.window) - min_weight / (
        char_class.window * _FIXED_POINT_SCALE
    )


def _has_random_run(candidate: Column, char_class: CharacterClass) -> Column:
    def is_random(run: Column) -> Column:
        matches_all = F.lit(True)
        for required_regex in char_class.mixture:
            matches_all &= run.rlike(required_regex)
        return matches_all & (peak_entropy(run, char_class) >= char_class.min_bits)

    run_regex = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return F.exists(F.regexp_extract_all(candidate, F.lit(run_regex), 0), is_random)


def _find_accepted_spans(
    text: Column, kind: str, regex: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return matches that satisfy ``predicate``, as structs of two sort keys and a ``span``."""

    def to_sortable_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = F.struct(F.lit(kind).alias("kind"), start, end)
        return F.struct(
            start, F.lit(KINDS.index(kind)).alias("rank"), span.alias("span")
        )

    accepted_matches = F.filter(
        find_all(text, regex), lambda match: predicate(match["value"])
    )
    return F.transform(accepted_matches, to_sortable_span)
