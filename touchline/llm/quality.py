"""Document quality rules, with results stored in a bitmask ledger.

The text is scanned once to build the *ledger*: a table with each document's measurements and one
bit per failed rule. A policy is a mask over those bits, so applying another policy version or
running a rule ablation requires only the ledger.

A word is a run of characters other than ASCII whitespace. Null or empty text has no words and
fails ``too_short``. Every input row produces one ledger row, including duplicates and rows with a
null id. A measurement exactly at a rule's threshold passes.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import WHITESPACE, doc_id, text_or_empty

# Failure conditions. A rule's index is its bit in stored ledgers, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "duplicate_lines": "100 * n_dup_line_words > 40 * n_words",
    "shouting": "n_capitals > n_letters - n_capitals",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "echoing_lines": "100 * n_dup_lines > 30 * n_lines",
    "unpunctuated": "100 * n_stops < n_words",
}


class Policy(NamedTuple):
    """A versioned set of rules; failing any of them rejects a document."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({rule_bit(rule) for rule in self.rules})


BASE = Policy(1, ("too_short", "repeated_windows"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "symbol_heavy",
        "duplicate_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "echoing_lines", "unpunctuated"))


class Measurements(NamedTuple):
    """Text statistics used to evaluate the rules.

    Attributes:
        word_chars: code points in words.
        n_symbols: characters among ``#*$%&|<>``.
        n_dup_lines: non-blank lines that duplicate an earlier line; ``n_lines`` counts all
            non-blank lines, and ``n_dup_line_words`` counts the words in the duplicates.
        n_repeat_words: words inside a three-word window that occurs more than once.
        n_letters: A to Z in either case and all non-ASCII characters; ``n_capitals`` is A to Z.
        n_stops: full stops, question marks and exclamation marks.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_dup_line_words: int
    n_letters: int
    n_capitals: int
    n_stops: int


def rule_bit(rule: str) -> int:
    """Return the value of a rule's bit in the failure bitmask."""
    return 1 << list(RULES).index(rule)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``Measurements`` and the ``failures`` bitmask for each input row."""
    measurements_df = docs.select(
        doc_id(), _measurements_column().alias("measured")
    ).select("doc_id", "measured.*")
    return measurements_df.withColumn("failures", _failure_bitmask())


def passes_policy(policy: Policy) -> Column:
    """Return a predicate that is true for ledger rows passing every rule in the policy."""
    return F.col("failures").bitwiseAND(policy.mask) == 0


def filter_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single scan with no shuffle."""
    measurements_df = docs.select(
        F.struct("*").alias("row"), _measurements_column().alias("measured")
    )
    ledger = measurements_df.select("row", "measured.*").withColumn(
        "failures", _failure_bitmask()
    )
    return ledger.filter(passes_policy(policy)).select("row.*")


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute the effect of enabling or disabling each rule individually in a policy.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no
    other rule in the policy, and ``words_decided`` is their total word count. ``always_with`` is
    the bitmask of other rules that all ``n_failed`` documents also fail; any of those rules makes
    this one redundant.
    """
    failure_counts_df = ledger.groupBy("failures").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("w")
    )
    rule_structs = [
        F.struct(
            F.lit(rule).alias("rule"), F.lit(rule_bit(rule)).cast("bigint").alias("bit")
        )
        for rule in RULES
    ]
    bit = F.col("bit")
    fails_rule = F.col("failures").bitwiseAND(bit) != 0
    other_failures = F.col("failures").bitwiseAND(F.bitwise_not(bit))
    is_only_failure = fails_rule & (other_failures.bitwiseAND(policy.mask) == 0)
    return (
        failure_counts_df.select("*", F.inline(F.array(*rule_structs)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.when(fails_rule, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_only_failure, F.col("n")).otherwise(0)).alias("n_decided"),
            F.sum(F.when(is_only_failure, F.col("w")).otherwise(0)).alias(
                "words_decided"
            ),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def compare_policies(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by outcome under both policies, for review before a rollout."""
    outcome_cols = [
        passes_policy(old_policy).alias("kept_before"),
        passes_policy(new_policy).alias("kept_after"),
    ]
    return ledger.groupBy(outcome_cols).agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _failure_bitmask() -> Column:
    bits = [
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0)
        for rule, condition in RULES.items()
    ]
    return sum(bits, F.lit(0).cast("bigint"))


def _measurements_column() -> Column:
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([_measure_text(text.as_py()) for text in texts], np.int64)
        columns = rows.reshape(-1, len(Measurements._fields)).T
        return pa.StructArray.from_arrays(list(columns), Measurements._fields)

    schema = ", ".join(f"{name} bigint" for name in Measurements._fields)
    # Mark the UDF non-deterministic so Spark does not inline it into every condition that uses it.
    return F.arrow_udf(measure, schema).asNondeterministic()(
        text_or_empty().cast("binary")
    )


def _measure_text(text: bytes) -> Measurements:
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    duplicate_counts = {
        line: count - 1 for line, count in line_counts.items() if count > 1
    }
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    # Each non-ASCII code point has exactly one UTF-8 lead byte (0xC0 or above).
    n_non_ascii = sum(byte_counts[0xC0:])
    n_capitals = sum(byte_counts[ord("A") : ord("Z") + 1])
    return Measurements(
        n_words=len(words),
        word_chars=sum(byte_counts[:0x80])
        + n_non_ascii
        - sum(byte_counts[ord(c)] for c in WHITESPACE),
        n_symbols=sum(byte_counts[byte] for byte in b"#*$%&|<>"),
        n_dup_lines=sum(duplicate_counts.values()),
        n_repeat_words=_count_words_in_repeated_windows(words),
        n_lines=line_counts.total(),
        n_dup_line_words=sum(
            count * len(line.split()) for line, count in duplicate_counts.items()
        ),
        n_letters=n_capitals + sum(byte_counts[ord("a") : ord("z") + 1]) + n_non_ascii,
        n_capitals=n_capitals,
        n_stops=sum(byte_counts[byte] for byte in b".?!"),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    first_seen: dict[tuple, int] = {}
    trigrams = zip(words, words[1:], words[2:])
    first_indices = np.fromiter(
        map(first_seen.setdefault, trigrams, range(len(words))), np.int64
    )
    if len(first_seen) == len(first_indices):
        return 0
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
