"""Shuffle-free licence detection using only Spark built-in functions.

A licence may span a whole document, one sentence or several wrapped lines. Text is therefore split
into *segments* at line and sentence boundaries, and each sequence of consecutive segments is a
*passage*. Passages and templates are normalised to sets of word bigrams and compared by the Dice
coefficient, 2 * |A & B| / (|A| + |B|). Exact bounds prune most comparisons:

- A match can omit only a small fraction of the template's bigrams, so it must contain one of any
  set of *anchor* words that covers more than that fraction. Text without an anchor is skipped.
- For the same reason, a template is pruned if the full text contains too few of its bigrams.
- With f bigrams that are not in B, Dice is at most 2 * |B| / (2 * |B| + f), however the passage is
  extended. A passage is dropped once this bound falls below the threshold.
"""

import json
from collections.abc import Sequence
from math import floor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.arrays import let
from touchline.llm.corpus import doc_id, text_or_empty
from touchline.llm.license_templates import RIGHTS_RESERVED, TEMPLATES, Template

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Copyright statements are stripped up to the end of the sentence because the holder varies.
_COPYRIGHT_PATTERN = r"copyright *(?:\(c\)|©)? *[0-9]{4}[^.\n]*"
_SEGMENT_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
_REQUIRED_PHRASE_PATTERN = r"(?s)\[\[(.*?)\]\]"
# Frequent words, which make poor anchors.
_STOP_WORDS = frozenset(
    "a all an and any are as at be by for from in is it not of on one or that the this to was "
    "with you".split()
)
_INDEX_SCHEMA = (
    "array<struct<license: string, bigrams: array<string>, required: array<string>>>"
)
_PASSAGES_SCHEMA = (
    "array<struct<start: int, known: array<string>, foreign: array<string>>>"
)
_MATCHES_SCHEMA = (
    "array<struct<rank: struct<order: double, license: string>, size: int, end: int>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_dice: float = 0.8
) -> DataFrame:
    """Detect licences by template similarity, returning one row per input row.

    Each passage matches its most similar template, provided the score reaches ``min_dice`` and no
    overlapping passage is a better match. ``licenses`` lists all matched licences sorted by name;
    ``license`` and ``dice`` describe the best match, with ties broken by name. "All rights
    reserved" is the best match only if no licence is found. If nothing matches, as with null or
    empty text, the list is empty and the other two columns are null. Duplicate rows and rows with
    a null id are also scanned.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    index = _index_templates(docs.sparkSession, templates)
    anchors = sorted(
        {
            word
            for entry in index
            for word in _select_anchor_words(entry["bigrams"], min_dice)
        }
    )
    vocabulary = sorted({bigram for entry in index for bigram in entry["bigrams"]})
    index_col = F.from_json(F.lit(json.dumps(index)), _INDEX_SCHEMA)

    def select_candidates(doc_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            shared_count = F.size(F.array_intersect(doc_bigrams, template["bigrams"]))
            return let(
                shared_count,
                lambda size: _dice_coefficient(size, size, template) >= min_dice,
            )

        return F.filter(
            index_col,
            lambda template: _has_required_bigrams(doc_bigrams, template)
            & has_min_overlap(template),
        )

    def find_matches(text: Column) -> Column:
        def match_candidates(candidates: Column) -> Column:
            return F.when(
                F.size(candidates) > 0,
                _find_template_matches(text, candidates, min_dice),
            )

        has_anchor = F.exists(_words(text), lambda word: word.isin(anchors))
        doc_bigrams = F.filter(
            _extract_bigrams(text), lambda bigram: bigram.isin(vocabulary)
        )
        return F.coalesce(
            F.when(
                has_anchor, let(let(doc_bigrams, select_candidates), match_candidates)
            ),
            F.array(),
        )

    matches_df = docs.select(
        doc_id(), let(_normalise_text(text_or_empty()), find_matches).alias("matches")
    )
    license_matches = F.filter(
        "matches", lambda match: match["license"] != RIGHTS_RESERVED
    )
    best_match = F.coalesce(F.array_min(license_matches), F.array_min("matches"))
    return matches_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        (-best_match["order"]).alias("dice"),
        F.sort_array(F.array_distinct(F.col("matches.license"))).alias("licenses"),
    )


def _normalise_text(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_replace(normalised, _COPYRIGHT_PATTERN, "")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _extract_bigrams(text: Column) -> Column:
    return let(_words(text), _pairs)


def _pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.transform(
        next_words, lambda next_word, index: F.concat_ws(" ", words[index], next_word)
    )
    return F.array_distinct(bigrams)


def _dice_coefficient(
    shared_count: Column, passage_size: Column, template: Column
) -> Column:
    return 2 * shared_count / (passage_size + F.size(template["bigrams"]))


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return F.forall(
        template["required"], lambda bigram: F.array_contains(bigrams, bigram)
    )


def _find_template_matches(text: Column, templates: Column, min_dice: float) -> Column:
    """Return the rank of each match, extending all active passages in one pass over the segments."""

    def scan_segments(segments: Column, max_template_size: Column) -> Column:
        def make_state(passages: Column, matches: Column) -> Column:
            return F.struct(passages.alias("runs"), matches.alias("kept"))

        def may_match(passage: Column) -> Column:
            return (
                2
                * max_template_size
                / (2 * max_template_size + F.size(passage["foreign"]))
                >= min_dice
            )

        def update_state(acc: Column, segment: Column) -> Column:
            def score_passages(passages: Column) -> Column:
                best_matches = F.transform(
                    passages,
                    lambda passage: _find_best_match(passage, templates, min_dice),
                )
                accepted = F.filter(
                    best_matches, lambda match: -match["rank"]["order"] >= min_dice
                )
                end = segment["alone"]["start"]
                return make_state(
                    passages,
                    let(
                        accepted,
                        lambda matches: _resolve_overlapping_matches(
                            acc["kept"], matches, passages, end
                        ),
                    ),
                )

            return let(
                F.filter(_extend_passages(acc["runs"], segment), may_match),
                score_passages,
            )

        initial_state = make_state(
            F.array().cast(_PASSAGES_SCHEMA), F.array().cast(_MATCHES_SCHEMA)
        )
        return F.aggregate(segments, initial_state, update_state)["kept"]["rank"]

    vocabulary = F.array_distinct(F.flatten(templates["bigrams"]))
    template_sizes = F.transform(
        templates, lambda template: F.size(template["bigrams"])
    )
    segments = let(vocabulary, lambda vocab: _split_segments(text, vocab))
    return let(
        F.array_max(template_sizes), lambda max_size: scan_segments(segments, max_size)
    )


def _make_passage(
    start: Column, known_bigrams: Column, unknown_bigrams: Column
) -> Column:
    """Build a passage from its first segment index and its in- and out-of-vocabulary bigrams."""
    return F.struct(
        start.alias("start"),
        known_bigrams.alias("known"),
        unknown_bigrams.alias("foreign"),
    )


def _passage_size(passage: Column) -> Column:
    return F.size(passage["known"]) + F.size(passage["foreign"])


def _split_segments(text: Column, vocabulary: Column) -> Column:
    """Return each non-empty segment both ``alone`` and ``joined`` to the preceding word."""

    def to_passage(start: Column, words: Column) -> Column:
        def split_by_vocabulary(bigrams: Column) -> Column:
            shared_bigrams = F.array_intersect(vocabulary, bigrams)
            return let(
                shared_bigrams,
                lambda known: _make_passage(
                    start, known, F.array_except(bigrams, known)
                ),
            )

        return let(let(words, _pairs), split_by_vocabulary)

    def build_segments(segment_words: Column) -> Column:
        def build_segment(words: Column, index: Column) -> Column:
            previous_word = F.coalesce(
                F.slice(F.get(segment_words, index - 1), -1, 1), F.array()
            )
            joined = to_passage(index, F.concat(previous_word, words))
            return F.struct(
                to_passage(index, words).alias("alone"), joined.alias("joined")
            )

        return F.transform(segment_words, build_segment)

    segment_words = F.transform(F.split(text, _SEGMENT_BREAK_PATTERN), _words)
    return let(F.filter(segment_words, lambda words: F.size(words) > 0), build_segments)


def _extend_passages(passages: Column, segment: Column) -> Column:
    """Return the passages that end at ``segment``, longest first.

    Each passage contains the next, so two of equal size have the same bigrams. Only the later one
    is kept, which bounds the number of passages in repetitive text.
    """

    def append_segment(passage: Column) -> Column:
        bigram_sets = (
            F.array_union(passage[field], segment["joined"][field])
            for field in ("known", "foreign")
        )
        return _make_passage(passage["start"], *bigram_sets)

    def deduplicate(extended: Column) -> Column:
        return F.filter(
            extended,
            lambda passage, index: ~_passage_size(passage).eqNullSafe(
                _passage_size(F.get(extended, index + 1))
            ),
        )

    return let(
        F.concat(F.transform(passages, append_segment), F.array(segment["alone"])),
        deduplicate,
    )


def _find_best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return a passage's best match among the candidate templates, or null if there are none."""

    def is_candidate(template: Column) -> Column:
        max_shared = F.least(F.size(passage["known"]), F.size(template["bigrams"]))
        can_reach_threshold = (
            _dice_coefficient(max_shared, _passage_size(passage), template) >= min_dice
        )
        return can_reach_threshold & _has_required_bigrams(passage["known"], template)

    def score_template(template: Column) -> Column:
        shared_count = F.size(F.array_intersect(passage["known"], template["bigrams"]))
        sort_key = -_dice_coefficient(shared_count, _passage_size(passage), template)
        rank = F.struct(sort_key.alias("order"), template["license"].alias("license"))
        return F.struct(
            rank.alias("rank"),
            _passage_size(passage).alias("size"),
            passage["start"].alias("start"),
        )

    return F.array_min(F.transform(F.filter(templates, is_candidate), score_template))


def _resolve_overlapping_matches(
    previous_matches: Column, new_matches: Column, passages: Column, end: Column
) -> Column:
    """Merge the new matches ending at segment ``end`` into the previous matches.

    Part of one licence often resembles a related one, so the higher-scoring of two overlapping
    matches is kept. A notice never replaces an enclosing licence more than twice its size.
    """

    def supersedes(match: Column, other: Column) -> Column:
        return (match["rank"] <= other["rank"]) & (2 * match["size"] >= other["size"])

    def with_end(match: Column, end_index: Column) -> Column:
        return F.struct(
            match["rank"].alias("rank"),
            match["size"].alias("size"),
            end_index.alias("end"),
        )

    def merge_match(acc: Column, match: Column) -> Column:
        is_superseded = F.exists(
            acc,
            lambda existing: (existing["end"] >= match["start"])
            & supersedes(existing, match),
        )
        retained = F.filter(
            acc,
            lambda existing: (existing["end"] < match["start"])
            | ~supersedes(match, existing),
        )
        return F.when(is_superseded, acc).otherwise(
            F.concat(retained, F.array(with_end(match, end)))
        )

    def normalise_end(match: Column) -> Column:
        # The end is only used to detect overlap with active passages. Rounding it down to a passage
        # start lets repeated notices be deduplicated.
        starts = F.filter(passages["start"], lambda start: start <= match["end"])
        return with_end(match, F.coalesce(F.array_max(starts), F.lit(-1)))

    merged = F.aggregate(
        F.sort_array(new_matches),
        F.array_distinct(F.transform(previous_matches, normalise_end)),
        merge_match,
    )
    return F.when(F.size(new_matches) > 0, merged).otherwise(previous_matches)


def _index_templates(spark: SparkSession, templates: Sequence[Template]) -> list[dict]:
    """Extract each template's bigrams with the same Spark expressions used for documents."""

    def extract_bigram_sets(text: Column) -> Column:
        required_phrases = F.regexp_extract_all(
            _normalise_text(text), F.lit(_REQUIRED_PHRASE_PATTERN), 1
        )
        return F.array(
            _extract_bigrams(_normalise_text(text)),
            F.flatten(F.transform(required_phrases, _extract_bigrams)),
        )

    template_texts = F.from_json(
        F.lit(json.dumps([text for _, text in templates])), "array<string>"
    )
    [bigram_sets] = (
        spark.range(1, numPartitions=1)
        .select(F.transform(template_texts, extract_bigram_sets))
        .first()
    )
    return [
        {"license": template.license, "bigrams": bigrams, "required": required}
        for template, (bigrams, required) in zip(templates, bigram_sets)
        if bigrams
    ]


def _select_anchor_words(bigrams: list[str], min_dice: float) -> list[str]:
    """Select words such that every match contains at least one, preferring long non-stop words."""
    min_shared = max(1, floor(len(bigrams) * min_dice / (2 - min_dice)))
    uncovered_pairs = [bigram.split(" ") for bigram in bigrams]
    anchors = []
    while len(uncovered_pairs) >= min_shared:
        words = [word for pair in uncovered_pairs for word in pair]
        anchors.append(
            max(words, key=lambda word: (word not in _STOP_WORDS, len(word), word))
        )
        uncovered_pairs = [pair for pair in uncovered_pairs if anchors[-1] not in pair]
    return anchors
