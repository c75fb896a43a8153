"""Span tagging with a linear-chain conditional random field (CRF) over word shapes.

Each line is one sequence of whitespace-separated words with BIO (begin, inside, outside) labels.
A word is represented only by its *shape* (``Ab-12`` is ``Xx-dd``) and, for a few cue words, its
role. A batch has millions of words but few shapes, so features are computed per shape.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise, product
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import lengths_to_offsets, pack, find_run_starts
from touchline.llm.corpus import WHITESPACE
from touchline.llm.crf import SequenceBatch, minimise

Span = tuple[str, int, int]

# Cue words that indicate or rule out PII, grouped by role.
_CUES = {
    "title": "mr mrs ms miss mx dr prof sir herr frau mme monsieur madame señor señora",
    "naming": "dear name named signed regards sincerely attn",
    "street": "street road avenue ave rd lane drive boulevard square court",
    "calling": "call phone tel telephone fax mobile dial",
    "insurance": "ssn social security",
    "goods": "order invoice part serial isbn version build ref model",
    "at": "at [at] (at)",
    "dot": "dot [dot] (dot)",
    "is": "is",
}
_ROLES = ["", *_CUES]
_CUE_ROLES = {
    (apply_case(word) + suffix).encode(): _ROLES.index(role)
    for role, words in _CUES.items()
    for word, apply_case, suffix in product(
        words.split(), (str.lower, str.capitalize, str.upper), ("", ".", ":", ",")
    )
}
_SHAPES = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(0x80, 0x100)),
    b"X" * 26 + b"x" * 26 + b"d" * 10 + b"x" * 0x80,
)
_IS_VISIBLE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))
_OPENERS, _CLOSERS = "\"'<", "\"'>.,;:!?"
# Context window: a word's label depends on the features of the words at these offsets.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_FORBIDDEN_SCORE = -1e4
_EXAMPLES_PER_LINE = 8
_CHUNK_PATTERN = re.compile(r"(?s).{1,32768}(?:\n|\Z)|.{1,32768}\S*")
_INLINE_WHITESPACE = WHITESPACE.replace("\n", "")
_NEXT_WORD = f"[{_INLINE_WHITESPACE}]*+[^{WHITESPACE}]++"
_BATCH_CHARACTERS = 1 << 20


class WordBatch:
    """The words in a batch of texts, dictionary-encoded by shape and role into ``types``."""

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join(texts).encode()
        data = np.frombuffer(joined, np.uint8)
        bounds = np.flatnonzero(np.diff(_IS_VISIBLE[data], prepend=False, append=False))
        self._edges = bounds.reshape(-1, 2)
        self._continuations = np.flatnonzero(data >> 6 == 2)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])

        offsets = lengths_to_offsets(bounds[1::2] - bounds[::2])
        words, shapes = (
            pack(
                np.frombuffer(joined.translate(table, WHITESPACE.encode()), np.uint8),
                offsets,
            )
            for table in (None, _SHAPES)
        )
        cue_indices = (
            pc.index_in(words, pa.array(list(_CUE_ROLES))).fill_null(-1).to_numpy()
        )
        roles = np.array([*_CUE_ROLES.values(), 0])[cue_indices]
        shapes = shapes.dictionary_encode()
        codes = shapes.indices.to_numpy().astype(np.int64) * len(_ROLES) + roles
        codes = pa.array(codes).dictionary_encode()
        shape_vocab = shapes.dictionary.to_pylist()
        pairs = (divmod(code, len(_ROLES)) for code in codes.dictionary.to_pylist())
        self.types = [
            _features(shape_vocab[shape].decode(), _ROLES[role])
            for shape, role in pairs
        ]
        self.types.append(_features("", "edge"))

        lines = np.searchsorted(np.flatnonzero(data == ord("\n")), bounds[::2])
        line_lengths = np.diff(find_run_starts(lines), append=len(lines))
        self.chains = SequenceBatch(line_lengths)
        # Pad each line with the last type so that context windows never cross line boundaries.
        padding = max(map(abs, _CONTEXT_OFFSETS))
        line_numbers = np.repeat(np.arange(len(line_lengths)), line_lengths)
        positions = np.arange(len(lines)) + padding * (line_numbers + 1)
        padded_types = np.full(
            len(lines) + padding * (len(line_lengths) + 1), len(self.types) - 1
        )
        padded_types[positions] = codes.indices.to_numpy()
        self.context = [padded_types[positions + offset] for offset in _CONTEXT_OFFSETS]

    def __len__(self) -> int:
        return len(self._edges)

    def locate(self, word_indices: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return each given word's text index and its start and end in that text, in code points."""
        bounds = self._edges[word_indices]
        bounds = bounds - np.searchsorted(self._continuations, bounds)
        text_indices = np.searchsorted(self._text_starts, bounds[:, 0], "right") - 1
        starts, ends = (bounds - self._text_starts[text_indices, None]).T
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


@dataclass(frozen=True)
class Tagger:
    """A trained CRF. Label 0 is outside; kind k uses 2k + 1 for begin and 2k + 2 for inside.

    ``weights`` is indexed by context offset, label and feature; unseen features use the last index.
    A linear-chain CRF does not model span length and can overextend spans in repetitive text, so
    spans of more than ``max_words`` words (twice the longest training span) are discarded.
    """

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    max_words: int

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text as code point offsets, excluding surrounding punctuation.

        Long texts are decoded in chunks of whole lines to bound memory use. A line longer than a
        chunk is split at whitespace, and both chunks overlap the split by enough words to include
        the longest span and its context.
        """
        overlap = self.max_words + max(map(abs, _CONTEXT_OFFSETS))
        chunks = [
            (i, *slices)
            for i, text in enumerate(texts)
            for slices in _iter_chunks(text, overlap)
        ]
        starts = lengths_to_offsets(
            [window.stop - window.start for _, _, window in chunks]
        )[:-1]
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for first, last in pairwise(
            [*find_run_starts(starts // _BATCH_CHARACTERS), len(chunks)]
        ):
            batch = chunks[first:last]
            batch_spans = self._tag_batch([texts[i][window] for i, _, window in batch])
            for (i, chunk, window), spans in zip(batch, batch_spans):
                previous_end = spans_by_text[i][-1][2] if spans_by_text[i] else 0
                for kind, local_start, local_end in spans:
                    start = window.start + local_start
                    end = window.start + local_end
                    if previous_end <= start < chunk.stop and end > chunk.start:
                        spans_by_text[i].append((kind, start, end))
        return spans_by_text

    def _tag_batch(self, texts: Sequence[str]) -> list[list[Span]]:
        words = WordBatch(texts)
        emissions = self.emissions(words, self.feature_table(words), np.float32)
        labels = words.chains.viterbi(emissions, self.transitions.astype(np.float32))
        tagged = np.flatnonzero(labels)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for label, (i, start, end) in zip(
            labels[tagged].tolist(), words.locate(tagged)
        ):
            kind, is_inside = divmod(label - 1, 2)
            spans_by_text[i].append(
                (
                    self.kinds[kind],
                    spans_by_text[i].pop()[1] if is_inside else start,
                    end,
                )
            )
        return [
            [
                _trim_span(text, span)
                for span in spans
                if _count_span_words(text, span) <= self.max_words
            ]
            for text, spans in zip(texts, spans_by_text)
        ]

    def feature_table(self, words: WordBatch) -> np.ndarray:
        """Return the feature indices of each word type."""
        return np.array(
            [[self.features.get(name, -1) for name in row] for row in words.types]
        )

    def emissions(
        self, words: WordBatch, table: np.ndarray, dtype: type = np.float64
    ) -> np.ndarray:
        """Compute the emission score of every label for every word."""
        scores = np.zeros((len(self.transitions), len(words)), dtype)
        for weights, types in zip(self.weights, words.context):
            scores += weights[:, table].sum(axis=2).astype(dtype).take(types, axis=1)
        return scores


def fit(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    steps: int = 150,
    penalty: float = 0.05,
) -> Tagger:
    """Train a tagger by maximising the log-likelihood of the spans with an L2 ``penalty``."""
    texts, spans = _augment_with_concatenated_texts(texts, spans)
    words = WordBatch(texts)
    kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
    n_labels = 2 * len(kinds) + 1
    feature_names = sorted({name for row in words.types for name in row})
    features = {name: index for index, name in enumerate(feature_names)}
    lengths = [
        _count_span_words(text, span)
        for text, text_spans in zip(texts, spans)
        for span in text_spans
    ]
    constraints = np.zeros((n_labels, n_labels))
    for inside in range(2, n_labels, 2):
        constraints[:, inside] = _FORBIDDEN_SCORE * ~np.isin(
            np.arange(n_labels), [inside - 1, inside]
        )

    def build_tagger(parameters: np.ndarray) -> Tagger:
        transitions, weights = np.split(parameters, [constraints.size])
        weights = weights.reshape(len(_CONTEXT_OFFSETS), n_labels, -1)
        transitions = transitions.reshape(constraints.shape) + constraints
        return Tagger(
            kinds, features, weights, transitions, 2 * max(lengths, default=0)
        )

    n_parameters = constraints.size + len(_CONTEXT_OFFSETS) * n_labels * (
        len(features) + 1
    )
    table = build_tagger(np.zeros(n_parameters)).feature_table(words)
    labels = _encode_bio_labels(words, texts, spans, kinds)
    observed = np.arange(n_labels)[:, None] == labels
    observed_transitions = words.chains.transition_counts(labels, n_labels)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        tagger = build_tagger(parameters)
        emissions = tagger.emissions(words, table)
        expected, expected_transitions, log_z = words.chains.expectations(
            emissions, tagger.transitions
        )
        score = (
            emissions[observed].sum()
            + (tagger.transitions * observed_transitions).sum()
        )
        weight_gradient = _sum_by_feature(words, table, expected - observed, tagger)
        gradient = (
            np.append(expected_transitions - observed_transitions, weight_gradient)
            + penalty * parameters
        )
        return log_z - score + penalty / 2 * (parameters @ parameters), gradient

    return build_tagger(minimise(loss_and_gradient, n_parameters, steps))


def _iter_chunks(text: str, overlap: int) -> Iterator[tuple[slice, slice]]:
    """Yield each non-blank chunk and a window extending it by ``overlap`` words at mid-line splits."""
    overlap_pattern = re.compile(f"(?:{_NEXT_WORD}){{0,{overlap}}}")
    window_start = 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        if chunk[0].strip(WHITESPACE):
            start, end = chunk.span()
            window_start = (
                start - overlap_pattern.match(text[window_start:start][::-1]).end()
            )
            window_end = (
                end if text[end - 1] == "\n" else overlap_pattern.match(text, end).end()
            )
            yield slice(start, end), slice(window_start, window_end)


def _augment_with_concatenated_texts(
    texts: Sequence[str], spans: Sequence[Sequence[Span]]
) -> tuple[list[str], list[Sequence[Span]]]:
    """Return the examples plus concatenations of them, so training covers spans in long lines."""
    all_texts, all_spans = list(texts), list(spans)
    for examples in batched(
        np.random.default_rng(0).permutation(len(texts)), _EXAMPLES_PER_LINE
    ):
        offsets = lengths_to_offsets([len(texts[example]) + 1 for example in examples])
        all_texts.append(" ".join(texts[example] for example in examples))
        all_spans.append(
            [
                (kind, start + offset, end + offset)
                for example, offset in zip(examples, offsets)
                for kind, start, end in spans[example]
            ]
        )
    return all_texts, all_spans


def _features(shape: str, role: str) -> list[str]:
    trimmed = shape.lstrip(_OPENERS).rstrip(_CLOSERS)
    short_shape = re.sub(r"(.)\1+", r"\1", trimmed)
    n_digits = trimmed.count("d")
    return [
        "bias",
        f"role={role}",
        f"outline={short_shape}",
        f"shape={trimmed if n_digits and len(trimmed) <= 16 else ''}",
        f"marks={re.sub('[Xxd]', '', trimmed)}",
        f"digits={min(n_digits, 12)}",
        f"length={len(trimmed).bit_length()}",
        f"first={shape[:1]}",
        f"last={role}{shape[-1:]}",
        f"colons={min(trimmed.count(':'), 3)}",
    ]


def _encode_bio_labels(
    words: WordBatch,
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    kinds: list[str],
) -> np.ndarray:
    """Label each word by its first overlapping span. Each new line restarts with a begin label."""
    labels = np.zeros(len(words), np.int64)
    previous, previous_end = None, 0
    for word_index, (text_index, start, end) in enumerate(
        words.locate(np.arange(len(words)))
    ):
        span = next(
            (span for span in spans[text_index] if span[1] < end and start < span[2]),
            None,
        )
        if span:
            is_inside = (
                previous == (text_index, span)
                and "\n" not in texts[text_index][previous_end:start]
            )
            labels[word_index] = 2 * kinds.index(span[0]) + 1 + is_inside
        previous, previous_end = (text_index, span), end
    return labels


def _sum_by_feature(
    words: WordBatch, table: np.ndarray, values: np.ndarray, tagger: Tagger
) -> np.ndarray:
    """For each weight, sum the values of the (label, word) pairs whose score uses that weight."""
    totals = np.zeros_like(tagger.weights)
    for offset_totals, types in zip(totals, words.context):
        for label_totals, row in zip(offset_totals, values):
            type_totals = np.bincount(types, row, len(table))
            label_totals += np.bincount(
                table.ravel(), type_totals.repeat(table.shape[1]), len(label_totals)
            )
    return totals


def _count_span_words(text: str, span: Span) -> int:
    return len(text[span[1] : span[2]].split())


def _trim_span(text: str, span: Span) -> Span:
    kind, start, end = span
    left_trimmed = text[start:end].lstrip(_OPENERS)
    trimmed = left_trimmed.rstrip(_CLOSERS)
    return (
        (kind, end - len(left_trimmed), end - len(left_trimmed) + len(trimmed))
        if trimmed
        else span
    )
