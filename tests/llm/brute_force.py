"""Brute-force reference implementations of the operators, written for clarity over speed."""

import hashlib
import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import Document, distinct

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(char) for char in match[0] if char.isdigit()]

    def is_valid_card(match: re.Match) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
        )

    return _find_spans(
        text,
        email=(
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        ip=(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
        ),
        card=(r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )


def find_secret_spans(text: str) -> list[tuple]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    return _find_spans(
        text,
        assign=(
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 6,
        ),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def compute_base_quality(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def exact_duplicates(rows: list[Document]) -> list[tuple]:
    groups: dict[str, list] = {}
    for row in distinct(rows):
        groups.setdefault("".join(WORD.findall(row[1])), []).append(row)
    result = []
    for key, members in groups.items():
        canonical = max(members, key=lambda row: len(row[1]))
        result += [
            (r[0], canonical[0], len(members), r == canonical, sha256(key))
            for r in members
        ]
    return result


def repeated_substrings(rows: list[Document], window: int = 50) -> list[tuple]:
    first_doc_ids: dict[bytes, int | None] = {}
    result = []
    for doc_id, text in distinct(rows):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids.setdefault(data[start : start + window], doc_id) != doc_id:
                removal_mask[start : start + window] = b"\x01" * window
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        n_spans = len(re.findall(b"\x01+", removal_mask))
        result.append((doc_id, len(data), sum(removal_mask), n_spans, sha256(deduped)))
    return result


def near_duplicates(rows: list[Document], n_words: int, percent: int) -> list[tuple]:
    """Return each document's id, shingle count, component id and degree in the similarity graph."""
    docs, shingle_sets = distinct(rows), []
    for _, text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
        starts = range(max(len(words) - n_words + 1, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})

    labels, degrees = list(range(len(docs))), [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if not min_size or 100 * min_size < percent * max_size:
            continue
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 100 * overlap >= percent * (min_size + max_size - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (docs[i][0], len(shingle_sets[i]), docs[labels[i]][0], degrees[i])
        for i in range(len(docs))
    ]


def _find_spans(text: str, **detectors: tuple) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
