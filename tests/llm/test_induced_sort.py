"""Tests for external-memory induced suffix sorting, checked against a naive suffix sort."""

import os.path
import random
import tracemalloc

import numpy as np
import pytest

from tests.llm.corpora import generate_prose
from touchline.llm import spill
from touchline.llm.induced_sort import PADDING, sort_suffixes


def assert_suffixes_sorted(text: bytes, max_lcp: int):
    result = sort_suffixes(np.frombuffer(text + bytes(PADDING), np.uint8), 256, max_lcp)
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    assert list(result.positions) == suffix_array
    assert list(result.common) == [
        len(os.path.commonprefix(p)) for p in zip([b"", *prefixes], prefixes)
    ]


@pytest.mark.parametrize("block", [4, 1 << 16])
def test_random_strings_over_small_alphabets(monkeypatch, block):
    monkeypatch.setattr(spill, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(150):
        alphabet = rng.choice([b"\x00", b"\x00\x01", b"abc", b"\x00a\xfe\xff"])
        text = bytes(rng.choices(alphabet, k=rng.randrange(60))) * rng.randint(1, 3)
        assert_suffixes_sorted(text, rng.choice([1, 2, 7, 50]))


def test_long_runs_periodic_strings_and_deep_recursion(monkeypatch):
    monkeypatch.setattr(spill, "BLOCK", 256)
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (
        fibonacci,
        b"a" * 900 + b"b" * 700 + b"a" * 800,
        b"abc" * 700 + b"ab" * 500,
    ):
        assert_suffixes_sorted(text, 50)
    assert_suffixes_sorted((generate_prose(1, 300) * 2).encode(), 300)


def test_peak_memory_stays_below_shard_size(monkeypatch):
    monkeypatch.setattr(spill, "BLOCK", 1024)
    text = np.frombuffer(generate_prose(1, 50_000).encode() + bytes(PADDING), np.uint8)
    tracemalloc.start()
    sort_suffixes(text, 256, 50)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text)
