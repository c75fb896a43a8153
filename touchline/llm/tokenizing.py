"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm.arrays import lengths_to_offsets, pack, sorted_distinct, unpack

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 512


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file so its contents can be sent to executors that cannot access it."""
    return Path(path).read_text(encoding="utf-8")


class BatchTokenizer:
    """Batched ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges a word with the following space. For such tokenizers,
    each distinct word is encoded only once, which is several times faster. Words and their ids are
    cached across batches, and the cache is cleared once it exceeds ``cache_bytes``.
    """

    def __init__(self, definition: str, cache_bytes: int = 32 << 20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cache_bytes = cache_bytes
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and each text's offset into them."""
        if not self._by_word:
            return self._encode_each(texts)

        data, text_starts = unpack(texts)
        word_starts = sorted_distinct(
            np.concatenate([text_starts, _find_safe_split_points(data)])
        )
        ids, id_starts = unpack(self._look_up(pack(data, word_starts)), TOKEN_DTYPE)
        return ids, id_starts[np.searchsorted(word_starts, text_starts)]

    def _forget_words(self) -> None:
        self._words = self._word_ids = pack(
            np.empty(0, np.uint8), np.zeros(1, np.int64)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, encoding only cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            self._forget_words()
        n_cached = len(self._words)
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        if len(new_words := dict_array.dictionary[n_cached:]):
            self._words = dict_array.dictionary
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(new_words)]
            )
        return self._word_ids.take(dict_array.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, concatenating words before encoding where safe."""
        data, starts = unpack(words)
        is_joined = np.isin(starts, _find_safe_split_points(data), kind="table")
        is_joined[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(pack(data, starts[~is_joined]))
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = []
        for text in texts.cast(pa.string()):
            [encoding] = self._tokenizer.encode_batch_fast(
                [text.as_py()], add_special_tokens=False
            )
            rows.append(np.array(encoding.ids, TOKEN_DTYPE))
        return np.concatenate([np.empty(0, TOKEN_DTYPE), *rows]), lengths_to_offsets(
            [len(row) for row in rows]
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces after visible ASCII or U+00C0 to U+07FF (all non-whitespace)."""
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    last_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    return spaces[
        ((last_byte > 0x20) & (last_byte < 0x7F))
        | ((lead_byte >= 0xC3) & (lead_byte < 0xE0))
    ]


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(_is_word_split_safe(token) for token in definition["added_tokens"])
    )


def _is_word_split_safe(added_token: dict) -> bool:
    text = added_token["content"]
    strips_whitespace = added_token["lstrip"] or added_token["rstrip"]
    return text.isascii() and " " not in text and not strips_whitespace
