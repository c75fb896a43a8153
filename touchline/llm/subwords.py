"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020).

A BPE model starts from characters and keeps a priority queue of adjacent pairs that form a piece.
It pops the highest-scoring pair (leftmost on a tie), merges it, and queues the new adjacent pairs.
With dropout, a popped pair is discarded if a keyed hash of the seed, document, position and piece
falls below the dropout rate. Segmentation therefore varies with the seed, but is deterministic
across retries and independent of partitioning.

Without dropout the ids match the SentencePiece library, with one exception: a literal U+2581 in a
text is encoded with byte fallback, since it would otherwise decode as a space.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from touchline.llm.arrays import (
    slice_batches_by_bytes,
    mix64,
    lengths_to_offsets,
    pack,
    segment_positions,
    unpack,
)
from touchline.llm.corpus import doc_id, select_utf8_texts

_SPACE_MARK = "▁"
_BATCH_BYTES = 1 << 19
# Sentinel for an out-of-vocabulary character, an unmergeable pair or a missing neighbour.
_NONE = -1
_MERGED = -2
# Word-length bucket limits. Merges are vectorised across the words in each bucket.
_WORD_WIDTHS = (4, 8, 16, 64)
_MAX_WORD_WIDTH = _WORD_WIDTHS[-1]
_NO_MERGE = 1 << 30


def encode(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Encode each input row as ``doc_id`` and its piece ``ids``.

    With ``verify``, add a ``lossless`` column indicating whether the ids decode back to the text.
    A null or empty text has no ids. Rows with the same ``doc_id`` (even null) and text get the same
    ids; duplicate texts with different ``doc_id`` values are segmented independently.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = PieceModel(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
            texts = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            keys = batch["key"].to_numpy().view(np.uint64)
            ids = _Segmentation(model, texts, keys, dropout).run()
            columns = {"doc_id": batch["doc_id"], "ids": ids}
            if verify:
                columns["lossless"] = pc.equal(
                    model.decode(ids).cast(pa.binary()), batch["text"]
                )
            yield pa.record_batch(columns)

    keyed_df = select_utf8_texts(docs).withColumn(
        "key", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    schema = "doc_id bigint, ids array<int>" + (", lossless boolean" if verify else "")
    return keyed_df.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null lists and control ids decode to empty text. Null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    model = PieceModel(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(doc_id(), F.col("ids").cast("array<int>").alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no normalisation.

    Tables indexed by id or by pair end with a sentinel entry for ``_NONE``.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=str(path))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = " A  ﬁ\t\n"
        normalised = model.normalize(probe).replace(_SPACE_MARK, " ")
        if model.unk_id() in self.byte_ids or not normalised.endswith(probe):
            raise ValueError(
                "lossless encoding needs byte fallback and no normalisation"
            )
        self.prefix = normalised.removesuffix(probe)

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab_ids = range(model.get_piece_size())
        piece_ids = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in vocab_ids
            if not any(is_special(i) for is_special in special_checks)
        }
        char_ids = {ord(piece): i for piece, i in piece_ids.items() if len(piece) == 1}
        self.character_ids = np.full(max(char_ids) + 2, _NONE, np.int32)
        self.character_ids[list(char_ids)] = list(char_ids.values())

        merges = self._pairs(piece_ids)
        self._pair_index = pd.Index(
            [self._pair_key(left, right) for left, right in merges]
        )
        self.merged_ids = np.array([*merges.values(), _NONE], np.int32)
        ranks = np.unique(
            [-model.get_score(i) for i in vocab_ids], return_inverse=True
        )[1]
        self.priorities = np.append(ranks * _MAX_WORD_WIDTH, _NO_MERGE).astype(np.int32)

        bytes_by_id = {i: piece.encode() for piece, i in piece_ids.items()}
        bytes_by_id |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in vocab_ids], pa.binary()
        )
        self._unknown_id = model.unk_id()

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in ``merged_ids``, or ``_NONE`` if no piece joins the pair."""
        return self._pair_index.get_indexer(
            self._pair_key(left.astype(np.int64), right)
        )

    def merged_id(self, left: int, right: int) -> int:
        """Return the merged piece id for one pair, or ``_NONE`` if it cannot be merged."""
        key = self._pair_key(left, right)
        index = self._pair_index.get_loc(key) if key in self._pair_index else _NONE
        return int(self.merged_ids[index])

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text."""
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, offsets = unpack(self._spellings.take(ids))
        rows = pack(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = [
            row.decode(errors="replace").removeprefix(self.prefix)
            for row in rows.to_pylist()
        ]
        return pa.array(texts, pa.string())

    @staticmethod
    def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * 0x9E3779B1 + right

    @staticmethod
    def _pairs(piece_ids: dict[str, int]) -> dict[tuple[int, int], int]:
        """Map pairs to merged ids, using ``_NONE`` for unmergeable character pairs in a piece."""
        pairs = {}
        for piece, merged_id in piece_ids.items():
            if not piece_ids.keys() >= set(piece):
                raise ValueError(
                    f"the piece {piece!r} has a character outside the vocabulary"
                )
            for split in range(1, len(piece)):
                pairs.setdefault(
                    (piece_ids[piece[split - 1]], piece_ids[piece[split]]), _NONE
                )
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    pairs[piece_ids[piece[:split]], piece_ids[piece[split:]]] = (
                        merged_id
                    )
        return pairs


class _Segmentation:
    """BPE merge state for a batch of texts, with one linked list of symbols per word.

    Word boundaries fall between characters that no piece joins, so each word has an independent
    merge queue.
    """

    def __init__(
        self, model: PieceModel, texts: list[str], keys: np.ndarray, dropout: float
    ):
        texts = [model.prefix + text if text else "" for text in texts]
        self.model = model
        self.text_lengths = np.array([len(text) for text in texts])
        self.code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        positions = segment_positions(self.text_lengths).astype(np.uint64)
        self.keys = np.repeat(keys, self.text_lengths) + (positions << 32)
        self.dropped_below = round(dropout * 2**32)

        self.symbols = model.character_ids.take(self.code_points, mode="clip")
        pairs = model.find_pairs(self.symbols, np.roll(self.symbols, -1))
        pairs[np.roll(positions, -1) == 0] = _NONE
        self.candidates = model.merged_ids[pairs]
        self.word_ends = np.flatnonzero(pairs == _NONE) + 1
        self.following = np.arange(1, len(pairs) + 1, dtype=np.int32)
        self.following[self.word_ends - 1] = _NONE
        self.preceding = np.arange(-1, len(pairs), dtype=np.int32)
        self.preceding[self.word_ends] = _NONE

    def run(self) -> pa.ListArray:
        """Apply the merges to every word and return the ids of each text."""
        lengths = np.diff(self.word_ends, prepend=0)
        starts = self.word_ends - lengths
        for previous_width, width in zip((1, *_WORD_WIDTHS), _WORD_WIDTHS):
            in_bucket = (lengths > previous_width) & (lengths <= width)
            self._merge_short_words(starts[in_bucket], lengths[in_bucket], width)
        for start, end in zip(
            starts[lengths > _MAX_WORD_WIDTH], self.word_ends[lengths > _MAX_WORD_WIDTH]
        ):
            self._merge_long_word(start, end)
        return self._ids()

    def _survives(
        self, key: np.ndarray | int, piece: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(key ^ piece) >> 32 >= self.dropped_below

    def _join(self, left: np.ndarray | int, piece: np.ndarray | int) -> None:
        right = self.following[left]
        self.symbols[left], self.symbols[right] = piece, _MERGED
        self.following[left] = successor = self.following[right]
        self.preceding[successor] = left

    def _merge_short_words(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a bucket of words, popping one queue entry (priority + offset) per word per step."""
        priorities = self.model.priorities
        offsets = np.arange(width, dtype=np.int32)[:, None]
        entries = (
            priorities[self.candidates.take(starts + offsets, mode="clip")] + offsets
        )
        queues = np.where(offsets < lengths, entries, _NO_MERGE)
        while len(words := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            offset = best[words] % _MAX_WORD_WIDTH
            queues[offset, words] = _NO_MERGE
            left = starts[words] + offset
            piece = self.candidates[left]
            accepted = np.flatnonzero(
                self._survives(self.keys[left], piece.astype(np.uint64))
            )
            words, left = words[accepted], left[accepted]
            word_starts = starts[words]
            queues[self.following[left] - word_starts, words] = _NO_MERGE
            self._join(left, piece[accepted])

            for first, second in (
                (self.preceding[left], left),
                (left, self.following[left]),
            ):
                valid = np.flatnonzero((first != _NONE) & (second != _NONE))
                first, offset = first[valid], (first - word_starts)[valid]
                pairs = self.model.find_pairs(
                    self.symbols[first], self.symbols[second[valid]]
                )
                self.candidates[first] = merged_ids = self.model.merged_ids[pairs]
                queues[offset, words[valid]] = priorities[merged_ids] + offset

    def _merge_long_word(self, start: int, end: int) -> None:
        """Apply the same merge steps to one long word, using a heap to avoid quadratic time."""
        priorities = self.model.priorities
        pieces = self.candidates[start:end]
        heap = sorted(
            zip(priorities[pieces].tolist(), range(start, end), pieces.tolist())
        )
        while heap and heap[0][0] < _NO_MERGE:
            _, left, piece = heapq.heappop(heap)
            is_stale = self.symbols[left] == _MERGED or self.candidates[left] != piece
            if is_stale or not self._survives(int(self.keys[left]), piece):
                continue
            self._join(left, piece)
            for first, second in (
                (self.preceding[left], left),
                (left, self.following[left]),
            ):
                if _NONE not in (first, second):
                    pair = int(self.symbols[first]), int(self.symbols[second])
                    self.candidates[first] = merged_id = self.model.merged_id(*pair)
                    heapq.heappush(
                        heap, (int(priorities[merged_id]), int(first), merged_id)
                    )

    def _ids(self) -> pa.ListArray:
        """Return the final ids of each text, with byte fallback for out-of-vocabulary characters."""
        positions = np.flatnonzero(self.symbols != _MERGED)
        is_unknown = self.symbols[positions] == _NONE
        code_points = self.code_points[positions[is_unknown]]
        widths = np.ones(len(positions), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        positions = np.repeat(positions, widths)
        ids = self.symbols[positions]
        fallback_bytes = code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == _NONE] = self.model.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        offsets = np.searchsorted(positions, lengths_to_offsets(self.text_lengths))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
