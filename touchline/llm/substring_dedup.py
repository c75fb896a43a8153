"""Remove substrings that occur in an earlier document, using sharded suffix arrays.

A *window* is a ``min_bytes``-byte substring of a document. Equal windows are adjacent in a suffix
array, provided that they reach the same shard. Each window's partition key (``route``) is therefore
derived from its *anchor*, or minimizer: the minimum hash of its shorter substrings, which equal
windows share. The key depends on the anchor's document frequency:

- One document: the window has no match and is not shuffled.
- Up to ``few``: the key is one of those documents, so copied passages stay contiguous and are
  co-located with their source.
- Up to ``crowd``: the key is the anchor, which spreads a common passage across all shards.
- Above ``crowd``: the key is the window's own hash, so that a hot anchor cannot overload a shard.

Consecutive windows with the same key are shuffled as one *piece*, and duplicate pieces are combined
map-side. Each shard sorts the suffixes of its pieces on disk and reports the windows that also
occur in an earlier document. These are then removed from their source chunk (``Lot``).
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh32_intdigest

from touchline.llm.arrays import (
    slice_batches_by_bytes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    pack,
    segment_positions,
    find_run_starts,
    unpack,
)
from touchline.llm.census import (
    CHUNK_BYTES,
    DocumentFrequencies,
    Lot,
    CorpusChunks,
    Tokens,
)
from touchline.llm.induced_sort import MAX_DEPTH, PADDING, Suffixes, sort_suffixes
from touchline.llm.spill import Spool, iter_block_slices, disk_array

# Positions are byte offsets within a chunk. A row with a null piece is a known duplicate span.
_SPAN_SCHEMA = "lot bigint, start bigint, end bigint"
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, route bigint, rank bigint, piece binary"
# Limits the length of repeated-byte runs in a shard, which induced sorting processes sequentially.
_WINDOWS_PER_PIECE = 2048
_MIN_HOT_KEY_DOCUMENTS = 1000
_SEPARATOR = 0xFF
_BATCH_BYTES = 1 << 20


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    corpus_bytes_per_shard: int = 16 << 20,
    few: int = 32,
    crowd: int | None = None,
    lot_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Text is compared as UTF-8 bytes, matches never cross document boundaries, and windows are
    matched against the original input. Repeats within a document, or between documents with the
    same id, are retained. A null id sorts last, null text is treated as empty, and rows with the
    same id and text count as one document. The parameters after ``min_bytes`` only control
    partitioning; the result is exact for any values.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (start, end), and the ``kept`` bytes. Removing a span may split a multi-byte
    character, so ``kept`` is not necessarily valid UTF-8.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_DEPTH}")
    chunks = CorpusChunks(docs, lot_bytes)
    # The default hot-key threshold limits one anchor's pieces to roughly the size of a chunk.
    crowd = crowd or max(
        chunks.total_bytes // chunks.count // min_bytes, _MIN_HOT_KEY_DOCUMENTS
    )
    pieces_df = chunks.with_census(
        partial(_find_anchors, window=min_bytes),
        partial(_route_pieces, window=min_bytes, few=min(few, crowd), crowd=crowd),
        _PIECE_SCHEMA,
        name_holders=True,
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(chunks.total_bytes / corpus_bytes_per_shard), parallelism)
    sharded_df = pieces_df.repartition(n_shards, "route").sortWithinPartitions(
        "route", "piece"
    )
    duplicate_spans_df = sharded_df.mapInArrow(
        partial(_search_shard, window=min_bytes), _SPAN_SCHEMA
    )
    output_schema = """doc_id bigint, n_bytes bigint, n_removed bigint,
        spans array<struct<start: bigint, end: bigint>>, kept binary"""
    return chunks.meet(duplicate_spans_df, _remove_spans, output_schema)


def _find_anchors(lot: Lot, window: int) -> Tokens:
    """Return one token per run of windows sharing an anchor, with its bounds in ``details``."""
    doc_lengths = np.diff(lot.offsets)
    n_windows = np.maximum(doc_lengths - window + 1, 0)
    is_window_start = _coverage_mask(
        lot.offsets[:-1], lot.offsets[:-1] + n_windows, len(lot.data)
    )
    starts = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    for block in iter_block_slices(len(lot.data) - window + 1):
        hashes = _window_min_hashes(
            lot.data[block.start : block.stop + window - 1], window
        )
        # Zero is a sentinel for positions whose window would cross a document boundary.
        hashes = (hashes | 1) * is_window_start[block]
        run_starts = find_run_starts(hashes)
        starts.append(block.start + run_starts)
        anchors.append(hashes[run_starts])

    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    run_starts = find_run_starts(anchors)
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    ends = np.append(starts[1:], len(lot.data) - window + 1)
    valid_indices = anchors.nonzero()[0]
    doc_indices = np.searchsorted(lot.offsets, starts[valid_indices], "right") - 1
    return Tokens(
        mix64(anchors[valid_indices]),
        doc_indices,
        (starts[valid_indices], ends[valid_indices]),
    )


def _window_min_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about half the window length."""
    width = max(window // 16, 1) * 8
    hashes_8byte = np.ndarray(len(data) - 7, "<u8", data, strides=1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes_8byte ^= hashes_8byte >> 32
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes += hashes_8byte[offset : offset + len(hashes)]
        hashes *= 0xBF58476D1CE4E5B9
    n_covered, n_substrings = 1, window - width + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _route_pieces(
    lot: Lot,
    anchors: Tokens,
    answers: DocumentFrequencies,
    window: int,
    few: int,
    crowd: int,
) -> pa.Table:
    """Return a chunk's pieces with their partition keys, plus the duplicate spans found locally."""
    data = lot.data.tobytes()

    def build_pieces(
        starts: np.ndarray, ends: np.ndarray, routes: np.ndarray, max_windows: int
    ) -> pa.Table:
        """Split runs of windows into pieces of at most ``max_windows`` windows."""
        n_pieces = (ends - starts + max_windows - 1) // max_windows
        starts = starts.repeat(n_pieces) + max_windows * segment_positions(n_pieces)
        ends = np.minimum(starts + max_windows, ends.repeat(n_pieces)) + window - 1
        texts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        return _build_spans_table(
            lot.number,
            starts,
            ends,
            route=routes.repeat(n_pieces).astype(np.int64),
            rank=lot.ranks[np.searchsorted(lot.offsets, starts, "right") - 1],
            piece=pa.array(texts, pa.binary()),
        )

    starts, ends = anchors.details
    routes = np.where(
        answers.counts <= few, answers.holders, anchors.values.astype(np.uint32)
    )
    shared_indices = ((answers.counts > 1) & (answers.counts <= crowd)).nonzero()[0]
    segment_ids = np.cumsum(starts[shared_indices] != np.roll(ends[shared_indices], 1))
    run_starts = find_run_starts(routes[shared_indices], segment_ids)
    first_indices = shared_indices[run_starts]
    last_indices = shared_indices[np.roll(run_starts, -1) - 1]
    shared_pieces, shared_duplicates = _deduplicate_pieces(
        build_pieces(
            starts[first_indices],
            ends[last_indices],
            routes[first_indices],
            _WINDOWS_PER_PIECE,
        )
    )

    is_hot = answers.counts > crowd
    hot_pieces, hot_duplicates = _deduplicate_pieces(
        build_pieces(starts[is_hot], ends[is_hot], routes[is_hot], window)
    )
    hot_starts, hot_ends, hot_routes = (
        hot_pieces[name].to_numpy() for name in ("start", "end", "route")
    )
    hot_windows, window_duplicates = _deduplicate_pieces(
        build_pieces(hot_starts, hot_ends - window + 1, hot_routes, 1)
    )
    window_hashes = pa.array(
        map(xxh32_intdigest, hot_windows["piece"].to_pylist()), pa.int64()
    )
    hot_windows = hot_windows.set_column(
        hot_windows.schema.get_field_index("route"), "route", window_hashes
    )

    duplicates = pa.concat_tables(
        [shared_duplicates, hot_duplicates, window_duplicates]
    )
    duplicate_spans = _build_spans_table(
        lot.number, *_merge_document_spans(lot, duplicates)
    )
    duplicate_spans = duplicate_spans.append_column("route", duplicate_spans["start"])
    return pa.concat_tables(
        [shared_pieces, hot_windows, duplicate_spans], promote_options="default"
    )


def _deduplicate_pieces(pieces: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split pieces into those from the earliest document with that content and later duplicates."""
    content_ids = (
        pieces["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    ranks = pieces["rank"].to_numpy()
    min_ranks = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, content_ids, ranks)
    is_duplicate = ranks > min_ranks[content_ids]
    return pieces.filter(~is_duplicate), pieces.filter(is_duplicate)


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Spill a shard's pieces to disk, sort its suffixes, and yield the spans to remove."""
    text = Spool(np.uint8)
    piece_starts, chunk_ids, shifts, ranks = (Spool(np.int64) for _ in range(4))
    for batch in slice_batches_by_bytes(batches, "piece", _BATCH_BYTES):
        table = pa.table(batch)
        pieces, duplicates = _deduplicate_pieces(
            table.filter(pc.is_valid(table["piece"]))
        )
        for duplicate_spans in (table.filter(pc.is_null(table["piece"])), duplicates):
            yield from duplicate_spans.select(["lot", "start", "end"]).to_batches()

        data, offsets = unpack(pieces["piece"])
        shard_offsets = text.length + offsets[:-1] + np.arange(len(pieces))
        piece_starts.append(shard_offsets)
        shifts.append(pieces["start"].to_numpy() - shard_offsets)
        chunk_ids.append(pieces["lot"].to_numpy())
        ranks.append(pieces["rank"].to_numpy())
        text.append(np.insert(data, offsets[1:], _SEPARATOR))
    text.append(np.zeros(PADDING))

    piece_starts, chunk_ids, shifts, ranks = (
        spool.finish() for spool in (piece_starts, chunk_ids, shifts, ranks)
    )
    suffixes = sort_suffixes(text.finish(), 256, window)
    piece_ids = _map_positions_to_pieces(piece_starts, len(suffixes.positions), window)
    is_repeated = _mark_repeated_windows(suffixes, piece_ids, ranks, window)
    for block in iter_block_slices(len(is_repeated)):
        boundaries = block.start + np.flatnonzero(
            np.diff(is_repeated[block], prepend=False, append=False)
        )
        starts = boundaries[::2]
        ends = boundaries[1::2] + window - 1
        shift = shifts[piece_ids[starts]]
        yield from _build_spans_table(
            chunk_ids[piece_ids[starts]], starts + shift, ends + shift
        ).to_batches()


def _map_positions_to_pieces(
    piece_starts: np.ndarray, length: int, padding: int
) -> np.ndarray:
    """Return the piece id at each shard position; ``padding`` extra positions get the next id."""
    piece_ids = disk_array(length + padding, np.min_scalar_type(len(piece_starts)))
    piece_ids[piece_starts[1:]] = piece_ids[length] = 1
    return np.cumsum(piece_ids, out=piece_ids, dtype=piece_ids.dtype)


def _mark_repeated_windows(
    suffixes: Suffixes, piece_ids: np.ndarray, ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the shard positions whose window also occurs in a piece of lower rank."""

    def iter_matching_windows() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the group ids, positions and ranks of windows equal to a suffix array neighbour."""
        n_groups = 0
        for block in iter_block_slices(len(suffixes.positions)):
            size = block.stop - block.start
            matches_previous = np.append(
                suffixes.common[block.start : block.stop + 1] >= window, False
            )
            match_indices = (
                matches_previous[:size] | matches_previous[1 : size + 1]
            ).nonzero()[0]
            group_ids = n_groups + np.cumsum(~matches_previous[match_indices])
            n_groups += np.count_nonzero(~matches_previous[match_indices])
            positions = suffixes.positions[block][match_indices]
            window_piece_ids = piece_ids[positions]
            # A piece includes its separator, so the byte after a full window is in the same piece.
            valid_indices = (
                window_piece_ids == piece_ids[positions + window]
            ).nonzero()[0]
            yield group_ids[valid_indices], positions[valid_indices], ranks[
                window_piece_ids[valid_indices]
            ]

    n_groups = max(
        (group_ids.max(initial=0) for group_ids, _, _ in iter_matching_windows()),
        default=0,
    )
    min_ranks = disk_array(n_groups + 1, np.int64)
    min_ranks[:] = np.iinfo(np.int64).max
    for group_ids, _, window_ranks in iter_matching_windows():
        np.minimum.at(min_ranks, group_ids, window_ranks)
    is_repeated = disk_array(len(suffixes.positions), bool)
    for group_ids, positions, window_ranks in iter_matching_windows():
        is_repeated[positions] = window_ranks > min_ranks[group_ids]
    return is_repeated


def _remove_spans(lot: Lot, repeats: pa.Table) -> pa.Table:
    """Remove the duplicate spans from a chunk's documents."""
    starts, ends = _merge_document_spans(lot, repeats)
    span_offsets = np.searchsorted(starts, lot.offsets)
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = np.repeat(lot.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    retained_bytes = lot.data[~_coverage_mask(starts, ends, len(lot.data))]
    return pa.table(
        {
            "doc_id": lot.doc_ids,
            "n_bytes": np.diff(lot.offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
            "kept": pack(retained_bytes, lot.offsets - cumulative_removed),
        }
    )


def _merge_document_spans(lot: Lot, spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document and return their starts and ends."""
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    # Shift spans by their document index so they cannot merge across document boundaries.
    shifts = np.searchsorted(lot.offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + shifts, ends + shifts)
    shifts = (
        np.searchsorted(lot.offsets + np.arange(len(lot.offsets)), starts, "right") - 1
    )
    return starts - shifts, ends - shifts


def _build_spans_table(
    lot: np.ndarray | int, starts: np.ndarray, ends: np.ndarray, **extra_cols: object
) -> pa.Table:
    return pa.table(
        {"lot": np.full(len(starts), lot), "start": starts, "end": ends, **extra_cols}
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and disjoint."""
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=length),
    )
