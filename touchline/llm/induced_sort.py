"""External-memory suffix array construction for one shard, by recursive induced sorting.

The algorithm is SA-IS (Nong, Zhang and Chan, 2009), driven by priority queues and extended to
longest common prefix (LCP) lengths as in eSAIS (Bingmann, Fischer and Osipov, 2013). A suffix is
*S-type* (``rising``) if it sorts before the suffix at the next position, and otherwise *L-type*
(``falling``). An *LMS* suffix (``valley``) is an S-type suffix that follows an L-type one. Given
the order of the LMS suffixes, an ascending pass over a queue sorts all L-type suffixes, and a
descending pass sorts the rest. The LMS suffixes are sorted recursively, using a reduced string at
most half as long that has one rank for each LMS substring.

The text, queues and all other arrays are memory-mapped and processed in blocks, so the memory that
a task allocates does not grow with its shard. Queues are scanned sequentially, but the text needs
random access: the sort slows down once the text no longer fits in the page cache.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm import spill
from touchline.llm.arrays import find_run_starts
from touchline.llm.spill import iter_block_slices, disk_array

# Suffixes are compared this many symbols at a time, so a text needs this much trailing padding.
PADDING = 8
MAX_DEPTH = np.iinfo(np.int16).max - 2

_EMPTY = -1


class Suffixes(NamedTuple):
    """A sequence of suffixes: the start position of each, and its LCP with the previous one."""

    positions: np.ndarray
    common: np.ndarray


def sort_suffixes(padded_text: np.ndarray, alphabet_size: int, depth: int) -> Suffixes:
    """Return all suffixes in ascending order, with LCP lengths capped at ``depth`` symbols.

    Symbols must be less than ``alphabet_size``. The last ``PADDING`` entries are not part of the
    text.
    """
    text = _TypedText(padded_text, alphabet_size)
    if not text.length:
        return Suffixes(np.empty(0, text.index_type), np.empty(0, np.int16))
    return _induce_from_lms(text, _sort_lms_suffixes(text, depth), depth)


class _TypedText:
    """A string with each of its suffixes classified as S-type or L-type."""

    def __init__(self, padded: np.ndarray, alphabet_size: int):
        self.symbols = padded
        self.alphabet = alphabet_size
        self.length = len(padded) - PADDING
        self.index_type = np.int32 if len(padded) < 2**30 else np.int64
        self._windows = sliding_window_view(padded, PADDING)

        # The last suffix is L-type. A run of equal symbols takes the type of its last position.
        self.rising = disk_array(self.length, bool)
        for block in reversed(list(iter_block_slices(self.length - 1))):
            current = padded[block]
            following = padded[block.start + 1 : block.stop + 1]
            run_ends = np.append(np.flatnonzero(current != following), len(current))
            is_s_type = np.append(current < following, self.rising[block.stop])[
                run_ends
            ]
            self.rising[block] = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[
                :-1
            ]

        # Count the L-type, S-type and LMS suffixes that start with each symbol.
        self.n_falling, self.n_rising, self.n_valleys = (
            self.array(alphabet_size) for _ in range(3)
        )
        for block in iter_block_slices(self.length):
            _add_symbol_counts(self.n_falling, padded[block][~self.rising[block]])
            _add_symbol_counts(self.n_rising, padded[block][self.rising[block]])
            _add_symbol_counts(
                self.n_valleys,
                padded[self.valleys_among(np.arange(block.start, block.stop))],
            )

    def array(self, length: int) -> np.ndarray:
        """Allocate a disk-backed array whose dtype can hold any position in this text."""
        return disk_array(length, self.index_type)

    def valleys_among(self, positions: np.ndarray) -> np.ndarray:
        """Filter ``positions`` to those at which an LMS suffix starts."""
        return positions[
            self.rising[positions] & ~self.rising[positions - 1] & (positions > 0)
        ]

    def common_prefix(
        self,
        first: np.ndarray,
        second: np.ndarray,
        limit: np.ndarray | int,
        known_lcp: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, starting at ``known_lcp`` and capped at ``limit``."""
        limit = np.minimum(limit, self.length - np.maximum(first, second))
        lcp = np.minimum(known_lcp, limit)
        pending = (lcp < limit).nonzero()[0]
        while len(pending):
            n_matched = lcp[pending]
            left = first[pending] + n_matched
            right = second[pending] + n_matched
            mismatches = (self._windows[left] != self._windows[right]).view("<u8")[:, 0]
            n_matched += np.bitwise_count(~mismatches & (mismatches - 1)) // 8
            lcp[pending] = n_matched
            pending = pending[(mismatches == 0) & (n_matched < limit[pending])]
        return np.minimum(lcp, limit)


class _SuffixQueue:
    """A disk-backed priority queue of suffixes, ordered by bucket and then by insertion order.

    Each symbol has two buckets: one for the suffixes induced during a pass, then one for the seeds
    that start it. Bucket sizes are known in advance, so each is a contiguous range of one file,
    filled from the front. Once everything has been popped, that file is the sorted result.

    Suffixes in one bucket share their first symbol, so an LCP of 0 means "not computed yet".
    """

    def __init__(self, text: _TypedText, n_induced: np.ndarray, n_seeds: np.ndarray):
        self._text = text
        self._bounds = text.array(2 * text.alphabet + 1)
        self._bounds[1::2], self._bounds[2::2] = n_induced, n_seeds
        np.cumsum(self._bounds, out=self._bounds, dtype=text.index_type)
        self._tails = text.array(len(self._bounds))
        self._tails[:] = self._bounds
        self.size = int(self._bounds[-1])
        self.head = 0
        self._positions = text.array(self.size + 1)
        self._positions[:] = _EMPTY
        self._common = disk_array(self.size + 1, np.int16)
        self._look_ahead = spill.BLOCK

    def push(
        self, buckets: np.ndarray, positions: np.ndarray, lcp: np.ndarray | None
    ) -> None:
        """Append suffixes, which must be sorted by bucket."""
        run_starts = find_run_starts(buckets)
        used_buckets = buckets[run_starts]
        counts = (
            np.concatenate([run_starts[1:], [len(buckets)]])[: len(run_starts)]
            - run_starts
        )
        tails = self._tails[used_buckets]
        slots = (tails - run_starts).repeat(counts) + np.arange(len(buckets))
        self._positions[slots] = positions
        self._tails[used_buckets] = tails + counts
        if lcp is not None:
            self._common[slots] = lcp
            self._common[self._bounds[used_buckets]] = 0

    def pop(self, depth: int) -> Suffixes:
        """Pop a batch of the smallest suffixes, stopping at the first slot not yet filled."""
        if self._positions[self.head] == _EMPTY:
            self._complete_runs()
        start = self.head
        window = self._positions[start : start + self._look_ahead]
        count = int((window == _EMPTY).argmax()) or len(window)
        self._look_ahead = min(4 * count + 1024, spill.BLOCK)
        self.head += count

        popped = Suffixes(
            window[:count].astype(np.intp), self._common[start : self.head]
        )
        if depth:
            slots = (popped.common == 0).nonzero()[0][int(start == 0) :] + start
            neighbours = self._positions[slots - 1], self._positions[slots]
            self._common[slots] = self._text.common_prefix(*neighbours, depth)
        return popped

    def reversed(self) -> Suffixes:
        """Return all popped suffixes in reverse order."""
        return Suffixes(self._positions[: self.size][::-1], self._common[:0:-1])

    def _complete_runs(self) -> None:
        """Fill the head bucket with the suffixes that repeat its symbol, shortest runs first."""
        bucket = (
            int(self._bounds.searchsorted(self._text.index_type(self.head), "right"))
            - 1
        )
        cursor = int(self._bounds[bucket])
        tail = self.head
        end = int(self._bounds[bucket + 1])
        symbols = self._text.symbols
        symbol = symbols[self._positions[cursor]]
        while tail < end:
            predecessors = self._positions[cursor : min(tail, cursor + spill.BLOCK)] - 1
            cursor += len(predecessors)
            extended = predecessors[
                (symbols[predecessors] == symbol) & (predecessors >= 0)
            ]
            self._positions[tail : tail + len(extended)] = extended
            tail += len(extended)


class _LcpTracker:
    """Derives the LCP of induced suffixes from that of the suffixes that induce them.

    The LCP of two consecutive suffixes in a bucket is one, for their shared first symbol, plus the
    minimum LCP over the suffixes popped between the two that induced them.
    """

    def __init__(self, text: _TypedText, depth: int):
        self._depth = depth
        # For each key, the first slot that was popped after the latest push to it.
        self._since_push = text.array(text.alphabet)
        self._last_slot_by_length = np.full(depth + 1, -1)

    def induced(
        self, lcp: np.ndarray, start: int, keys: np.ndarray, inducers: np.ndarray
    ) -> np.ndarray:
        """Record a batch popped from slot ``start`` and return the LCPs of the suffixes it induces.

        ``inducers`` must be sorted by target key.
        """
        run_starts = find_run_starts(keys)
        range_starts = np.concatenate([[0], inducers + 1])[:-1]
        range_starts[run_starts] = 0
        min_lcp = _range_minima(lcp, range_starts, inducers)

        last_slot_up_to = np.maximum.accumulate(self._last_slot_by_length)
        prior_min_lcp = last_slot_up_to.searchsorted(self._since_push[keys[run_starts]])
        min_lcp[run_starts] = np.minimum(min_lcp[run_starts], prior_min_lcp)
        self._since_push[keys[run_starts - 1]] = start + inducers[run_starts - 1] + 1
        np.maximum.at(
            self._last_slot_by_length, lcp, np.arange(start, start + len(lcp))
        )
        return np.minimum(min_lcp + 1, self._depth)


def _induction_pass(
    text: _TypedText, seeds: Iterable[Suffixes], ascending: bool, depth: int
) -> Suffixes:
    """Pop every suffix, and push its predecessor in the text if that comes later in the pass.

    Returns the popped suffixes in reverse order. If ``depth`` is 0, LCPs are not computed.
    """

    def to_sort_keys(symbols: np.ndarray) -> np.ndarray:
        return (
            symbols.astype(np.int64)
            if ascending
            else np.int64(text.alphabet - 1) - symbols
        )

    if ascending:
        queue = _SuffixQueue(text, text.n_falling, text.n_valleys)
        last = np.array([text.length - 1])
        queue.push(2 * to_sort_keys(text.symbols[last]), last, None)
    else:
        queue = _SuffixQueue(text, text.n_rising[::-1], text.n_falling[::-1])
    for positions, lcp in seeds:
        queue.push(
            2 * to_sort_keys(text.symbols[positions]) + 1,
            positions,
            lcp if depth else None,
        )

    comes_later = np.greater if ascending else np.less
    lcp_tracker = _LcpTracker(text, depth)
    while (start := queue.head) < queue.size:
        positions, lcp = queue.pop(depth)
        predecessors = positions - 1
        symbols = text.symbols[predecessors]
        inducers = (
            comes_later(symbols, text.symbols[positions]) & (predecessors >= 0)
        ).nonzero()[0]
        keys, inducers = _sort_by_key(to_sort_keys(symbols[inducers]), inducers)
        induced_lcp = lcp_tracker.induced(lcp, start, keys, inducers) if depth else None
        queue.push(2 * keys, predecessors[inducers], induced_lcp)
    return queue.reversed()


def _induce_from_lms(
    text: _TypedText, lms_suffixes: Iterable[Suffixes], depth: int
) -> Suffixes:
    """Return all suffixes in the ascending order induced by the given order of the LMS suffixes."""

    def iter_l_type(suffixes: Suffixes) -> Iterator[Suffixes]:
        for block in iter_block_slices(len(suffixes.positions)):
            indices = (~text.rising[suffixes.positions[block]]).nonzero()[0]
            yield Suffixes(
                suffixes.positions[block][indices], suffixes.common[block][indices]
            )

    return _induction_pass(
        text,
        iter_l_type(_induction_pass(text, lms_suffixes, True, depth)),
        False,
        depth,
    )


def _sort_lms_suffixes(text: _TypedText, depth: int) -> Iterator[Suffixes]:
    """Return the LMS suffixes in ascending order, block by block, with their LCPs."""
    count = int(text.n_valleys.sum())
    lms_positions, offset = text.array(count + 1), 0
    for block in iter_block_slices(text.length):
        block_lms = text.valleys_among(np.arange(block.start, block.stop))
        lms_positions[offset : offset + len(block_lms)] = block_lms
        offset += len(block_lms)
    lms_positions[count] = text.length

    ranks, n_ranks = _rank_lms_substrings(text, lms_positions)
    if n_ranks < count:
        # Each rank represents at least two symbols, so half the depth is enough.
        order, reduced_lcp = sort_suffixes(ranks, n_ranks, (depth + 1) // 2)
    else:
        order, reduced_lcp = text.array(count), disk_array(count, np.int16)
        for block in iter_block_slices(count):
            order[ranks[block]] = np.arange(block.start, block.stop)

    def to_text_suffixes(block: slice) -> Suffixes:
        positions = lms_positions[order[block]]
        previous = np.append(lms_positions[order[block.start - 1]], positions[:-1])
        known_lcp = lms_positions[order[block] + reduced_lcp[block]] - positions
        return Suffixes(
            positions, text.common_prefix(previous, positions, depth, known_lcp)
        )

    # An exhausted generator releases the arrays, which frees their disk space.
    return (to_text_suffixes(block) for block in iter_block_slices(count))


def _rank_lms_substrings(
    text: _TypedText, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the padded reduced string of LMS substring ranks, and its alphabet size."""
    count = len(lms_positions) - 1
    # LMS positions are never adjacent, so position // 2 is a unique lookup key.
    lms_lookup = text.array(text.length // 2 + 1)
    for block in iter_block_slices(count):
        lms_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)

    def sort_by_first_symbol(block: slice) -> Suffixes:
        symbols = text.symbols[lms_positions[block]].astype(np.int64)
        return Suffixes(
            lms_positions[block][_sort_by_key(symbols, np.arange(len(symbols)))[1]],
            None,
        )

    # Inducing from LMS suffixes in any order still sorts the LMS substrings.
    partially_sorted = _induce_from_lms(
        text, map(sort_by_first_symbol, iter_block_slices(count)), depth=0
    ).positions
    ranks, n_ranks = text.array(count + PADDING), 0
    positions = np.zeros(1, int)
    lengths = np.zeros(1, int)
    for block in iter_block_slices(text.length):
        block_lms = text.valleys_among(partially_sorted[block].astype(np.intp))
        lms_indices = lms_lookup[block_lms // 2]
        positions = np.append(positions[-1], block_lms)
        lengths = np.append(lengths[-1], lms_positions[lms_indices + 1] - block_lms + 1)
        compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        is_new = (
            text.common_prefix(positions[:-1], block_lms, compare_lengths) < lengths[1:]
        )
        ranks[lms_indices] = n_ranks - 1 + np.cumsum(is_new)
        n_ranks += int(is_new.sum())
    return ranks, n_ranks


def _add_symbol_counts(totals: np.ndarray, symbols: np.ndarray) -> None:
    np.add.at(totals, symbols, totals.dtype.type(1))


def _sort_by_key(
    keys: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort (key, index) pairs, where each index is an offset within one block."""
    bits = spill.BLOCK.bit_length()
    pairs = keys << bits | indices
    pairs.sort()
    return pairs >> bits, pairs & ((1 << bits) - 1)


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using a sparse table."""
    levels = np.frexp(last - first + 1)[1] - 1
    minima = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    minima[0] = values
    for level, (row, next_row) in enumerate(zip(minima, minima[1:])):
        width = 1 << level
        np.minimum(row[:-width], row[width:], out=next_row[:-width])
    offsets = levels * len(values)
    return np.minimum(
        minima.take(offsets + first), minima.take(offsets + last + 1 - (1 << levels))
    )
