"""One group of a token-group matrix: similar sets, stored as their union and one bitmap per set.

Two sets *match* if they meet the Jaccard threshold, 100 * intersection >= ``percent`` * union.
A set is represented by its full ``size`` and the tokens it shares with at least one other set,
since only those can contribute to an overlap.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import segment_positions, find_run_starts


class TokenSet(NamedTuple):
    """A set with its shared tokens sorted in a global order, rarest first."""

    node: int
    size: int
    tokens: np.ndarray


class TokenGroup(NamedTuple):
    """A group of sets, stored as a sorted token ``union`` and membership bitmaps in ``bits``.

    ``roots`` holds, for each member, the smallest node id in its connected component of matching
    sets within the group.
    """

    nodes: np.ndarray
    roots: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, members: Sequence[TokenSet], percent: int) -> "TokenGroup":
        """Build a group and find its connected components with a similarity self-join."""
        nodes = np.array([member.node for member in members])
        sizes = np.array([member.size for member in members])
        tokens = np.concatenate([member.tokens for member in members])
        union, columns = np.unique(tokens, return_inverse=True)
        rows = np.repeat(
            np.arange(len(members)), [len(member.tokens) for member in members]
        )
        membership = np.zeros((len(members), len(union)), bool)
        membership[rows, columns] = True

        group = cls(nodes, nodes.copy(), sizes, union, _pack_bits(membership))
        for member in range(len(members)):
            candidates = (group.roots != group.roots[member]).nonzero()[0]
            if not len(candidates):
                break
            matches = group._open(
                group.bits[member], sizes[member], candidates, percent
            )
            roots_to_merge = np.append(group.roots[matches], group.roots[member])
            group.roots[np.isin(group.roots, roots_to_merge)] = roots_to_merge.min()
        return group

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenGroup":
        """Deserialise a group written by ``to_bytes``."""
        words = np.frombuffer(data, np.int64)
        n_members, n_tokens = words[:2]
        parts = np.split(words[2:], np.cumsum([n_members] * 3 + [n_tokens]))
        return cls(*parts[:4], parts[4].view(np.uint64).reshape(n_members, -1))

    def to_bytes(self) -> bytes:
        """Serialise the group to a single binary value."""
        header = np.array([len(self.nodes), len(self.union)], np.int64)
        return b"".join(part.tobytes() for part in (header, *self))

    def search(
        self, queries: "TokenGroup", percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each candidate in ``queries`` and its matching members in this group.

        A query's overlap with the union is an upper bound on its overlap with any member. Members
        are compared only with queries for which that bound could meet the threshold.
        """
        _, query_columns, group_columns = np.intersect1d(
            queries.union, self.union, True, return_indices=True
        )
        membership = np.zeros((len(queries.nodes), len(self.union)), bool)
        membership[:, group_columns] = np.unpackbits(
            queries.bits.view(np.uint8), axis=1
        )[:, query_columns]
        bits = _pack_bits(membership)
        bounds = _popcounts(bits)
        best_case_sizes = np.maximum(bounds, self.sizes.min())
        all_members = np.arange(len(self.nodes))
        for query in _meets_jaccard_threshold(
            bounds, queries.sizes, best_case_sizes, percent
        ).nonzero()[0]:
            yield query, self._open(
                bits[query], queries.sizes[query], all_members, percent
            )

    def _open(
        self, bits: np.ndarray, size: int, members: np.ndarray, percent: int
    ) -> np.ndarray:
        overlaps = _popcounts(self.bits[members] & bits)
        return members[
            _meets_jaccard_threshold(overlaps, size, self.sizes[members], percent)
        ]


def build_prefix_index(
    members: Sequence[TokenSet], roots: np.ndarray, percent: int
) -> dict:
    """Build a group's prefix-filter index as a dict of columns, with one row per token and root.

    The first common token of two matching sets must be in both prefixes, since their whole overlap
    starts there. Its position also bounds the other set's size, stored as ``room``. Two groups need
    comparing only if they index the same token and each entry's ``room`` is at least the other's
    ``size``.
    """
    sizes = np.array([member.size for member in members])
    n_shared = np.array([len(member.tokens) for member in members])
    prefix_lengths = n_shared - (sizes * percent + 99) // 100 + 1
    tokens = np.concatenate(
        [member.tokens[:length] for member, length in zip(members, prefix_lengths)]
    )
    sizes = sizes.repeat(prefix_lengths)
    roots = roots.repeat(prefix_lengths)
    n_remaining = n_shared.repeat(prefix_lengths) - segment_positions(prefix_lengths)
    max_match_sizes = n_remaining * (100 + percent) // percent - sizes

    order = np.lexsort((roots, tokens))
    run_starts = find_run_starts(tokens[order], roots[order])
    return {
        "token": tokens[order[run_starts]],
        "root": roots[order[run_starts]],
        "size": np.minimum.reduceat(sizes[order], run_starts),
        "room": np.maximum.reduceat(max_match_sizes[order], run_starts),
    }


def _meets_jaccard_threshold(
    overlaps: np.ndarray, sizes: np.ndarray | int, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    return 100 * overlaps >= percent * (sizes + other_sizes - overlaps)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    packed = np.packbits(flags, axis=1)
    words = np.zeros((len(flags), (flags.shape[1] + 63) // 64), np.uint64)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def _popcounts(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)
