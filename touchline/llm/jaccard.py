"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, 2021).

1. Compute the document frequency of each shingle. Documents with too many unique shingles cannot
   match and are pruned; the others keep their shared shingles, rarest first.
2. Partition similar documents into groups of bounded size, each stored as the union of its shingles
   with one bitmap per member. Grouping quality affects only performance.
3. Index the rarest shingles of each group. This sparse prefix index gives candidate group pairs.
4. For each candidate pair, a document's overlap with the other group's union is an upper bound on
   its overlap with every member, so members are compared only with documents that pass this filter.

A family of near-duplicates can span any number of groups. Each group is therefore first compared
with a single hub group, which connects the family. After that, only groups with members outside
that component are paired.

A word is a run of characters other than ASCII whitespace, with A to Z lowercased. A text with fewer
words than the shingle size is one shingle; a null or blank text has none and matches nothing.
Shingles are compared by 64-bit hashes. Rows with the same ID and text count as one document.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from touchline.llm.arrays import lengths_to_offsets, sorted_distinct, unpack
from touchline.llm.census import DocumentFrequencies, Lot, CorpusChunks, Tokens
from touchline.llm.corpus import keep_documents, work_tables
from touchline.llm.token_groups import TokenSet, TokenGroup, build_prefix_index
from touchline.operators.graphs import connected_components
from touchline.sources.scratch import materialize

GROUP_SIZE = 256

_TOKENS_PER_GROUP = 1 << 18
_BATCH_BYTES = 4 << 20
_PROFILE_SCHEMA = """node bigint, doc_id bigint, text_hash bigint, n_shingles bigint, family bigint,
    tokens binary"""
_GROUP_SCHEMA = """group_id bigint, n_members bigint, matrix binary,
    members array<struct<node: bigint, root: bigint>>,
    claims array<struct<token: bigint, root: bigint, size: bigint, room: bigint>>"""


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``,
    ``kept`` and ``text_hash``. Clusters are the connected components of the similarity graph. Each
    takes the ID of its kept document: the one with the smallest ID, nulls last, with ties broken by
    text hash.
    """
    with work_tables(docs.sparkSession) as persist:
        tables = _JoinTables(docs, shingle_words, percent, group_size)
        hub_edges = materialize(tables.links(tables.hub_pairs()))
        components = materialize(connected_components(hub_edges))
        cross_edges = materialize(tables.links(tables.pairs_across(components)))
        cross_edges = _relabel_nodes(
            _relabel_nodes(cross_edges, "a", components), "b", components
        ).filter("a != b")
        merged_components = materialize(connected_components(cross_edges))

        roots = tables.groups.select(F.inline("members"))
        roots = _relabel_nodes(
            _relabel_nodes(roots, "root", components), "root", merged_components
        )
        document = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
        )
        members = persist(
            tables.profiles.join(roots, "node", "left").select(
                F.coalesce("root", "node").alias("root"),
                document.alias("document"),
                "n_shingles",
            )
        )
        aggregates = [
            F.min("document").alias("first"),
            F.count("*").alias("component_size"),
        ]
        # Materializing both sides of the join lets Spark split a skewed component across tasks.
        component_stats = persist(members.groupBy("root").agg(*aggregates))
    return members.join(component_stats, "root").select(
        "document.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (F.col("document") == F.col("first")).alias("kept"),
        "document.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one full input row for each component found by ``find_near_duplicates``."""
    return keep_documents(
        docs, find_near_duplicates(docs, shingle_words, percent).filter("kept")
    )


def count_links(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_links``, its degree in the similarity graph.

    Edges are counted while comparing groups and are never materialized. However, no candidate pair
    can be skipped, so unlike finding components, the cost for one family is quadratic in its number
    of groups.
    """

    def count_degrees(
        queries: TokenGroup, group: TokenGroup
    ) -> Iterator[tuple[int, int]]:
        is_other_group = queries.nodes[0] != group.nodes[0]
        member_degrees = np.zeros(len(group.nodes), np.int64)
        for query, matches in group.search(queries, percent):
            node = queries.nodes[query]
            member_degrees[matches] += is_other_group
            yield node, np.count_nonzero(group.nodes[matches] != node)
        yield from zip(
            group.nodes[member_degrees > 0], member_degrees[member_degrees > 0]
        )

    with work_tables(docs.sparkSession) as persist:
        tables = _JoinTables(docs, shingle_words, percent, group_size)
        claims = tables.claims_by("token", "group_id")
        pairs = _find_candidate_group_pairs(claims, claims).union(
            tables.groups.select("group_id", "group_id")
        )
        counts = (
            tables.meet(pairs, count_degrees)
            .toDF("node", "n")
            .groupBy("node")
            .agg(F.sum("n"))
        )
        doc_degrees = tables.profiles.join(counts.toDF("node", "n"), "node", "left")
        return persist(
            doc_degrees.select("doc_id", F.coalesce("n", F.lit(0)).alias("n_links"))
        )


class _JoinTables:
    """The materialized intermediate tables of one similarity join.

    Attributes:
        profiles: one row per document, with a unique ``node`` ID.
        groups: the token groups, built from the documents that might have a match.
        claims: the prefix index entries that can yield a candidate pair, with each token's ``hub``.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int, percent: int, group_size: int
    ):
        if shingle_words < 1 or group_size < 1 or not 1 <= percent <= 100:
            raise ValueError(
                "sizes must be positive, and percent must lie between 1 and 100"
            )
        self._percent = percent
        shingles = partial(_hash_shingles, shingle_words=shingle_words)
        self.profiles = materialize(
            CorpusChunks(docs).with_census(
                shingles, partial(_build_profiles, percent=percent), _PROFILE_SCHEMA
            )
        )
        # Range partitioning co-locates a family but still spreads a skewed one across many tasks.
        self.groups = materialize(
            self.profiles.filter(F.col("family").isNotNull())
            .select("family", "node", "n_shingles", "tokens")
            .repartitionByRange("family", "node")
            .sortWithinPartitions("family", "node")
            .mapInArrow(
                partial(_build_groups, percent=percent, group_size=group_size),
                _GROUP_SCHEMA,
            )
        )

        claims = self.groups.select("group_id", "n_members", F.inline("claims"))
        token_stats = claims.groupBy("token").agg(
            (F.min("group_id") < F.max("group_id")).alias("contested"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            F.max_by("group_id", "n_members").alias("hub"),
            F.count("*").alias("n_claims"),
        )
        shared_tokens = materialize(
            token_stats.filter("contested AND least_size <= most_room")
        )
        self.claims = materialize(
            claims.join(shared_tokens, "token")
            .filter("room >= least_size AND size <= most_room")
            .select("token", "group_id", "root", "size", "room", "hub", "n_claims")
        )

    def claims_by(self, *keys: str, claims: DataFrame | None = None) -> DataFrame:
        """Aggregate prefix index entries by ``keys``, keeping the loosest size bounds."""
        grouped = (claims or self.claims).groupBy(*keys)
        return materialize(
            grouped.agg(F.min("size").alias("size"), F.max("room").alias("room"))
        )

    def hub_pairs(self) -> DataFrame:
        """Pair each group with one other: the largest group under its most often indexed token."""
        non_hub_entries = self.claims.filter("hub != group_id")
        return non_hub_entries.groupBy("group_id").agg(F.max_by("hub", "n_claims"))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all group pairs that may have an edge between two components found so far."""
        claims = materialize(_relabel_nodes(self.claims, "root", components))
        entry_counts = claims.groupBy("token", "root").count()
        main_components = materialize(
            entry_counts.groupBy("token").agg(F.max_by("root", "count").alias("main"))
        )
        # Entries in a token's main component are already connected, so skip pairs between them.
        entries = claims.join(main_components, "token").withColumn(
            "stray", F.col("root") != F.col("main")
        )
        entries = self.claims_by("token", "group_id", "stray", claims=entries)
        return _find_candidate_group_pairs(entries.filter("stray"), entries)

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the edges between the roots ``a`` and ``b`` of the paired groups."""
        percent = self._percent

        def find_root_edges(
            queries: TokenGroup, group: TokenGroup
        ) -> set[tuple[int, int]]:
            return {
                (queries.roots[query], root)
                for query, matches in group.search(queries, percent)
                for root in set(group.roots[matches].tolist())
            }

        return self.meet(pairs, find_root_edges)

    def meet(self, pairs: DataFrame, compare: Callable) -> DataFrame:
        """Run ``compare`` once per distinct group pair; it produces integer rows (``a``, ``b``)."""

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    row
                    for pair in zip(batch["first_matrix"], batch["second_matrix"])
                    for row in compare(
                        *(TokenGroup.from_bytes(side.as_py()) for side in pair)
                    )
                ]
                yield pa.record_batch(
                    list(np.array(rows, np.int64).reshape(-1, 2).T), ["a", "b"]
                )

        unique_pairs = pairs.select(
            F.least(*pairs.columns), F.greatest(*pairs.columns)
        ).distinct()
        unique_pairs = unique_pairs.toDF("first", "second")
        for side in ("first", "second"):
            matrices = self.groups.select("group_id", "matrix").toDF(
                side, f"{side}_matrix"
            )
            unique_pairs = unique_pairs.join(matrices, side)
        return unique_pairs.drop("first", "second").mapInArrow(
            compare_batches, "a bigint, b bigint"
        )


def _find_candidate_group_pairs(
    claims: DataFrame, other_claims: DataFrame
) -> DataFrame:
    """Return pairs of different groups that index the same token with compatible size bounds."""
    other_claims = other_claims.select(
        "token", F.struct("group_id", "size", "room").alias("other")
    )
    return (
        claims.join(other_claims, "token")
        .filter(
            "group_id != other.group_id AND size <= other.room AND other.size <= room"
        )
        .select("group_id", F.col("other.group_id").alias("other_id"))
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component labels, where they have one."""
    labelled = df.join(components.toDF(column, "label"), column, "left")
    return labelled.withColumn(column, F.coalesce("label", column)).drop("label")


def _hash_shingles(lot: Lot, shingle_words: int) -> Tokens:
    """Return the distinct shingle hashes of each document in ascending order."""
    lowercased = lot.data.tobytes().lower()
    shingle_sets = []
    for start, end in pairwise(lot.offsets.tolist()):
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, lowercased[start:end].split()), np.uint64
        )
        width = min(shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            mixed = (hashes ^ (hashes >> 29)) * 0x9E3779B97F4A7C15
            hashes = mixed + word_hashes[offset : offset + len(hashes)]
        shingle_sets.append(sorted_distinct(hashes))
    doc_indices = np.arange(len(shingle_sets), dtype=np.int32).repeat(
        [len(shingles) for shingles in shingle_sets]
    )
    return Tokens(np.concatenate(shingle_sets), doc_indices)


def _build_profiles(
    lot: Lot, shingles: Tokens, answers: DocumentFrequencies, percent: int
) -> pa.Table:
    """Return each document's shingle count and, if it might match, its family and shared tokens."""
    n_documents = len(lot.ranks)
    sizes = np.bincount(shingles.documents, minlength=n_documents)
    is_shared = answers.counts > 1
    tokens = shingles.values[is_shared].view(np.int64)
    counts = answers.counts[is_shared]
    n_shared = np.bincount(shingles.documents[is_shared], minlength=n_documents)
    offsets = lengths_to_offsets(n_shared)

    family_keys = [None] * n_documents
    packed_tokens = [None] * n_documents
    for doc_index in np.flatnonzero((sizes > 0) & (100 * n_shared >= percent * sizes)):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        order = np.argsort(counts[doc_slice], kind="stable")
        family_keys[doc_index] = _choose_family_key(
            tokens[doc_slice][order], counts[doc_slice][order]
        )
        packed_tokens[doc_index] = tokens[doc_slice][order].tobytes()
    return pa.table(
        {
            "node": (lot.number << 32) + np.arange(n_documents),
            "doc_id": lot.doc_ids,
            "text_hash": lot.text_hashes,
            "n_shingles": sizes,
            "family": pa.array(family_keys, pa.int64()),
            "tokens": pa.array(packed_tokens, pa.binary()),
        }
    )


def _choose_family_key(tokens: np.ndarray, ascending_counts: np.ndarray) -> int:
    """Return the smallest token of near-median frequency, to avoid rare edits and boilerplate."""
    median = float(ascending_counts[len(tokens) // 2])
    return int(
        tokens[
            (ascending_counts >= median / 2) & (ascending_counts <= median * 2)
        ].min()
    )


def _split_families(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> Iterator[list[TokenSet]]:
    """Split a stream of profiles, sorted by family, into groups of bounded size."""
    members, current_family, n_tokens = [], None, 0
    for batch in batches:
        tokens, offsets = unpack(batch["tokens"], np.int64)
        columns = [batch[name].to_pylist() for name in ("family", "node", "n_shingles")]
        for family, node, size, (start, end) in zip(
            *columns, pairwise(offsets.tolist())
        ):
            is_full = (
                len(members) == group_size or n_tokens + end - start > _TOKENS_PER_GROUP
            )
            if members and (family != current_family or is_full):
                yield members
                members, n_tokens = [], 0
            members.append(TokenSet(node, size, tokens[start:end]))
            current_family = family
            n_tokens = n_tokens + end - start
    if members:
        yield members


def _build_groups(
    batches: Iterator[pa.RecordBatch], percent: int, group_size: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for members in _split_families(batches, group_size):
        group = TokenGroup.of(members, percent)
        buffer.append((group, build_prefix_index(members, group.roots, percent)))
        n_bytes += sum(part.nbytes for part in group)
        if n_bytes > _BATCH_BYTES:
            yield _groups_to_record_batch(*zip(*buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield _groups_to_record_batch(*zip(*buffer))


def _groups_to_record_batch(
    groups: tuple[TokenGroup, ...], claims: tuple[dict, ...]
) -> pa.RecordBatch:
    def to_list_array(rows: list[dict]) -> pa.ListArray:
        names = list(rows[0])
        offsets = pa.array(
            lengths_to_offsets([len(row[names[0]]) for row in rows]), pa.int32()
        )
        fields = [np.concatenate([row[name] for row in rows]) for name in names]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, names)
        )

    return pa.record_batch(
        {
            "group_id": [group.nodes[0] for group in groups],
            "n_members": [len(group.nodes) for group in groups],
            "matrix": [group.to_bytes() for group in groups],
            "members": to_list_array(
                [{"node": group.nodes, "root": group.roots} for group in groups]
            ),
            "claims": to_list_array(list(claims)),
        }
    )
