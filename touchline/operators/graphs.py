"""Graph algorithms built on iterative joins. Iterations are materialized to truncate lineage."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.combine import union_all
from touchline.sources.scratch import (
    cached,
    materialize,
    release_materialized,
    scratch_scope,
)

HUB_LINKS_SETTING = "spark.touchline.maxHubLinks"

_BLOCK_BITS = 8
_LIGHT_TASK_ROWS = 100_000
_STEPS_PER_WRITE = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the neighbour with the lowest hash, which shrinks the graph by a constant factor,
    so even a long chain takes only O(log n) iterations. A null endpoint creates no connection.
    """
    with scratch_scope() as keep:
        return keep(_contract(materialize(_to_undirected_edges(edges))))


def _contract(edges: DataFrame) -> DataFrame:
    label_mappings = []
    for seed in count():
        leaders = materialize(_label_by_min_hash_neighbour(edges, seed))
        label_mappings.append(leaders)
        labelled_edges = previous_edges = edges
        for endpoint in ("a", "b"):
            labelled_edges = labelled_edges.join(
                leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint
            )
        contracted = labelled_edges.select(
            F.col("leader_a").alias("a"), F.col("leader_b").alias("b")
        )
        edges = materialize(
            _to_undirected_edges(contracted.filter(F.col("a") != F.col("b")))
        )
        release_materialized(previous_edges)
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for leaders in reversed(label_mappings):
        final_labels = labels.toDF("label", "final")
        labels = leaders.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def find_terminal_nodes(
    nodes: DataFrame, group_keys: Sequence[str], node: str, successor: str
) -> DataFrame:
    """Add the terminal node (``end``) of each successor chain and the distance to it (``steps``).

    Chains must be acyclic. Uses pointer jumping, which doubles the distance covered per iteration.
    """
    has_successor = F.col(successor).isNotNull()
    initial_columns = {
        "end": F.coalesce(successor, node),
        "steps": has_successor.cast("bigint"),
        "_open": has_successor,
    }
    jump_columns = {
        "end": F.col("_onward.end"),
        "steps": F.col("steps") + F.col("_onward.steps"),
        "_open": F.col("_onward._open"),
    }
    paths = materialize(nodes.withColumns(initial_columns).drop(successor))
    while not paths.filter("_open").isEmpty():
        next_hops = paths.select(*group_keys, node, F.struct(*jump_columns)).toDF(
            *group_keys, "end", "_onward"
        )
        extended_paths = (
            paths.filter("_open")
            .join(next_hops, [*group_keys, "end"])
            .withColumns(jump_columns)
        )
        previous_paths = paths
        paths = materialize(
            paths.filter(~F.col("_open")).unionByName(extended_paths.drop("_onward"))
        )
        release_materialized(previous_paths)
    return paths.drop("_open")


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to a relative ``tolerance``, with mean 1.

    Each link has a ``source``, a different ``target`` and a ``weight``; a node's outgoing weights
    sum to 1. Dangling nodes distribute their score uniformly. That only rescales the solution, so
    the iteration drops their contribution and the result is normalized at the end.

    Scores increase monotonically from zero. If the second half of the iterations so far raised no
    score by more than a fraction g, further iterations can add at most g*g / (1 - g). This
    convergence test is relative, so high-scoring hubs take no longer to pass than other nodes.
    """
    node, score = F.col("node"), F.col("score")
    updated_score = (1 + damping * F.sum(F.col("weight") * score)).alias("score")

    with scratch_scope() as keep, ExitStack() as stack:
        nodes, links = _index_nodes(nodes, materialize(links))
        # Zero-weight self-loops keep every node in the result.
        self_loops = nodes.select(
            node.alias("source"), node.alias("target"), F.lit(0.0).alias("weight")
        )
        send_messages = stack.enter_context(
            _message_sender(links.unionByName(self_loops))
        )

        def run_iterations(scores: DataFrame) -> DataFrame:
            for _ in range(_STEPS_PER_WRITE):
                messages = send_messages(scores, "score")
                scores = messages.groupBy(F.col("target").alias("node")).agg(
                    updated_score
                )
            return materialize(scores)

        history = [nodes.select(node, F.lit(0.0).alias("score"))]
        while True:
            history.append(run_iterations(history[-1]))
            history.append(run_iterations(history[-1]))
            comparison = history[-1].join(
                history[len(history) // 2].toDF("node", "halfway"), "node"
            )
            gain, mean = comparison.agg(
                F.max(score / F.col("halfway") - 1), F.avg(score)
            ).first()
            if gain is None or gain * gain <= tolerance * (1 - gain):
                return keep(
                    _restore_node_names(
                        history[-1].withColumn("score", score / mean), nodes
                    )
                )


def solve_linear_system(
    equations: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``diagonal * value - sum(weight * linked value) = constant`` for each node's value.

    ``links`` (``source``, ``target``, ``weight``) must be materialized. Links are symmetric, so
    those with ``source > target`` may be omitted. The system must be strictly diagonally dominant:
    each ``diagonal`` must exceed the sum of the node's weights. Iteration stops once every
    ``abs(residual / diagonal)`` is at most ``tolerance``.

    Uses the Jacobi-preconditioned conjugate gradient method in the form of Chronopoulos and
    Gear (1989), which needs one pass over the links and one global aggregation per iteration.
    """
    residual = F.col("residual")
    error = residual / F.col("diagonal")
    # The system matrix times the error vector; "image" is the matrix times the search direction.
    error_image = residual - F.zeroifnull("received")
    global_aggregates = [
        F.max(F.abs(error)),
        F.sum(error * residual),
        F.sum(error * error_image),
    ]

    zeros = [F.lit(0.0).alias(name) for name in ("value", "direction", "image")]
    previous_rho, previous_alpha = inf, inf
    with scratch_scope() as keep, ExitStack() as stack:
        # Index one direction and then reverse it, to shuffle half as many node names.
        equations, forward_links = _index_nodes(
            equations, links.filter("source <= target")
        )
        reverse_links = forward_links.filter("source != target").select(
            "target", "source", "weight"
        )
        send_messages = stack.enter_context(
            _message_sender(forward_links.union(reverse_links))
        )

        state = equations.select(
            "node", "diagonal", F.col("constant").alias("residual"), *zeros
        )
        node_aggregates = [F.max(name).alias(name) for name in state.columns[1:]]
        node_aggregates.append(
            F.sum(F.col("weight") * F.col("error")).alias("received")
        )
        previous_state = state
        while True:
            messages = send_messages(state.withColumn("error", error), "error")
            state_and_messages = union_all(
                [state, messages.withColumnRenamed("target", "node")]
            )
            state = materialize(
                state_and_messages.groupBy("node").agg(*node_aggregates)
            )
            release_materialized(previous_state)
            previous_state = state
            max_error, rho, curvature = state.agg(*global_aggregates).first()
            if max_error is None or max_error <= tolerance:
                return keep(
                    _restore_node_names(
                        state.select("node", "diagonal", "value"), equations
                    )
                )

            beta = rho / previous_rho
            alpha = rho / (curvature - beta * rho / previous_alpha)
            previous_rho, previous_alpha = rho, alpha
            direction = error + beta * F.col("direction")
            direction_image = error_image + beta * F.col("image")
            state = state.withColumns(
                {
                    "value": F.col("value") + alpha * direction,
                    "residual": residual - alpha * direction_image,
                    "direction": direction,
                    "image": direction_image,
                }
            )


def _index_nodes(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace names with numeric ids in the nodes and links, saving node names as ``_name``.

    Ids are assigned in order of the MinHash of each node and its neighbours. The more neighbours
    two nodes share, the more likely they are to have the same MinHash and fall in the same block.
    """
    nodes = materialize(nodes)
    endpoints = ("source", "target")
    min_hash = F.least(*map(F.xxhash64, endpoints)).alias("_home")
    node_hashes = links.select(F.explode(F.array(*endpoints)).alias("node"), min_hash)
    node_hashes = node_hashes.groupBy("node").agg(F.min("_home").alias("_home"))
    sorted_nodes = (
        nodes.join(node_hashes, "node", "left").orderBy("_home", "node").drop("_home")
    )
    # Each partition's ids start at a multiple of the block size, so no block has a gap.
    id_columns = {"_name": F.col("node"), "node": F.monotonically_increasing_id()}
    nodes = materialize(sorted_nodes.withColumns(id_columns))
    for endpoint in endpoints:
        id_lookup = nodes.select(
            F.col("_name").alias(endpoint), F.col("node").alias(f"_{endpoint}")
        )
        links = links.join(id_lookup, endpoint)
    return nodes, materialize(
        links.select("_source", "_target", "weight").toDF(*endpoints, "weight")
    )


def _restore_node_names(df: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    """Replace each numeric ``node`` id with its original name."""
    with_names = df.join(indexed_nodes.select("node", "_name"), "node")
    return with_names.withColumn("node", F.col("_name")).drop("_name")


@contextmanager
def _message_sender(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that sends a column of all indexed nodes along their outgoing links.

    Links are partitioned and cached once for reuse across iterations; only the values are
    shuffled, as one array per block of consecutive nodes. Neighbours tend to share a block, so
    most messages to a ``target`` can be combined map-side. To limit skew, the links of a block
    with a hub are salted into shards, and the block's values are replicated to each shard.
    """

    def block_id(node: str) -> Column:
        return F.shiftright(node, _BLOCK_BITS).alias("_block")

    conf = links.sparkSession.conf
    links_per_partition = links.count() // int(conf.get("spark.sql.shuffle.partitions"))
    shard_size = int(
        conf.get(HUB_LINKS_SETTING, str(max(links_per_partition, _LIGHT_TASK_ROWS)))
    )
    block_offset = (F.col("source") % (1 << _BLOCK_BITS)).cast("int").alias("_place")
    links = links.select(block_id("source"), block_offset, "target", "weight")
    shard_counts = links.groupBy("_block").agg(
        F.ceil(F.count("*") / shard_size).alias("_shards")
    )
    skewed_blocks = materialize(shard_counts.filter(F.col("_shards") > 1))
    has_skew = not skewed_blocks.isEmpty()
    join_keys = ["_block", "_shard"] if has_skew else ["_block"]

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        if not has_skew:
            return df
        return (
            df.join(skewed_blocks, "_block", "left")
            .withColumn("_shard", shard)
            .drop("_shards")
        )

    num_shards = F.coalesce("_shards", F.lit(1))
    target_shard = F.pmod(F.xxhash64("target"), num_shards)
    all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
    with cached(
        with_shard(links, target_shard)
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    ) as cached_links:
        # Populate the cache: Spark only knows its partitioning once the rows are stored.
        cached_links.count()

        def send_messages(nodes: DataFrame, column: str) -> DataFrame:
            values = F.sort_array(F.collect_list(F.struct("node", column)))[column]
            blocks = nodes.groupBy(block_id("node")).agg(values.alias("_values"))
            messages = cached_links.join(
                with_shard(blocks, all_shards).hint("merge"), join_keys
            )
            return messages.select(
                "target", "weight", F.get("_values", "_place").alias(column)
            )

        yield send_messages


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges. One null endpoint gives a self-loop, preserving the node."""
    normalized_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized_edges.dropna().distinct()


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` with the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("name"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["name"].alias("label"))
    )
