"""A random forest whose trees stay distributed (based on Panda, Herbach, Basu and Bayardo, 2009).

Unpruned trees grow with the data, so the forest cannot be held in one process, as MLlib requires. Only the top
levels of each tree are grown from aggregates over all rows, until a node is small enough for one task. The rows
are then shuffled by node, each task grows the subtrees below its nodes, and the subtrees are stored in a table.
Scoring routes rows through the top levels and joins them to that table. The top levels are also checkpointed,
and are loaded into memory for one batch of trees at a time.

Bootstrap weights and feature sampling are derived from hashes of the row id and the node's path, so the forest
does not depend on partitioning and task retries are deterministic.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablewright.functions.columns import column
from tablewright.learning.binning import Bins
from tablewright.learning.blocks import RowBlocks
from tablewright.learning.training import TrainingSet
from tablewright.learning.trees import (
    NODE_DTYPE,
    TreeGrower,
    find_leaves,
    create_leaves,
    hash_uint64,
)
from tablewright.operators.joins import cogroup_in_shards
from tablewright.operators.partitioning import (
    choose_shuffle_partitions,
    repartition_small_scan,
)
from tablewright.sources.frames import create_small_dataframe
from tablewright.sources.scratch import checkpoint

# Target number of subtrees per tree, subject to the limits on rows per task.
SUBTREES_PER_TREE = 64
MIN_TASK_ROWS = 100_000
MAX_TASK_ROWS = 1_000_000
# Trees are grown in batches whose top levels total about this many nodes, to limit the broadcast size.
MAX_TOP_NODES = 2_000_000
_TOP_NODES_PER_FULL_TASK = 8
NODES_PER_PASS = 8_192
ROWS_PER_PARCEL = 1_024
PARCELS_PER_SHARD = 1_024

# Sum leaf probabilities in fixed point: integer addition is order-independent, so equal vectors get equal results.
_FIXED_POINT_SCALE = 2**44
_PACKED_ROWS_SCHEMA = "node int, n_rows bigint, rows binary"
# A bin index uses only part of its byte, which Spark's default compression codec cannot exploit.
_CODEC = "zstd"
# The Poisson(1) CDF scaled to the 64-bit hash range, used to derive each row's bootstrap weight.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2.0**64
)


def _draw_bootstrap_sample(
    nodes: np.ndarray, tree: int, labelled: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's bootstrap sample as (bins, label, weight) rows, and each row's current leaf."""
    weights = np.searchsorted(
        _POISSON_THRESHOLDS,
        hash_uint64(hashes ^ nodes["seed"][tree]).astype(np.float64),
    ).astype(np.uint8)
    rows = np.column_stack([labelled, weights]).take(np.flatnonzero(weights), axis=0)
    return rows, find_leaves(nodes, rows, tree)


def _pack_rows_by_node(node_ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """Pack byte rows into compressed chunks by destination node, to reduce the number of shuffled records."""
    order = np.argsort(node_ids, kind="stable")
    node_ids, rows = node_ids[order], rows.take(order, axis=0)
    starts = np.flatnonzero(
        (np.diff(node_ids, prepend=-1) != 0)
        | (np.arange(len(node_ids)) % ROWS_PER_PARCEL == 0)
    )
    sizes = np.diff(starts, append=len(rows))
    codec = pa.Codec(_CODEC)
    packed = [
        codec.compress(rows[start : start + size].tobytes(), asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "node": node_ids[starts],
            "n_rows": sizes,
            "rows": pa.array(packed, pa.binary()),
        }
    )


def _unpack_rows(packed_rows: pa.Table, row_width: int) -> np.ndarray:
    sizes = (n_rows * row_width for n_rows in packed_rows["n_rows"].to_pylist())
    rows = map(pa.Codec(_CODEC).decompress, packed_rows["rows"].to_pylist(), sizes)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, row_width)


def _sum_top_node_weights(
    growth: TreeGrower,
    nodes: np.ndarray,
    parents: np.ndarray,
    trees: np.ndarray,
    labelled: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Compute one block's class weight histograms for ``parents``, which are sorted and belong to ``trees``."""
    sampled_features = growth.drawn_features(nodes[parents])
    histograms = np.zeros((2, len(parents), growth.features_per_split, growth.n_bins))
    for tree in np.unique(trees):
        in_tree = trees == tree
        rows, node_ids = _draw_bootstrap_sample(nodes, tree, labelled, hashes)
        row_indices = np.flatnonzero(np.isin(node_ids, parents[in_tree]))
        histograms[:, in_tree] = growth.class_weights(
            sampled_features[in_tree],
            rows,
            row_indices,
            np.searchsorted(parents[in_tree], node_ids[row_indices]),
        )
    return histograms


def _grow_top_levels(
    blocks: RowBlocks, growth: TreeGrower, roots: np.ndarray, rows_per_task: int
) -> np.ndarray:
    """Split every node that is too large for one task, using histograms aggregated over all blocks."""
    nodes, tree_ids = roots, np.arange(len(roots))
    pending = np.flatnonzero(roots["weight"] > rows_per_task)
    while pending.size:
        # Sort the nodes by tree so that each pass routes the rows through only a few trees.
        pending = pending[np.argsort(tree_ids[pending], kind="stable")]
        parents = np.sort(pending[:NODES_PER_PASS])
        pending = pending[NODES_PER_PASS:]
        first_new_node = len(nodes)
        shape = (2, len(parents), growth.features_per_split, growth.n_bins)
        histograms = blocks.sum(
            partial(_sum_top_node_weights, growth, nodes, parents, tree_ids[parents]),
            shape,
        )
        nodes = growth.split(
            nodes, parents, growth.drawn_features(nodes[parents]), histograms
        )
        split_parents = parents[nodes["low_child"][parents] >= first_new_node]
        tree_ids = np.append(tree_ids, np.repeat(tree_ids[split_parents], 2))
        candidates = np.append(parents, np.arange(first_new_node, len(nodes)))
        pending = np.append(
            pending,
            candidates[
                growth.may_split(nodes[candidates])
                & (nodes["weight"][candidates] > rows_per_task)
            ],
        )
    return nodes


@contextmanager
def _broadcast_top_levels(spark: SparkSession, tops: np.ndarray) -> Iterator[Broadcast]:
    """Broadcast a tree batch's top levels. Anything that reads them must be checkpointed before the context exits."""
    broadcast = spark.sparkContext.broadcast(tops)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


@dataclass(frozen=True)
class _TreeBatch:
    """A batch of trees, stored as a single row of top-level nodes (roots first) and a table of subtrees."""

    n_trees: int
    tops: DataFrame
    subtrees: DataFrame
    n_tasks: int

    def votes(self, blocks: RowBlocks, n_features: int) -> DataFrame:
        """Return ``n_votes`` and the summed ``share`` per ``id``. Each input row holds bins followed by an 8-byte id."""
        n_trees = self.n_trees

        def route_rows(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            return (
                _pack_rows_by_node(find_leaves(broadcast_tops.value, rows, tree), rows)
                for tree in range(n_trees)
            )

        def score_subtree(packed_rows: pa.Table, subtree: pa.Table) -> pa.Table:
            rows = _unpack_rows(packed_rows, n_features + 8)
            if subtree.num_rows:
                nodes = np.frombuffer(subtree["nodes"][0].as_py(), NODE_DTYPE)
            else:
                nodes = broadcast_tops.value[[packed_rows["node"][0].as_py()]]
            ids = np.frombuffer(rows[:, n_features:].tobytes(), np.int64)
            probabilities = nodes["share"][find_leaves(nodes, rows, 0)]
            # A tree with an empty bootstrap sample has a NaN probability and does not vote.
            has_vote = ~np.isnan(probabilities)
            return pa.table(
                {
                    "id": ids[has_vote],
                    "share": (probabilities[has_vote] * _FIXED_POINT_SCALE).astype(
                        np.int64
                    ),
                }
            )

        top_nodes = np.frombuffer(self.tops.toArrow()["nodes"][0].as_py(), NODE_DTYPE)
        with _broadcast_top_levels(self.tops.sparkSession, top_nodes) as broadcast_tops:
            routed_df = checkpoint(blocks.to_frame(route_rows, _PACKED_ROWS_SCHEMA))
            cogrouped = cogroup_in_shards(
                routed_df, self.subtrees, ["node"], PARCELS_PER_SHARD, self.n_tasks
            )
            votes_df = cogrouped.applyInArrow(score_subtree, "id bigint, share bigint")
            return checkpoint(
                votes_df.groupBy("id").agg(
                    count("*").alias("n_votes"), F.sum("share").alias("share")
                )
            )


def _grow_tree_batch(
    training: TrainingSet,
    blocks: RowBlocks,
    growth: TreeGrower,
    seeds: np.ndarray,
    rows_per_task: int,
) -> _TreeBatch:
    n_trees = len(seeds)

    def route_rows(
        labelled: np.ndarray, hashes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for tree in range(n_trees):
            rows, node_ids = _draw_bootstrap_sample(
                broadcast_tops.value, tree, labelled, hashes
            )
            # A large node that could not be split, such as one of duplicate rows, stays a leaf and receives no rows.
            leaves, leaf_of_row = np.unique(node_ids, return_inverse=True)
            is_splittable = growth.may_split(broadcast_tops.value[leaves])[leaf_of_row]
            yield _pack_rows_by_node(node_ids[is_splittable], rows[is_splittable])

    def grow_subtree(packed_rows: pa.Table) -> pa.Table:
        node = packed_rows["node"][:1]
        subtree = growth.grow(
            broadcast_tops.value[node.to_numpy()],
            _unpack_rows(packed_rows, growth.n_features + 2),
        )
        return pa.table({"node": node, "nodes": [subtree.tobytes()]})

    top_nodes = _grow_top_levels(
        blocks, growth, create_leaves(seeds, training.n_rows, np.nan, 0), rows_per_task
    )
    tops_df = checkpoint(
        create_small_dataframe(training.spark, [(top_nodes.tobytes(),)], "nodes binary")
    )
    n_tasks = choose_shuffle_partitions(training.spark, training.n_rows * n_trees)
    with _broadcast_top_levels(training.spark, top_nodes) as broadcast_tops:
        by_node = (
            blocks.to_frame(route_rows, _PACKED_ROWS_SCHEMA)
            .repartition(n_tasks, "node")
            .groupBy("node")
        )
        return _TreeBatch(
            n_trees,
            tops_df,
            checkpoint(by_node.applyInArrow(grow_subtree, "node int, nodes binary")),
            n_tasks,
        )


@dataclass(frozen=True)
class RandomForest:
    """A fitted random forest. Its subtrees are stored in the session's checkpoint directory."""

    bins: Bins
    groves: Sequence[_TreeBatch]

    def score(self, df: DataFrame, key: str, features: str = "features") -> DataFrame:
        """Add ``probability`` (the mean class 1 fraction of the leaves) and ``predicted``. ``key`` must be unique."""
        bins = self.bins

        def to_bytes(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray]:
            return (
                np.column_stack(
                    [
                        bins(vectors),
                        np.frombuffer(ids.tobytes(), np.uint8).reshape(-1, 8),
                    ]
                ),
            )

        blocks = RowBlocks.of(
            repartition_small_scan(
                df.select(column(features), column(key).cast("bigint"))
            )
        ).map(to_bytes)
        votes_df = reduce(
            DataFrame.union,
            (batch.votes(blocks, len(bins.thresholds)) for batch in self.groves),
        )
        probability = F.sum("share") / F.sum("n_votes") / _FIXED_POINT_SCALE
        probabilities_df = votes_df.groupBy(col("id").alias(key)).agg(
            probability.alias("probability")
        )
        return df.join(probabilities_df, key).withColumn(
            "predicted", (col("probability") > 0.5).cast("int")
        )


def fit_random_forest(
    training: TrainingSet,
    n_trees: int = 100,
    max_depth: int = 64,
    n_bins: int = 64,
    seed: int = 42,
) -> RandomForest:
    """Fit unpruned Gini trees on Poisson bootstrap samples, sampling sqrt(n_features) features per split.

    If all sampled features are constant in a node, features are resampled until one varies or none remain.
    """
    bins = Bins.at_quantiles(training, n_bins)
    growth = TreeGrower(
        training.n_features, math.isqrt(training.n_features), n_bins, max_depth
    )
    rows_per_task = min(
        MAX_TASK_ROWS, max(MIN_TASK_ROWS, training.n_rows // SUBTREES_PER_TREE)
    )
    trees_per_batch = max(
        1, MAX_TOP_NODES * rows_per_task // (_TOP_NODES_PER_FULL_TASK * training.n_rows)
    )
    seeds = hash_uint64(
        hash_uint64(np.full(n_trees, seed, np.uint64))
        + np.arange(n_trees, dtype=np.uint64)
    )

    def to_bins(
        features: np.ndarray, labels: np.ndarray, _folds: np.ndarray, ids: np.ndarray
    ) -> tuple:
        return np.column_stack([bins(features), labels == 1]), hash_uint64(
            ids.astype(np.uint64)
        )

    with training.blocks.map(to_bins).cached() as blocks:
        seed_batches = (
            seeds[start : start + trees_per_batch]
            for start in range(0, n_trees, trees_per_batch)
        )
        return RandomForest(
            bins,
            [
                _grow_tree_batch(training, blocks, growth, batch_seeds, rows_per_task)
                for batch_seeds in seed_batches
            ],
        )
