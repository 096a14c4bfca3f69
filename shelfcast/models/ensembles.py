"""Histogram-based random forests and gradient boosting for large training sets, with one Spark job per tree level.

MLlib's trainers store an object per row, with a sample count for each tree, which is many times the size
of the sales data. These trainers apply the same algorithms to every row, using about 30 bytes per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import RDD, StorageLevel

from shelfcast.models.binning import BINS, BinnedRows, Block
from shelfcast.models.regressors import BoostedTrees, RandomForest
from shelfcast.models.trees import (
    Level,
    Tree,
    best_splits,
    gather,
    right_branch_bits,
    weighted_prediction,
)

# Limits histogram memory per task. A level with more nodes is split across several jobs.
NODES_PER_JOB = 32_768
# Residuals are updated incrementally, and recomputed from the labels at this interval to keep the RDD lineage short.
ROUNDS_PER_LINEAGE = 15
# Maximum node count at which the joint histograms of two features fit in the CPU cache.
MAX_PAIRED_NODES = 32

# Lookup table from a random 16-bit number to a row's bootstrap sample count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_OUT_OF_BAG_THRESHOLD = int((_BOOTSTRAP_COUNTS == 0).sum())


def grow_forest(rows: BinnedRows, forest: RandomForest) -> list[Tree]:
    """Grow each tree on its own bootstrap sample, considering a random third of the features at each node.

    Sample counts are derived from the row's key, so they need not be stored and do not depend on partitioning.
    """
    num_features = len(rows.edges)
    trees = [Tree()] * forest.tree_count
    max_features = (
        math.ceil(num_features / 3) if forest.tree_count > 1 else num_features
    )
    for depth in range(forest.max_depth):
        active = [
            (tree_id, tree) for tree_id, tree in enumerate(trees) if tree.open_nodes
        ]
        batch_size = max(NODES_PER_JOB >> depth, 1)
        for start in range(0, len(active), batch_size):
            for tree_id, level in _next_levels(
                rows,
                dict(active[start : start + batch_size]),
                max_features,
                forest.seed,
            ):
                trees[tree_id] = trees[tree_id].grown(level)
    return trees


def _next_levels(
    rows: BinnedRows, trees: Mapping[int, Tree], max_features: int, seed: int
) -> list[tuple[int, Level]]:
    num_features = len(rows.edges)

    def sample_features(tree_id: int) -> np.ndarray:
        sort_keys = _make_rng(seed, tree_id, 1 + len(trees[tree_id].levels)).random(
            (num_features, trees[tree_id].leaves)
        )
        return sort_keys.argsort(axis=0)[:max_features].astype(np.uint8)

    def build_histograms(blocks: Iterable[Block]) -> Iterator[tuple[int, np.ndarray]]:
        feature_subsets = {
            tree_id: sample_features(tree_id).astype(np.intp) for tree_id in trees
        }
        hash_multipliers = {
            tree_id: _make_rng(seed, tree_id, 0).integers(2**32, dtype=np.uint32)
            for tree_id in trees
        }
        histograms = {
            tree_id: np.zeros((max_features, tree.leaves * BINS), complex)
            for tree_id, tree in trees.items()
        }
        # Process all trees while a block is in the CPU cache. The task holds only one block at a time.
        for bins, targets, hashes in blocks:
            branch_bits = right_branch_bits(bins, trees.values())
            for tree_id, tree in trees.items():
                draws = (hashes * (hash_multipliers[tree_id] | np.uint32(1))) >> 16
                in_bag = np.flatnonzero(draws >= _OUT_OF_BAG_THRESHOLD)
                values = _weighted_targets(
                    gather(targets, in_bag),
                    gather(_BOOTSTRAP_COUNTS, gather(draws, in_bag)),
                )
                node_offsets = tree.places(bins, branch_bits, in_bag)
                nodes = node_offsets // BINS
                for histogram, starts in zip(
                    histograms[tree_id],
                    feature_subsets[tree_id] * len(targets),
                    strict=True,
                ):
                    positions = gather(starts, nodes)
                    positions += in_bag
                    np.add.at(
                        histogram,
                        np.add(node_offsets, gather(bins, positions), out=positions),
                        values,
                    )
        for tree_id, tree in trees.items():
            yield tree_id, histograms.pop(tree_id).reshape(max_features, -1, BINS)[
                :, : tree.open_nodes
            ]

    totals = rows.blocks.mapPartitions(build_histograms).reduceByKey(
        np.add, min(len(trees), rows.blocks.getNumPartitions())
    )
    return totals.map(
        lambda kv: (kv[0], best_splits(kv[1], sample_features(kv[0])))
    ).collect()


def _make_rng(seed: int, tree_id: int, step: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, tree_id, step])


def _weighted_targets(targets: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
    values = np.empty(len(targets), complex)
    values.real, values.imag = weights, weights * targets
    return values


def fit_boosted_trees(
    rows: BinnedRows, params: BoostedTrees
) -> tuple[list[Tree], list[float]]:
    """Return boosted trees and their weights. The first tree fits the labels, the rest the squared-error gradient."""
    weights = [1.0, *[params.step] * (params.iterations - 1)]
    trees = [_grow_tree(rows, params.max_depth)]
    cached_rdds = [rows.blocks]
    try:
        for iteration in range(1, params.iterations):
            if (iteration - 1) % ROUNDS_PER_LINEAGE:
                cached_rdds.append(
                    _gradients(cached_rdds[-1], 1, trees[-1:], [weights[iteration - 1]])
                )
            else:
                cached_rdds.append(
                    _gradients(rows.blocks, 2, trees[:iteration], weights[:iteration])
                )
            trees.append(
                _grow_tree(rows._replace(blocks=cached_rdds[-1]), params.max_depth)
            )
            if len(cached_rdds) > 2:
                cached_rdds.pop(1).unpersist()
    finally:
        for blocks in cached_rdds[1:]:
            blocks.unpersist()
    return trees, weights


def _gradients(
    blocks: RDD[Block], scale: int, trees: Sequence[Tree], weights: Sequence[float]
) -> RDD[Block]:
    """Compute twice the residuals after applying ``trees``. Use ``scale`` 2 for labels and 1 for previous gradients."""

    def update_targets(block: Block) -> Block:
        return Block(
            block.bins,
            scale * block.targets - 2 * weighted_prediction(trees, weights, block.bins),
        )

    return blocks.map(update_targets).persist(StorageLevel.MEMORY_AND_DISK)


def _grow_tree(rows: BinnedRows, max_depth: int) -> Tree:
    """Grow a tree on all rows and features, using histogram subtraction for the larger child of each split."""
    histogram = _histogram(rows, Tree(), np.array([True]))
    tree = Tree().grown(best_splits(histogram))
    while tree.open_nodes and len(tree.levels) < max_depth:
        last_level = tree.levels[-1]
        is_smaller = (
            last_level.child_sums.real.reshape(-1, 2).argmin(axis=1)[:, None] == [0, 1]
        ).ravel()
        smaller_hist = _histogram(rows, tree, is_smaller)
        larger_hist = histogram[:, last_level.is_split] - smaller_hist
        histogram = smaller_hist.repeat(2, axis=1)
        histogram[:, ~is_smaller] = np.where(larger_hist.real > 0, larger_hist, 0)
        tree = tree.grown(best_splits(histogram))
    return tree


def _histogram(rows: BinnedRows, tree: Tree, node_mask: np.ndarray) -> np.ndarray:
    """Build the histogram of the open nodes in ``node_mask``. Features are paired to halve the additions per row."""
    num_features = len(rows.edges)
    num_nodes = int(node_mask.sum())
    stride = 2 if num_nodes <= MAX_PAIRED_NODES else 1

    def aggregate_partition(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
        histograms = np.zeros(
            (math.ceil(num_features / stride), num_nodes * BINS**stride), complex
        )
        is_selected = np.pad(node_mask, (0, tree.leaves - tree.open_nodes)).repeat(BINS)
        histogram_offsets = ((node_mask.cumsum() - 1) * BINS**stride).repeat(BINS)
        for bins, targets, _ in blocks:
            codes = bins[::stride].astype(np.uint16)
            starts = np.intp(0)
            if stride == 2:
                codes[: num_features // 2] += bins[1::2].astype(np.uint16) * BINS
            if tree.levels:
                node_offsets = tree.places(bins, right_branch_bits(bins, [tree]))
                selected = np.flatnonzero(gather(is_selected, node_offsets))
                starts = gather(histogram_offsets, gather(node_offsets, selected))
                targets = gather(targets, selected)
                codes = codes.take(selected, axis=1, mode="wrap")
            values = _weighted_targets(targets)
            for histogram, code in zip(histograms, codes, strict=True):
                np.add.at(histogram, starts + code, values)
        joint = histograms.reshape(len(histograms), num_nodes, -1, BINS)
        yield np.stack([joint.sum(axis=2 + i) for i in range(stride)], axis=1).reshape(
            -1, num_nodes, BINS
        )[:num_features]

    # A multi-level reduce is only worth its overhead with many partitions.
    return rows.blocks.mapPartitions(aggregate_partition).treeReduce(
        np.add, depth=1 + (rows.blocks.getNumPartitions() > 100)
    )
