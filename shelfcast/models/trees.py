"""A regression tree grown level by level from histograms of binned rows.

A histogram holds one sum per candidate feature, open node and bin. Sums are complex numbers, so a single
addition updates both the total sample weight (real part) and the weighted target sum (imaginary part).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelfcast.models.binning import BINS

# Number of top levels traversed with one bit per row and node. A row's path through them fits in a byte.
BITWISE_LEVELS = 8


class Level(NamedTuple):
    """The nodes at one depth. Nodes with a positive ``gain`` send bins up to ``edge`` of feature ``input`` left."""

    input: np.ndarray
    edge: np.ndarray
    gain: np.ndarray
    left_sums: np.ndarray
    right_sums: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the nodes that have children."""
        return self.gain > 0

    @property
    def child_sums(self) -> np.ndarray:
        """Sums of the next level's nodes, with left and right children interleaved."""
        return np.column_stack([self.left_sums, self.right_sums])[self.is_split].ravel()


def best_splits(
    histogram: np.ndarray, candidate_features: np.ndarray | None = None
) -> Level:
    """Find the split that most reduces squared error for each node. All features are candidates by default."""
    nodes = np.arange(histogram.shape[1])
    cumulative_sums = histogram.transpose(1, 0, 2).cumsum(axis=2)
    left, right = (
        sums.reshape(len(nodes), -1)
        for sums in (cumulative_sums, cumulative_sums[:, :, -1:] - cumulative_sums)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left.real
            * right.real
            * ((mean(left) - mean(right)) / (left.real + right.real)) ** 2
        )
    gains[(left.real == 0) | (right.real == 0)] = 0
    best = nodes, gains.argmax(axis=1)
    candidate_idx, edge_idx = np.divmod(best[1], BINS)
    return Level(
        (
            candidate_idx
            if candidate_features is None
            else candidate_features[candidate_idx, nodes]
        ),
        edge_idx,
        gains[best],
        left[best],
        right[best],
    )


def mean(sums: np.ndarray) -> np.ndarray:
    """Return the weighted mean of the targets, or 0 where there are no rows."""
    return sums.imag / np.maximum(sums.real, 1)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat indices, which must be valid. Wrap mode is twice as fast as NumPy's bounds check."""
    return values.take(indices, mode="wrap")


def right_branch_bits(bins: np.ndarray, trees: Iterable[Tree]) -> np.ndarray:
    """Build a bitmap for each (feature, edge) split in the trees' top levels, marking the rows above the edge."""
    num_features, num_rows = bins.shape
    branch_bits = np.empty((num_features * BINS, (num_rows + 7) // 8), np.uint8)
    for split_id in set().union(*(tree.upper_tests for tree in trees)):
        branch_bits[split_id] = np.packbits(bins[split_id // BINS] > split_id % BINS)
    return branch_bits


def weighted_prediction(
    trees: Sequence[Tree], weights: Sequence[float], bins: np.ndarray
) -> np.ndarray:
    """Return the weighted sum of the trees' predictions for each row."""
    branch_bits = right_branch_bits(bins, trees)
    return sum(
        weight * tree.predict(bins, branch_bits)
        for tree, weight in zip(trees, weights, strict=True)
    )


@dataclass(frozen=True)
class Tree:
    """A tree stored as the levels split so far. The children of the last level are the open nodes.

    A row's node offset is ``BINS`` times its node index, so adding a bin gives the index of a
    histogram cell. Open nodes are indexed first, followed by the leaves of earlier levels.
    """

    levels: tuple[Level, ...] = ()

    def grown(self, level: Level) -> Tree:
        """Return a new tree with the open nodes split according to ``level``."""
        return Tree((*self.levels, level))

    @cached_property
    def open_nodes(self) -> int:
        """Number of nodes that can still be split."""
        return len(self.levels[-1].child_sums) if self.levels else 1

    @cached_property
    def leaves(self) -> int:
        """Number of leaves, including open nodes."""
        return 1 + sum(int(level.is_split.sum()) for level in self.levels)

    @cached_property
    def upper_tests(self) -> set[int]:
        """Split IDs (``feature * BINS + edge``) of the nodes in the first ``BITWISE_LEVELS`` levels."""
        return {
            split_id
            for split_ids in self._upper_routes[0]
            for split_id in split_ids.tolist()
        }

    def places(
        self,
        bins: np.ndarray,
        branch_bits: np.ndarray,
        row_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return leaf offsets for ``row_indices`` (default: all rows), given the ``right_branch_bits`` of ``bins``."""
        (split_ids_by_level, path_offsets), num_rows = self._upper_routes, bins.shape[1]
        paths = np.zeros(num_rows, np.uint8)
        path_masks = np.empty((len(path_offsets), branch_bits.shape[1]), np.uint8)
        path_masks[0] = 0xFF
        for split_ids in split_ids_by_level:
            left = path_masks[: len(split_ids)]
            right = path_masks[len(split_ids) : 2 * len(split_ids)]
            branch_bits.take(split_ids, axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            paths += np.unpackbits(
                np.bitwise_or.reduce(right), count=num_rows
            ) * np.uint8(len(split_ids))
        offsets = gather(
            path_offsets, paths if row_indices is None else gather(paths, row_indices)
        )
        for features, next_offsets in self._routes[BITWISE_LEVELS:]:
            row_indices = np.arange(num_rows) if row_indices is None else row_indices
            offsets = gather(
                next_offsets,
                offsets
                + gather(bins, gather(features * num_rows, offsets) + row_indices),
            )
        return offsets

    def predict(self, bins: np.ndarray, branch_bits: np.ndarray) -> np.ndarray:
        """Return the mean target of each row's leaf."""
        return gather(self._leaf_means, self.places(bins, branch_bits) // BINS)

    @cached_property
    def _upper_routes(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Lookup tables for the top levels: each path's split ID per level, and each path's final node offset."""
        split_ids_by_level = []
        offsets = np.zeros(1, np.intp)
        for level, (features, next_offsets) in zip(
            self.levels[:BITWISE_LEVELS], self._routes, strict=False
        ):
            # Both branches of a leaf map back to that leaf, so any edge works there.
            split_ids_by_level.append(
                features[offsets] * BINS + level.edge.take(offsets // BINS, mode="clip")
            )
            offsets = np.concatenate(
                [next_offsets[offsets], next_offsets[offsets + BINS - 1]]
            )
        return split_ids_by_level, offsets

    @cached_property
    def _leaf_means(self) -> np.ndarray:
        closed_leaf_sums = [
            (level.left_sums + level.right_sums)[~level.is_split]
            for level in reversed(self.levels)
        ]
        return mean(np.concatenate([self.levels[-1].child_sums, *closed_leaf_sums]))

    @cached_property
    def _routes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lookup tables per level: node offset to split feature, and node offset plus bin to next node offset."""
        routes, num_closed_leaves = [], 0
        for level in self.levels:
            is_split, features, edges = (
                np.pad(values, (0, num_closed_leaves))
                for values in (level.is_split, level.input, level.edge)
            )
            left = np.where(
                is_split,
                2 * is_split.cumsum() - 2,
                2 * is_split.sum() + (~is_split).cumsum() - 1,
            )
            goes_right = is_split[:, None] & (np.arange(BINS) > edges[:, None])
            routes.append(
                (
                    features.astype(np.intp).repeat(BINS),
                    BINS * (left[:, None] + goes_right).ravel(),
                )
            )
            num_closed_leaves = int((~is_split).sum())
        return routes
