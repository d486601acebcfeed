"""Bitset-based residual tracking for boosting shallow trees on large blocks.

The rows in each node and the rows that go right at each candidate split are stored as bitsets.
Applying a split is a bitwise AND over 64 rows at a time, and individual rows are only accessed
for aggregation.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flatwise.models.tree_rows import Block, quantize
from flatwise.models.tree_samples import (
    MAX_COUNTED_BYTES,
    Bundles,
    BinEncoding,
    SplitPass,
    splitmix64,
    derive_sibling_sums,
)
from flatwise.models.trees import RoutingTable, Trees, pick
from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Below this row count, routing all rows at once is faster than routing them split by split.
LEAST_ROWS = 1 << 14
# A row's path from the root must fit in one byte.
_MAX_SWEEP_DEPTH = 8
# Rows per batch, sized to fit in the CPU cache.
_ROWS_AT_ONCE = 1 << 15
# Larger bundles cost less per row but more per node, so bundle size scales with the row count.
_ROWS_PER_COMBINATION = 512
_COMBINATIONS = (256, 1024)


def can_sweep(n_rows: float, n_bins: np.ndarray, depth: int) -> bool:
    """Return whether `SweptResiduals` suits the given block size, bin counts and tree depth."""
    fits_byte_limit = BinEncoding(n_bins).n_bytes <= MAX_COUNTED_BYTES
    return n_rows >= LEAST_ROWS and depth <= _MAX_SWEEP_DEPTH and fits_byte_limit


def subsample_mask(
    row_keys: np.ndarray, key: np.uint64, row_share: float
) -> np.ndarray:
    """Return a mask of the rows sampled in the round seeded by `key`. Requires `row_share` < 1."""
    return splitmix64(row_keys + key) < np.uint64(row_share * 2.0**53) << 11


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    words = np.zeros(math.ceil(len(mask) / 64), np.uint64)
    packed = np.packbits(mask)
    words.view(np.uint8)[: len(packed)] = packed
    return words


def _iter_row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, n_rows, _ROWS_AT_ONCE)
    )


class _Leaf(NamedTuple):
    rows: np.ndarray
    depth: int
    # Bit d is set if the path to this leaf takes the right branch at depth d.
    path: int


class _TreeTraversal:
    """Row assignments in one tree: the current `leaves`, keyed by node, and each row's `path`."""

    def __init__(self, root: int, n_rows: int) -> None:
        self.leaves = {
            root: _Leaf(np.full(math.ceil(n_rows / 64), ~np.uint64(0)), 0, 0)
        }
        self.path = np.zeros(n_rows, np.uint8)

    def flags(self, bitset: np.ndarray) -> np.ndarray:
        """Unpack a bitset into one 0/1 flag per row."""
        return np.unpackbits(bitset.view(np.uint8), count=len(self.path))

    def follow(self, routes: RoutingTable, goes_right: list[list[np.ndarray]]) -> None:
        """Route the rows from their current nodes down to the leaves."""
        queue = list(self.leaves)
        right_rows_by_depth = defaultdict(int)
        for node in queue:
            if (left_child := routes.left.item(node)) != node:
                rows, depth, path = self.leaves.pop(node)
                right_rows = (
                    rows & goes_right[routes.feature[node]][int(routes.threshold[node])]
                )
                rows ^= right_rows
                right_rows_by_depth[depth] |= right_rows
                self.leaves[left_child] = _Leaf(rows, depth + 1, path)
                self.leaves[left_child + 1] = _Leaf(
                    right_rows, depth + 1, path | 1 << depth
                )
                queue += [left_child, left_child + 1]
        for depth, rows in right_rows_by_depth.items():
            self.path += self.flags(rows) * (1 << depth)


class SweptResiduals:
    """Residuals of one block for k boosters. Booster b owns trees b, b + k, and so on."""

    # Attributes that are updated by each boosting round and persist between rounds.
    BOOSTED = ("target",)

    def __init__(
        self,
        block_fields: tuple,
        n_bins: np.ndarray,
        folds: np.ndarray,
        bases: np.ndarray,
        grain: float,
    ) -> None:
        block = Block(*block_fields).used_without(folds)
        self.key = block.key
        self.grain = grain
        self.target = block.label - bases[:, None]
        self.used = np.array(
            [_pack_bits(block.fold != fold) for fold in folds.tolist()]
        )
        columns = np.ascontiguousarray(block.bins.T)
        self.goes_right = [
            [_pack_bits(column > threshold) for threshold in range(n - 1)]
            for column, n in zip(columns, n_bins)
        ]
        bundle_size = int(
            np.clip(len(self.key) // _ROWS_PER_COMBINATION, *_COMBINATIONS)
        )
        bundles = Bundles.of(columns.T, n_bins, most=len(n_bins), size=bundle_size)
        self.bundles = bundles._replace(
            goes_left=[mask.astype(float) for mask in bundles.goes_left]
        )

    def replay(self, trees: Trees) -> None:
        """Subtract the predictions of already fitted trees from the residuals."""
        steps = quantize(trees.value, self.grain)
        for root in trees.roots.tolist():
            traversal = _TreeTraversal(root, len(self.key))
            traversal.follow(trees.routes, self.goes_right)
            self._take_off(trees.tree[root] % len(self.target), traversal, steps)

    def start_round(self, key: np.uint64, row_share: float) -> None:
        """Reset all rows to the root nodes and draw this round's subsample."""
        self.drawn, self.sums = self.used, None
        if row_share < 1:
            masks = [
                subsample_mask(self.key[rows], key, row_share)
                for rows in _iter_row_slices(len(self.key))
            ]
            self.drawn = self.used & _pack_bits(np.concatenate(masks))
        self.descents = [
            _TreeTraversal(root, len(self.key)) for root in range(len(self.target))
        ]

    def descend(self, routes: RoutingTable) -> None:
        """Route rows through any new splits. See `TreeSample.descend`."""
        for traversal in self.descents:
            traversal.follow(routes, self.goes_right)

    def count(self, nodes: np.ndarray, n_nodes: int) -> np.ndarray:
        """Return the left row count and target sum per node and split. See `TreeSample.count`."""
        left_sums = np.empty((2, len(nodes), sum(map(len, self.goes_right)) + 1))
        for booster, traversal in enumerate(self.descents):
            indices = [
                i for i, node in enumerate(nodes.tolist()) if node in traversal.leaves
            ]
            if indices:
                left_sums[:, indices] = self._count_leaves(
                    booster, nodes[indices].tolist()
                )
        return left_sums

    def _count_leaves(self, booster: int, nodes: list[int]) -> np.ndarray:
        bundles = self.bundles
        traversal = self.descents[booster]
        bundle_size = len(bundles.goes_left[0])
        offset_by_path = np.zeros(1 << _MAX_SWEEP_DEPTH, np.intp)
        node_rows = 0
        for i, node in enumerate(nodes):
            offset_by_path[traversal.leaves[node].path] = i * bundle_size
            node_rows |= traversal.leaves[node].rows
        sampled_rows = np.flatnonzero(
            traversal.flags(node_rows & self.drawn[booster]).view(bool)
        )

        # One complex addition accumulates both the row count (real) and target sum (imaginary).
        histograms = np.zeros((len(bundles.codes), len(nodes), bundle_size), complex)
        addends = np.ones(min(len(sampled_rows), _ROWS_AT_ONCE), complex)
        for rows in map(sampled_rows.__getitem__, _iter_row_slices(len(sampled_rows))):
            addends = addends[: len(rows)]
            addends.imag = pick(self.target[booster], rows)
            if len(nodes) > 1:
                offsets = pick(offset_by_path, pick(traversal.path, rows))
            for histogram, codes in zip(histograms, bundles.codes):
                cells = pick(codes, rows).astype(np.intp)
                if len(nodes) > 1:
                    cells += offsets
                np.add.at(histogram.ravel(), cells, addends)

        left_sums = np.empty((2 * len(nodes), sum(map(len, bundles.cuts)) + 1))
        for histogram, splits, goes_left in zip(
            histograms, bundles.cuts, bundles.goes_left
        ):
            components = np.concatenate([histogram.real, histogram.imag])
            left_sums[:, splits] = components @ goes_left
        left_sums[:, -1] = components.sum(axis=1)
        return left_sums.reshape(2, len(nodes), -1)

    def measure(self, split_pass: SplitPass) -> None:
        """Update `sums` for the frontier nodes. See `TreeSample.measure`."""
        self.descend(split_pass.routes)
        self.sums = derive_sibling_sums(
            split_pass,
            self.count(split_pass.counted, len(split_pass.routes.left)),
            self.sums,
        )

    def end_round(self, trees: Trees) -> None:
        """Subtract each row's leaf value from its residual."""
        self.descend(trees.routes)
        for booster, traversal in enumerate(self.descents):
            self._take_off(booster, traversal, quantize(trees.value, self.grain))

    def _take_off(
        self, booster: int, traversal: _TreeTraversal, steps: np.ndarray
    ) -> None:
        value_by_path = np.zeros(1 << _MAX_SWEEP_DEPTH)
        value_by_path[[leaf.path for leaf in traversal.leaves.values()]] = steps[
            list(traversal.leaves)
        ]
        for rows in _iter_row_slices(len(self.key)):
            self.target[booster, rows] -= pick(value_by_path, traversal.path[rows])
