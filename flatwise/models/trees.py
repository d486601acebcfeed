"""Array-based regression trees and the pipeline stage that scores rows with them."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get

from flatwise.functions.columns import literal_array
from flatwise.operators.stage import Stage, declare_param
from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of (row, tree) pairs traversed per batch.
PAIRS_PER_BATCH = 1 << 15

# With at least this many rows, the top tree levels are traversed with bitsets, 64 rows at a time.
MIN_SWEEP_ROWS = 512
_SWEEP_LEVELS = 8
_SWEEP_PAIRS = 1 << 17

_MAX_NUMBERED_DEPTH = 62

# Computes a stage's predictions inside a task from a feature matrix and upstream stage outputs.
Scorer = Callable[[np.ndarray, Mapping[str, np.ndarray]], np.ndarray]


def pick(values: np.ndarray, places: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Gather `values` at the valid indices `places`. Wrap mode is faster than bounds checking."""
    return values.take(places, axis=axis, mode="wrap")


class RoutingTable(NamedTuple):
    """Routes a row to node `left` if its `feature` is at most `threshold`, else to `left + 1`.

    For a leaf, `left` points to the leaf itself and the threshold is infinite.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def follow(
        self, columns: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaves that `rows` reach from `nodes`. `columns` is (n_features, n_rows)."""
        leaves = nodes.copy()
        indices = np.arange(len(nodes))
        while len(nodes):
            offsets = np.multiply(
                pick(self.feature, nodes), columns.shape[1], dtype=np.intp
            )
            offsets += rows
            goes_right = pick(columns, offsets) > pick(self.threshold, nodes)
            next_nodes = (pick(self.left, nodes) + goes_right).astype(np.intp)
            active, nodes = next_nodes != nodes, next_nodes
            if 2 * np.count_nonzero(active) <= len(nodes):
                leaves[indices] = nodes
                active = np.flatnonzero(active)
                nodes = nodes[active]
                rows = rows[active]
                indices = indices[active]
        return leaves

    def _sides(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitset of rows that go right per distinct split, and each node's split index."""
        thresholds, rank = np.unique(self.threshold, return_inverse=True)
        splits, split_idx = np.unique(
            rank * len(columns) + self.feature, return_inverse=True
        )
        bitsets = np.zeros((len(splits), math.ceil(columns.shape[1] / 64)), np.uint64)
        for bitset, rank, feature in zip(bitsets, *np.divmod(splits, len(columns))):
            bits = np.packbits(columns[feature] > thresholds[rank])
            bitset.view(np.uint8)[: len(bits)] = bits
        return bitsets, split_idx

    def _sweep(
        self, bitsets: np.ndarray, split_idx: np.ndarray, roots: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, bool]:
        """Return each row's node per tree after the top levels, and whether all are leaves."""
        nodes = roots[:, None]
        paths = np.zeros((len(roots), n_rows), np.uint8)
        row_masks = np.full((len(roots), 1, bitsets.shape[1]), ~np.uint64(0))
        for level in range(_SWEEP_LEVELS):
            right_masks = row_masks & pick(bitsets, split_idx[nodes], axis=0)
            goes_right = np.bitwise_or.reduce(right_masks, axis=1).view(np.uint8)
            paths += np.unpackbits(goes_right, axis=1, count=n_rows) * (1 << level)
            left = self.left[nodes].astype(np.intp)
            nodes = np.hstack([left, left + (left != nodes)])
            if all_leaves := (self.left[nodes] == nodes).all():
                break
            row_masks = np.hstack([row_masks ^ right_masks, right_masks])
        return np.concatenate([*map(pick, nodes, paths)]), all_leaves

    def leaves_by_tree(self, x: np.ndarray, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row in the matrix `x`, one array per root."""
        columns = np.ascontiguousarray(x.T)
        packed_splits = self._sides(columns) if len(x) >= MIN_SWEEP_ROWS else None
        batch_size = (_SWEEP_PAIRS if packed_splits else PAIRS_PER_BATCH) // len(x) + 1
        for start in range(0, len(roots), batch_size):
            batch_roots = roots[start : start + batch_size]
            if packed_splits:
                nodes, all_leaves = self._sweep(*packed_splits, batch_roots, len(x))
            else:
                nodes = batch_roots.repeat(len(x))
                all_leaves = False
            if not all_leaves:
                nodes = self.follow(
                    columns, np.tile(np.arange(len(x)), len(batch_roots)), nodes
                )
            yield from nodes.reshape(-1, len(x))


class Trees(NamedTuple):
    """Node arrays for multiple trees, parents before children. `gain` is a node's split gain."""

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    n_rows: np.ndarray
    target_sum: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def of_leaves(cls, tree: np.ndarray, depth: np.ndarray) -> "Trees":
        """Create empty leaf nodes."""
        n = len(tree)
        splits = np.zeros(n, np.int32), np.full(n, np.inf), np.arange(n, dtype=np.int32)
        return cls(
            tree.astype(np.int32), depth.astype(np.int32), *splits, *np.zeros((4, n))
        )

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the nodes of all parts, preserving their `tree` ids."""
        merged = cls(*map(np.concatenate, zip(*parts)))
        offset = 0
        for part in parts:
            merged.left[offset : offset + len(part.left)] += offset
            offset += len(part.left)
        return merged

    def only(self, mask: np.ndarray) -> "Trees":
        """Filter and reindex nodes by a boolean mask, which must select whole trees."""
        reindexed = self._replace(left=(np.cumsum(mask, dtype=np.int32) - 1)[self.left])
        return Trees(*(array[mask] for array in reindexed))

    def cut_back(self, max_depth: float, min_split: int) -> "Trees":
        """Prune non-root splits that violate the given limits, preserving node indices."""
        keep_mask = (self.depth == 0) | (
            (self.depth < max_depth) & (self.n_rows >= min_split)
        )
        return self._replace(
            feature=self.feature * keep_mask,
            threshold=np.where(keep_mask, self.threshold, np.inf),
            left=np.where(
                keep_mask, self.left, np.arange(len(keep_mask), dtype=np.int32)
            ),
            gain=self.gain * keep_mask,
        )

    def reachable(self) -> "Trees":
        """Drop the nodes orphaned by `cut_back`."""
        is_reachable = self.depth == 0
        children = self.left[np.isfinite(self.threshold)]
        is_reachable[children] = is_reachable[children + 1] = True
        return self.only(is_reachable)

    def grafted(self, replacements: Sequence[tuple[np.ndarray, "Trees"]]) -> "Trees":
        """Replace leaves with subtrees. Subtree roots must come first, in matching leaf order."""
        merged = Trees.joined([self, *(part for _, part in replacements)])
        offset = len(self.left)
        keep_mask = np.ones(len(merged.left), bool)
        for leaves, subtrees in replacements:
            roots = offset + np.arange(len(leaves))
            merged.left[roots] = np.where(
                merged.left[roots] == roots, leaves, merged.left[roots]
            )
            for array in merged:
                array[leaves] = array[roots]
            keep_mask[roots], offset = False, offset + len(subtrees.left)
        return merged.only(keep_mask)

    @property
    def routes(self) -> RoutingTable:
        """The split arrays needed for traversal."""
        return RoutingTable(self.feature, self.threshold, self.left)

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each tree."""
        return np.flatnonzero(self.depth == 0)


def as_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


class TreeEnsemble(Stage, Model):
    """Predicts `base` plus `weight` times the sum of the leaf values for `features`."""

    base = declare_param("base", "the prediction before any tree")
    weight = declare_param("weight", "the factor of every leaf value")
    output = declare_param("output", "the name of the prediction column")

    _trees: Trees | None = None

    @classmethod
    def of(cls, trees: Trees, **settings) -> "TreeEnsemble":
        """Create a model from newly fitted trees."""
        model = cls(**settings)
        model._trees = trees
        return model

    @property
    def trees(self) -> Trees:
        """The node arrays, read lazily if the model was loaded from storage."""
        if self._trees is None:
            nodes = self.tables["nodes"].toArrow().sort_by("node")
            self._trees = Trees(*(nodes[name].to_numpy() for name in Trees._fields))
        return self._trees

    @staticmethod
    def _node_rows(trees: Trees) -> DataFrame:
        nodes = pa.table({"node": np.arange(len(trees.tree)), **trees._asdict()})
        return SparkSession.active().createDataFrame(nodes).coalesce(1)

    def _as_tables(self) -> dict[str, DataFrame]:
        return {"nodes": self._node_rows(self.trees)}

    def write(self) -> MLWriter:
        """Return the writer used by `save`, which stores the nodes as a table."""
        self.tables = self._as_tables()
        return super().write()

    def _combiner(self, field: str, agg_func: np.ufunc) -> Callable:
        """Broadcast the trees and return a function that aggregates a leaf `field` across them."""
        arrays = (self.trees.roots, getattr(self.trees, field), *self.trees.routes)
        broadcast_arrays = SparkSession.active().sparkContext.broadcast(arrays)

        def aggregate_leaves(x: np.ndarray) -> np.ndarray:
            roots, values, *splits = broadcast_arrays.value
            result = np.zeros(len(x))
            for leaves in RoutingTable(*splits).leaves_by_tree(x, roots):
                agg_func(result, pick(values, leaves), out=result)
            return result

        return aggregate_leaves

    def _over_leaves(self, field: str, agg_func: np.ufunc) -> Column:
        """Return a column that aggregates `field` over the leaves that `features` reaches."""
        aggregate_leaves = self._combiner(field, agg_func)

        @arrow_udf("double")
        def aggregate_leaves_udf(features: pa.Array) -> pa.Array:
            return pa.array(aggregate_leaves(as_matrix(features)))

        return aggregate_leaves_udf(vector_to_array("features"))

    def scorer(self) -> Scorer:
        """Return the equivalent of `transform` for NumPy arrays."""
        base = self.get("base")
        weight = self.get("weight")
        sum_leaves = self._combiner("value", np.add)
        return lambda x, _: base + weight * sum_leaves(x)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        total = self._over_leaves("value", np.add)
        return dataset.withColumn(
            self.get("output"), self.get("base") + self.get("weight") * total
        )

    def longest_path(self) -> Column:
        """Return the maximum leaf depth that `features` reaches in any tree."""
        return self._over_leaves("depth", np.maximum).cast("int")

    def _gains(self, n_features: int) -> np.ndarray:
        return np.bincount(self.trees.feature, self.trees.gain, n_features)

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's share of the total split gain."""
        gains = self._gains(n_features)
        return gains / (gains.sum() or 1.0)

    def node_table(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return one row per node. Roots are node 1; k has children 2k (left), 2k + 1 (right)."""
        trees = self.trees
        if trees.depth.max() > _MAX_NUMBERED_DEPTH:
            raise ValueError(
                f"Nodes below depth {_MAX_NUMBERED_DEPTH} cannot be numbered"
            )
        is_leaf = np.isinf(trees.threshold)
        node_ids = np.ones(len(trees.tree), np.int64)
        for depth in range(trees.depth.max()):
            parents = np.flatnonzero((trees.depth == depth) & ~is_leaf)
            for side in (0, 1):
                node_ids[trees.left[parents] + side] = 2 * node_ids[parents] + side
        nodes = {
            "tree_no": trees.tree.astype(np.int32),
            "node_no": node_ids,
            "feature": pa.array(trees.feature.astype(np.int32), mask=is_leaf),
            "threshold": pa.array(trees.threshold, mask=is_leaf),
            "n_rows": trees.n_rows.astype(np.int64),
            "target_sum": trees.target_sum,
            "value": trees.value,
        }
        feature_name = get(literal_array(features), col("feature"))
        return spark.createDataFrame(pa.table(nodes)).withColumn(
            "feature", feature_name
        )
