"""Random forests of arbitrary depth, based on PLANET (Panda, Herbach, Basu and Bayardo, 2009).

Large nodes are split using histograms aggregated across all tasks. Once a node fits in one task,
its rows are shuffled to that task, which grows the entire subtree. The number of jobs therefore
depends on the row count rather than the depth, and rows are never collected to the driver. For
large forests only the top levels are collected; tasks write the subtrees to shared storage.

All randomness is derived from the seed, row key and node path, independently of the cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from flatwise.models.stored_forests import Grove, Part, StoredForest, write_part
from flatwise.models.tree_growth import (
    FrontierNodes,
    TreeParams,
    grow_trees,
    splits_across_tasks,
    splits_in_task,
    generate_tree_keys,
)
from flatwise.models.tree_rows import NO_FOLD, BinnedRows, Block, unbin_thresholds
from flatwise.models.tree_samples import (
    MUTABLE_SAMPLE_FIELDS,
    BinEncoding,
    SplitPass,
    TreeSample,
    splitmix64,
    derive_sibling_sums,
)
from flatwise.models.trees import RoutingTable, TreeEnsemble, Trees, pick
from flatwise.operators.stage import require_choice
from flatwise.runtime.parallel import run_concurrently, register_pickle_by_value
from flatwise.runtime.task_files import create_task_dir
from flatwise.runtime.working_set import WorkingSet
from flatwise.settings import RANDOM_FOREST

register_pickle_by_value(__name__)

# Forests that may exceed this many nodes stay on shared storage instead of being collected.
FETCHED_NODES = 1 << 20

# Trees are trained in batches of at most this many sampled rows per block, at 2 to 4 bytes each.
BATCH_ENTRIES = 1 << 23
MAX_CONCURRENT_BATCHES = 2

# Up to this depth a level's histograms are much smaller than its rows, so no rows are shuffled.
MAX_AGGREGATED_DEPTH = 10

# Small nodes are distributed in groups of about this many sampled rows, a few groups per task.
GROUP_ROWS = 1 << 16
_GROUPS_PER_TASK = 8
# Groups of whole trees share one copy of the rows, so each task can handle more of them.
_LOCAL_GROUPS_PER_TASK = 32

# CDF of Poisson(1), which models how many times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])

_FEATURE_SUBSET_STRATEGIES = {
    "all": lambda n_features: n_features,
    "onethird": lambda n_features: n_features / 3,
    "sqrt": math.sqrt,
    "log2": math.log2,
}


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. A `depth` of None means unlimited depth."""

    trees: int = 200
    depth: int | None = 10
    min_split: int = 2
    min_leaf: int = 1
    features: str = "sqrt"

    def __post_init__(self) -> None:
        require_choice("choice of features", self.features, _FEATURE_SUBSET_STRATEGIES)
        if min(self.trees, self.min_leaf, 1 if self.depth is None else self.depth) < 1:
            raise ValueError("Trees, depth and leaves must be at least 1")

    @property
    def kin(self) -> tuple[int, str]:
        """The hyperparameters that affect split selection. The rest are only stopping criteria."""
        return self.min_leaf, self.features

    def most_nodes(self, n_rows: int) -> int:
        """Estimate the maximum number of nodes in one tree."""
        max_leaves = n_rows // self.min_leaf + 1
        return 2 * (min(max_leaves, 1 << self.depth) if self.depth else max_leaves)


def _create_root_nodes(numbers: np.ndarray, seed: int) -> FrontierNodes:
    return FrontierNodes(
        numbers, np.zeros_like(numbers), generate_tree_keys(seed, numbers)
    )


def _draw_bootstrap_counts(block: Block, keys: np.ndarray, held_out: int) -> np.ndarray:
    """Return the bootstrap count of each row for each tree key. Held-out rows get a count of 0."""
    thresholds = (_POISSON_CDF * 2.0**64).astype(np.uint64)
    counts = [
        thresholds.searchsorted(splitmix64(block.key + key)).astype(np.uint8)
        for key in keys
    ]
    return np.array(counts) * (block.fold != held_out)


def _create_empty_sample(block: Block, n_bins: np.ndarray) -> TreeSample:
    sample = TreeSample(block.bins, n_bins, *np.empty((4, 0)))
    sample.bundle()
    return sample


class _BootstrapSamples:
    """A block's bootstrap samples for a batch of trees. Reuses one `TreeSample` to save memory."""

    def __init__(
        self, fields: tuple, n_bins: np.ndarray, keys: np.ndarray, held_out: int
    ) -> None:
        block = Block(*fields)
        self.sample = _create_empty_sample(block, n_bins)
        self.label = block.label
        self.times, self.sums = (
            _draw_bootstrap_counts(block, keys, held_out),
            self.sample.sums,
        )
        roots = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
        self.node = [
            root.repeat(np.count_nonzero(counts))
            for root, counts in zip(roots, self.times)
        ]

    def turns(self, routes: RoutingTable) -> Iterator[TreeSample]:
        """Yield the shared sample once per tree, after routing its rows to their child nodes."""
        for tree_idx, counts in enumerate(self.times):
            row_idx = np.flatnonzero(counts > 0)
            self.sample.pair(
                row_idx,
                self.node[tree_idx],
                pick(counts, row_idx),
                pick(self.label, row_idx),
            )
            self.sample.descend(routes)
            self.node[tree_idx] = self.sample.node
            yield self.sample

    def measure(self, split_pass: SplitPass) -> None:
        """Compute the histograms for one split pass, like `TreeSample.measure`."""
        n_nodes = len(split_pass.routes.left)
        histograms = np.zeros(
            (2, len(split_pass.counted), (self.sample.n_bins - 1).sum() + 1)
        )
        for sample in self.turns(split_pass.routes):
            active_idx = np.flatnonzero(
                np.bincount(sample.node, minlength=n_nodes)[split_pass.counted]
            )
            histograms[:, active_idx] = sample.count(
                split_pass.counted[active_idx], n_nodes
            )
        self.sums = derive_sibling_sums(split_pass, histograms, self.sums)


def _partition_by_node_group(
    drawn: _BootstrapSamples,
    routes: RoutingTable,
    bud_of: np.ndarray,
    starts: np.ndarray,
) -> Iterator[tuple[int, tuple]]:
    """Yield each tree's sampled rows from one block, keyed by their frontier node group."""
    for sample in drawn.turns(routes):
        frontier_idx = bud_of[sample.node]
        order = frontier_idx.argsort(kind="stable")
        for group_id, indices in enumerate(
            np.split(order, frontier_idx[order].searchsorted(starts))[1:]
        ):
            if len(indices):
                codes = pick(sample.codes, sample.row[indices], axis=1)
                node_idx = frontier_idx[indices] - starts[group_id]
                yield group_id, (
                    codes,
                    node_idx,
                    sample.times[indices],
                    sample.target[indices],
                )


def _grow_subtrees(
    rules: TreeParams, frontier: FrontierNodes, chunks: Iterable[tuple]
) -> Trees:
    """Grow the subtrees of one frontier node group from its `_partition_by_node_group` output."""
    codes, *sample_fields = (np.concatenate(arrays, axis=-1) for arrays in zip(*chunks))
    bins = BinEncoding(rules.n_bins).unpack(codes)
    sample = TreeSample(bins, rules.n_bins, np.arange(len(bins)), *sample_fields)
    return grow_trees(rules, frontier, partial(splits_in_task, rules, sample))[0]


def _store_subtrees(
    edges: list[np.ndarray], folder: str | None, subtrees: Trees
) -> Part:
    return write_part(folder, unbin_thresholds(subtrees, edges))


def _attach_subtrees(
    top: Trees, groups: list[np.ndarray], subtrees_rdd: RDD, keep: Callable
) -> Grove:
    """Store subtrees, keyed by group id, and attach them to the matching leaves of `top`."""

    def store_group(entry: tuple[int, Trees]) -> tuple[int, Part, np.ndarray]:
        group_id, subtrees = entry
        return group_id, keep(subtrees), subtrees.n_rows[: len(groups[group_id])].copy()

    parts = []
    for group_id, part, sizes in sorted(subtrees_rdd.map(store_group).collect()):
        top.n_rows[groups[group_id]] = sizes
        parts.append((groups[group_id], part))
    return Grove(top, parts)


def _finish(
    samples: RDD,
    rules: TreeParams,
    top: Trees,
    node_keys: np.ndarray,
    sizes: np.ndarray,
    keep: Callable,
) -> Grove:
    """Shuffle the rows of each node with a nonzero size to one task and grow its subtree there.

    The `keep` callback stores the resulting subtrees.
    """
    nodes = np.flatnonzero(sizes)
    if not len(nodes):
        return Grove(top, [])
    node_to_frontier = np.full(len(sizes), -1, np.int32)
    node_to_frontier[nodes] = np.arange(len(nodes))
    starts = np.unique(sizes[nodes].cumsum() // GROUP_ROWS, return_index=True)[
        1
    ].astype(np.int32)
    groups = np.split(nodes, starts[1:])
    frontiers = [
        FrontierNodes(top.tree[group], top.depth[group], node_keys[group])
        for group in groups
    ]

    def grow_group(entry: tuple[int, Iterable[tuple]]) -> tuple[int, Trees]:
        return entry[0], _grow_subtrees(rules, frontiers[entry[0]], entry[1])

    chunks_rdd = samples.flatMap(
        partial(
            _partition_by_node_group,
            routes=top.routes,
            bud_of=node_to_frontier,
            starts=starts,
        )
    )
    n_tasks = min(math.ceil(sizes.sum() / (GROUP_ROWS * _GROUPS_PER_TASK)), len(groups))
    grouped_rdd = chunks_rdd.groupByKey(n_tasks, partitionFunc=int)
    return _attach_subtrees(top, groups, grouped_rdd.map(grow_group), keep)


def _grow_single_block(
    rows: BinnedRows,
    rules: TreeParams,
    numbers: np.ndarray,
    seed: int,
    held_out: int,
    keep: Callable[[Trees], Part],
) -> Grove:
    """Distribute whole trees across tasks, as data that fits in one block needs no aggregation."""
    n_groups = min(math.ceil(len(numbers) * rows.n_rows / GROUP_ROWS), len(numbers))
    groups = np.array_split(np.arange(len(numbers)), n_groups)
    sc = rows.blocks.context
    n_tasks = max(math.ceil(n_groups / _LOCAL_GROUPS_PER_TASK), sc.defaultParallelism)

    def grow_groups(
        partition_id: int, blocks: Iterable[tuple]
    ) -> Iterator[tuple[int, Trees]]:
        block = Block(*map(np.concatenate, zip(*blocks)))
        sample = _create_empty_sample(block, rules.n_bins)
        for group_id in range(partition_id, n_groups, n_tasks):
            roots = _create_root_nodes(numbers[groups[group_id]], seed)
            counts = _draw_bootstrap_counts(block, roots.draw, held_out)
            root_idx, row_idx = counts.nonzero()
            sample.pair(
                row_idx, root_idx, counts[root_idx, row_idx], pick(block.label, row_idx)
            )
            yield group_id, grow_trees(
                rules, roots, partial(splits_in_task, rules, sample)
            )[0]

    replicated_rdd = sc.union([rows.blocks.coalesce(1)] * min(n_tasks, n_groups))
    top = Trees.of_leaves(numbers, np.zeros_like(numbers))
    return _attach_subtrees(
        top, groups, replicated_rdd.mapPartitionsWithIndex(grow_groups), keep
    )


def _grow_batch(
    rows: BinnedRows,
    rules: TreeParams,
    numbers: np.ndarray,
    seed: int,
    held_out: int,
    keep: Callable[[Trees], Part],
) -> Grove:
    max_local_rows = max(rows.task_rows, rows.block_rows)
    if rows.n_rows <= max_local_rows:
        return _grow_single_block(rows, rules, numbers, seed, held_out, keep)
    roots = _create_root_nodes(numbers, seed)
    sample_block = partial(
        _BootstrapSamples, n_bins=rules.n_bins, keys=roots.draw, held_out=held_out
    )
    with closing(
        WorkingSet(rows.blocks.map(sample_block), changing=MUTABLE_SAMPLE_FIELDS)
    ) as samples:
        find_splits = partial(splits_across_tasks, rules, samples)
        if rules.depth <= MAX_AGGREGATED_DEPTH:
            return Grove(grow_trees(rules, roots, find_splits)[0], [])
        top, node_keys = grow_trees(rules, roots, find_splits, more_than=max_local_rows)
        is_small = (top.depth > 0) & (top.n_rows <= max_local_rows)
        sizes = top.n_rows * (is_small & rules.may_split(top.depth, top.n_rows))
        return _finish(samples.objects, rules, top, node_keys, sizes, keep)


def _build_ensemble(grove: Grove, folder: str | None) -> TreeEnsemble:
    # On tiny datasets a tree's bootstrap sample may be empty; exclude such trees from the average.
    n_nonempty_trees = max(int(np.count_nonzero(grove.top.n_rows[grove.top.roots])), 1)
    model_params = {
        "base": 0.0,
        "weight": 1 / n_nonempty_trees,
        "output": RANDOM_FOREST,
    }
    if folder:
        return StoredForest.in_folder(folder, grove, **model_params)
    return TreeEnsemble.of(grove.fetched(), **model_params)


def _iter_tree_batches(
    rows: BinnedRows, forests: Sequence[Forest]
) -> Iterator[tuple[TreeParams, np.ndarray]]:
    """Yield batches of tree ids with the loosest stopping criteria of the forests sharing them."""
    max_features = max(
        int(_FEATURE_SUBSET_STRATEGIES[forests[0].features](len(rows.edges))), 1
    )
    rows_per_partition = rows.n_rows / rows.blocks.getNumPartitions()
    for start, end in pairwise([0, *sorted({forest.trees for forest in forests})]):
        active_forests = [forest for forest in forests if forest.trees >= end]
        rules = TreeParams(
            rows.n_bins,
            depth=max(forest.depth or math.inf for forest in active_forests),
            n_tried=max_features,
            draws_per_split=True,
            min_split=min(forest.min_split for forest in active_forests),
            min_leaf=forests[0].min_leaf,
        )
        n_batches = (
            1
            if rows.fit_one_task
            else math.ceil((end - start) * rows_per_partition / BATCH_ENTRIES)
        )
        for tree_ids in np.array_split(
            np.arange(start, end), min(n_batches, end - start)
        ):
            yield rules, tree_ids


def grow_forests(
    rows: BinnedRows, forests: Sequence[Forest], seed: int, held_out: int = NO_FOLD
) -> list[TreeEnsemble]:
    """Fit forests with the same split hyperparameters (`kin`), computing shared nodes only once.

    The results are identical to fitting each forest separately.
    """
    if len({forest.kin for forest in forests}) != 1:
        raise ValueError(
            "Forests that grow together must agree in smallest leaf and features"
        )
    spark = SparkSession.active()
    batches = list(_iter_tree_batches(rows, forests))
    n_nodes = sum(forest.trees * forest.most_nodes(rows.n_rows) for forest in forests)
    folder = create_task_dir(spark, "forest") if n_nodes > FETCHED_NODES else None
    store_subtrees = partial(_store_subtrees, rows.edges, folder)
    batch_jobs = (
        partial(_grow_batch, rows, *batch, seed, held_out, store_subtrees)
        for batch in batches
    )
    groves = run_concurrently(spark, batch_jobs, MAX_CONCURRENT_BATCHES)

    def select_trees(forest: Forest) -> Grove:
        selected = Grove.joined(
            [grove for grove in groves if grove.top.tree[0] < forest.trees]
        )
        selected = selected._replace(top=unbin_thresholds(selected.top, rows.edges))
        return (
            selected.cut_back(forest.depth or math.inf, forest.min_split)
            if len(forests) > 1
            else selected
        )

    return [_build_ensemble(select_trees(forest), folder) for forest in forests]


def grow_forest(
    rows: BinnedRows, forest: Forest, seed: int, held_out: int = NO_FOLD
) -> TreeEnsemble:
    """Fit one random forest. Split and leaf sizes are weighted by each row's bootstrap count."""
    return grow_forests(rows, [forest], seed, held_out)[0]
