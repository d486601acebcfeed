"""Growing a batch of trees level by level. Splits are chosen wherever the sums are.

A node with n drawn rows whose targets sum to S scores T² / (n + L2), where T is S moved towards 0
by L1, and its value is T / (n + L2) (Chen and Guestrin, KDD 2016). A split must raise the summed
score. Without penalties this is the usual reduction of the squared error.
"""

import math
from collections.abc import Callable, Iterator
from operator import itemgetter, methodcaller
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from flatwise.models.tree_samples import (
    MUTABLE_SAMPLE_FIELDS,
    SplitPass,
    TreeSample,
    enumerate_splits,
    splitmix64,
    derive_sibling_sums,
)
from flatwise.models.trees import Trees, pick
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.working_set import WorkingSet

register_pickle_by_value(__name__)

# The histogram cells of one pass. A level with more takes several passes.
MAX_CELLS = 1 << 20
# About how many cells, of all blocks together, one task adds up.
CELLS_PER_REDUCER = 1 << 21
# Samples whose sums are fetched repeat the moves of at most this many passes.
PASSES_PER_CHECKPOINT = 8

# A gain below this share of the node's own score is a rounding error.
_MIN_GAIN = 1e-12


class TreeParams(NamedTuple):
    """The settings of a tree. With its key and the rows they decide it, wherever it grows."""

    n_bins: np.ndarray
    depth: float
    # How many features are tried, and whether they are drawn anew for each split.
    n_tried: int
    draws_per_split: bool = False
    min_split: int = 2
    min_leaf: int = 1
    l1: float = 0.0
    l2: float = 0.0
    rate: float = 1.0

    def may_split(self, depth: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        """Whether nodes are shallow and large enough."""
        return (depth < self.depth) & (n_rows >= max(self.min_split, 2 * self.min_leaf))

    def _pull(self, total: np.ndarray) -> np.ndarray:
        return total - total.clip(-self.l1, self.l1) if self.l1 else total

    def score(self, sums: np.ndarray) -> np.ndarray:
        """The score of nodes whose `sums` are n and S."""
        return np.square(self._pull(sums[1])) / (np.maximum(sums[0], 1) + self.l2)

    def value(self, n_rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        """What a leaf adds to a prediction."""
        return self.rate * self._pull(total) / (np.maximum(n_rows, 1) + self.l2)


class FrontierNodes(NamedTuple):
    """Nodes to grow from: their `tree`, their `depth`, and the key of their `draw` of features."""

    tree: np.ndarray
    depth: np.ndarray
    draw: np.ndarray


def generate_tree_keys(seed: int, numbers: np.ndarray) -> np.ndarray:
    """The keys from which the trees with these numbers draw their rows and features."""
    return splitmix64(splitmix64(np.array([seed])) + numbers.astype(np.uint64))


def _sample_candidate_splits(
    rules: TreeParams, allowed: np.ndarray, draw: np.ndarray
) -> np.ndarray:
    """Per node, whether each cut is one of the features that it drew.

    A draw for one split goes on until it holds a feature that has an `allowed` cut.
    """
    n_cuts = rules.n_bins - 1
    lots = splitmix64(draw[:, None] + np.arange(2, len(n_cuts) + 2, dtype=np.uint64))
    last_lot = np.sort(lots, axis=1)[:, rules.n_tried - 1]
    if rules.draws_per_split:
        usable = np.logical_or.reduceat(allowed, n_cuts.cumsum() - n_cuts, axis=1) & (
            n_cuts > 0
        )
        last_lot = np.maximum(
            last_lot, np.where(usable, lots, ~np.uint64(0)).min(axis=1)
        )
    return pick(
        lots <= last_lot[:, None], np.arange(len(n_cuts)).repeat(n_cuts), axis=1
    )


def find_best_splits(
    rules: TreeParams, sums: np.ndarray, draw: np.ndarray
) -> np.ndarray:
    """Per node: n and S, the n and S that go left, the first best cut, and its gain or 0."""
    whole = sums[:, :, -1]
    allowed = (sums[0] >= rules.min_leaf) & (
        sums[0] <= whole[0, :, None] - rules.min_leaf
    )
    if rules.n_tried < len(rules.n_bins):
        allowed[:, :-1] &= _sample_candidate_splits(rules, allowed, draw)
    places = np.flatnonzero(allowed)
    left = pick(sums.reshape(2, -1), places, axis=1)
    right = pick(whole, places // allowed.shape[1], axis=1) - left
    scores = np.zeros(allowed.shape)
    scores.ravel()[places] = rules.score(left) + rules.score(right)

    nodes = np.arange(len(draw))
    cut = scores.argmax(axis=1)
    own = rules.score(whole)
    gain = scores[nodes, cut] - own
    gain[~(gain > _MIN_GAIN * own)] = 0
    return np.array([*whole, *sums[:, nodes, cut], cut, gain])


def splits_in_task(
    rules: TreeParams, sample: TreeSample, step: SplitPass
) -> np.ndarray:
    """`best_splits` for nodes whose rows are all in one sample."""
    sample.measure(step)
    return find_best_splits(rules, sample.sums, step.draw)


class CollectedSamples(WorkingSet):
    """The samples of a few shallow trees, whose sums are small enough to be fetched.

    Moving rows down a few levels again costs less than storing where they are. So they are stored
    at the roots, and each further pass is one stage that stores and shuffles nothing.
    """

    _last: np.ndarray | None = None
    _unstored = 0

    def sums(self, step: SplitPass, n_cells: int) -> np.ndarray:
        """The sums of the open nodes over all samples."""
        n_nodes = len(step.routes.left)
        count = methodcaller("count", step.counted, n_nodes)
        are_few = self.n_partitions * len(step.counted) * n_cells <= CELLS_PER_REDUCER
        add_up = methodcaller("treeReduce", np.add, depth=1 if are_few else 3)

        self.change(methodcaller("descend", step.routes), alters=("node",))
        self._unstored += 1
        if n_nodes == len(step.draw) or self._unstored == PASSES_PER_CHECKPOINT:
            self.change(
                lambda sample: setattr(sample, "sums", count(sample)),
                alters=MUTABLE_SAMPLE_FIELDS,
            )
            counted = self.read(lambda stored: add_up(stored.map(itemgetter("sums"))))
            self._unstored = 0
        else:
            counted = add_up(self.objects.map(count))
        self._last = derive_sibling_sums(step, counted, self._last)
        return self._last


def splits_across_tasks(
    rules: TreeParams, samples: WorkingSet, step: SplitPass
) -> np.ndarray:
    """`best_splits` by one job. Sums that are not fetched are shuffled by node instead."""
    if isinstance(samples, CollectedSamples):
        return find_best_splits(
            rules, samples.sums(step, int(rules.n_bins.sum())), step.draw
        )
    n_nodes, draw = len(step.draw), step.draw
    cells_per_node = samples.n_partitions * int(rules.n_bins.sum())
    share = max(CELLS_PER_REDUCER // cells_per_node, 1)
    ranges = [slice(first, first + share) for first in range(0, n_nodes, share)]

    def by_range(measured: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (number, measured["sums"][:, nodes]) for number, nodes in enumerate(ranges)
        )

    def choose(summed: tuple[int, np.ndarray]) -> np.ndarray:
        return find_best_splits(rules, summed[1], draw[ranges[summed[0]]])

    def reduce(measured: RDD) -> list[np.ndarray]:
        summed = measured.flatMap(by_range).reduceByKey(
            np.add, len(ranges), partitionFunc=int
        )
        return summed.map(choose).collect()

    samples.change(methodcaller("measure", step), alters=MUTABLE_SAMPLE_FIELDS)
    return np.concatenate(samples.read(reduce), axis=1)


def grow_trees(
    rules: TreeParams,
    buds: FrontierNodes,
    find_splits: Callable[[SplitPass], np.ndarray],
    more_than: int = 0,
) -> tuple[Trees, np.ndarray]:
    """The trees that grow from `buds`, which are their first nodes, and every node's draw.

    Below the buds, only nodes with `more_than` so many rows are split. Thresholds are bin numbers.
    """
    trees = Trees.of_leaves(buds.tree, buds.depth)
    draws = buds.draw
    features, thresholds = enumerate_splits(rules.n_bins)
    limit = math.ceil(MAX_CELLS / rules.n_bins.sum())
    waiting = sources = np.arange(len(draws))
    parents = np.full(len(draws), -1)
    while len(waiting):
        nodes, waiting = waiting[:limit], waiting[limit:]
        counted = np.unique(sources[:limit])
        source = counted.searchsorted(sources[:limit])
        found = find_splits(
            SplitPass(trees.routes, counted, source, parents[:limit], draws[nodes])
        )
        trees.n_rows[nodes], trees.target_sum[nodes] = found[:2]

        places = np.flatnonzero(found[-1])
        split, found = nodes[places], found[:, places]
        whole = found[:2]
        left = found[2:4]
        cut = found[4].astype(int)
        children = len(draws) + np.arange(2 * len(split))
        trees.feature[split], trees.threshold[split] = features[cut], thresholds[cut]
        trees.left[split], trees.gain[split] = children[::2], found[-1]

        above = split.repeat(2)
        new = Trees.of_leaves(trees.tree[above], trees.depth[above] + 1)
        new.n_rows[::2], new.target_sum[::2] = left
        new.n_rows[1::2], new.target_sum[1::2] = whole - left
        trees = Trees.joined([trees, new])
        drawn = draws[above]
        if rules.draws_per_split:
            drawn = splitmix64(drawn + np.arange(len(above), dtype=np.uint64) % 2)
        draws = np.concatenate([draws, drawn])

        is_open = rules.may_split(new.depth, new.n_rows) & (new.n_rows > more_than)
        smaller = (children[::2] + (2 * left[0] > whole[0])).repeat(2)
        measured_above = np.where(children == smaller, -1, places.repeat(2))
        sources = np.concatenate([smaller[is_open], waiting])
        parents = np.concatenate([measured_above[is_open], np.full(len(waiting), -1)])
        waiting = np.concatenate([children[is_open], waiting])
    return trees._replace(value=rules.value(trees.n_rows, trees.target_sum)), draws
