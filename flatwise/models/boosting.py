"""Gradient boosting with squared error, leaf penalties, and rounds that outlive the application.

Each row keeps its residual and the node that it has reached, so a level moves it one step and the
end of a round finds it at its leaf. A job makes many rounds: its tasks each keep a share of the
rows and exchange only the sums of each level, and a table that fits into one block has none to
exchange. Short fits, and those that the cluster cannot run in this way, make one job for each
level. All give the same trees.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, chain
from operator import itemgetter, methodcaller

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from flatwise.models.fit_log import FitLog
from flatwise.models.swept_residuals import SweptResiduals, can_sweep, subsample_mask
from flatwise.models.tree_growth import (
    FrontierNodes,
    CollectedSamples,
    TreeParams,
    find_best_splits,
    grow_trees,
    splits_across_tasks,
    splits_in_task,
    generate_tree_keys,
)
from flatwise.models.tree_rows import (
    NO_FOLD,
    BinnedRows,
    Block,
    unbin_thresholds,
    quantize,
)
from flatwise.models.tree_samples import (
    MUTABLE_SAMPLE_FIELDS,
    SplitPass,
    TreeSample,
    derive_sibling_sums,
)
from flatwise.models.trees import RoutingTable, TreeEnsemble, Trees, pick
from flatwise.runtime.parallel import run_concurrently, register_pickle_by_value
from flatwise.runtime.partners import AllReduce, get_peer_slots, run_as_partners
from flatwise.runtime.working_set import WorkingSet
from flatwise.settings import BOOSTED_TREES

register_pickle_by_value(__name__)

# How many rounds are saved together, with a job for each level and with one for them all.
ROUNDS_PER_SAVE = 10
ROUNDS_PER_TASK = 100

# Starting tasks as partners pays off for boosters with this many levels in all.
MIN_BARRIER_LEVELS = 64

# Boosters that share their passes store 15 bytes a row each, so only this many do.
FOLD_BATCH_SIZE = 5

# A task takes up to this many blocks in turn, so that a pass needs only one task per core.
BLOCKS_PER_TASK = 8

# Looking up every row's split costs about as much as this many sweeps over the rows for one split,
# and starting a sweep as much as this many rows.
_SWEEPS_PER_LOOKUP = 40
SWEEP_START_ROWS = 20_000

# The attributes of the residuals that only the start of a round needs.
_SAMPLING_KEYS = ("key", "fold")


@dataclass(frozen=True)
class BoosterParams:
    """The settings of gradient boosting with squared error; shares are drawn for each round."""

    rounds: int = 200
    depth: int = 3
    rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    min_leaf: int = 1

    def __post_init__(self) -> None:
        if min(self.rounds, self.depth, self.min_leaf) < 1 or min(self.l1, self.l2) < 0:
            raise ValueError(
                "Rounds, depth and leaves must be at least 1, and penalties 0 or more"
            )
        if not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError("The shares of rows and columns must lie in (0, 1]")


class _Residuals(TreeSample):
    """A block under several boosters. Of k boosters, number b has the trees b, b + k, and so on."""

    # The attributes that a round alters.
    BOOSTED = ("target", "times", *MUTABLE_SAMPLE_FIELDS)

    def __init__(
        self,
        fields: tuple,
        n_bins: np.ndarray,
        folds: np.ndarray,
        bases: np.ndarray,
        grain: float,
    ) -> None:
        block = Block(*fields).used_without(folds)
        self.key = block.key
        self.fold = block.fold
        self.folds = folds
        self.grain = grain
        booster, row = np.indices((len(folds), len(block.key))).reshape(2, -1)
        target = (block.label - bases[:, None]).ravel()
        super().__init__(block.bins, n_bins, row, booster, np.zeros_like(row), target)
        self.bundle()

    def __getstate__(self) -> dict:
        # Every booster has every row, so numbering them anew costs less than reading the numbers.
        return {**vars(self), "row": None}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.row = np.tile(
            np.arange(self.codes.shape[1], dtype=np.int32), len(self.folds)
        )

    def replay(self, trees: Trees) -> None:
        """Take off the trees that an earlier run has grown."""
        by_booster = self.target.reshape(len(self.folds), -1)
        steps = quantize(trees.value, self.grain)
        reached = trees.routes.leaves_by_tree(
            self.packing.unpack(self.codes), trees.roots
        )
        for number, leaves in zip(trees.tree[trees.roots], reached):
            by_booster[number % len(self.folds)] -= pick(steps, leaves)

    def start_round(self, key: np.uint64, row_share: float) -> None:
        """Put every row at its roots and draw those that count."""
        drawn = self.fold != self.folds[:, None].astype(self.fold.dtype)
        if row_share < 1:
            drawn &= subsample_mask(self.key, key, row_share)
        self.times = drawn.ravel().view(np.uint8)
        self.node = np.arange(len(self.folds), dtype=np.uint8).repeat(len(self.key))

    def descend(self, routes: RoutingTable) -> None:
        """As for any sample. A few splits of many rows are made one by one, on whole columns."""
        n_known = int(self.node.max()) + 1
        splits = np.flatnonzero(routes.left[:n_known] >= n_known)
        sweep_rows = self.codes.shape[1] + SWEEP_START_ROWS
        if len(splits) * sweep_rows > _SWEEPS_PER_LOOKUP * len(self.node):
            super().descend(routes)
            return
        self.node = self.node.astype(np.min_scalar_type(len(routes.left)))
        rows_of = dict(enumerate(self.node.reshape(len(self.folds), -1)))
        for node, left in enumerate(routes.left[:n_known].tolist()):
            if left != node:
                rows_of[left] = rows_of[left + 1] = rows_of[node]
        tests = self.packing.tests(routes.feature[splits], routes.threshold[splits])
        for node, byte, mask, limit in zip(splits.tolist(), *tests):
            step = (self.codes[byte] & mask > limit).astype(self.node.dtype)
            step += int(routes.left[node]) - node
            step *= (rows_of[node] == node).view(np.uint8)
            rows_of[node] += step

    def end_round(self, trees: Trees) -> None:
        """Take off the value of the leaf that each row has reached."""
        self.descend(trees.routes)
        self.target = self.target - pick(quantize(trees.value, self.grain), self.node)


def _boost(
    rules: TreeParams,
    row_share: float,
    n_boosters: int,
    seed: int,
    rounds: range,
    change: Callable[[Callable[[_Residuals], None]], None],
    find_splits: Callable[[SplitPass], np.ndarray],
) -> Trees:
    """Grow some rounds. `change` applies a function to the residuals of every block."""
    grown, boosters = [], np.arange(n_boosters)
    for round_no, key in zip(rounds, generate_tree_keys(seed, np.array(rounds))):
        change(methodcaller("start_round", key, row_share))
        roots = FrontierNodes(
            round_no * n_boosters + boosters, 0 * boosters, np.full(n_boosters, key)
        )
        grown.append(grow_trees(rules, roots, find_splits)[0])
        change(methodcaller("end_round", grown[-1]))
    return Trees.joined(grown)


def _boost_in_one_job(
    residuals: WorkingSet, alters: Sequence[str], rules: TreeParams, boost: Callable
) -> Trees:
    def run(block: _Residuals) -> None:
        trees = boost(
            lambda update: update(block), partial(splits_in_task, rules, block)
        )
        block.grown = tuple(trees)

    residuals.change(run, alters=(*alters, "grown"))
    (grown,) = residuals.read(lambda blocks: blocks.map(itemgetter("grown")).collect())
    return Trees(*grown)


def _boost_with_allreduce(
    residuals: WorkingSet, rules: TreeParams, boost: Callable
) -> Trees:
    """Every task grows the same trees, from the sums of all. `residuals` are left as they were."""

    def run(block: _Residuals, add_up: AllReduce) -> tuple:
        sums = None

        def find_splits(step: SplitPass) -> np.ndarray:
            nonlocal sums
            block.descend(step.routes)
            counted = add_up(block.count(step.counted, len(step.routes.left)))
            sums = derive_sibling_sums(step, counted, sums)
            return find_best_splits(rules, sums, step.draw)

        return tuple(boost(lambda update: update(block), find_splits))

    # Changes are stored by a job of their own, so that a lost block is rebuilt without partners.
    residuals.read(RDD.count)
    return Trees(*run_as_partners(residuals.objects, run))


def _mean_labels(rows: BinnedRows, folds: np.ndarray) -> np.ndarray:
    """For each fold, the mean label of the other rows."""

    def totals(fields: tuple) -> np.ndarray:
        used = Block(*fields).fold != folds[:, None]
        return np.stack([(used * Block(*fields).label).sum(axis=1), used.sum(axis=1)])

    return quantize(np.divide(*rows.blocks.map(totals).sum()), rows.grain)


def _concat_blocks(blocks: Iterable[tuple]) -> list[tuple]:
    return [tuple(map(np.concatenate, zip(*blocks)))]


def _by_task(rows: BinnedRows) -> RDD:
    """The blocks, in one partition for each task of a pass."""
    if rows.fit_one_task:
        return rows.blocks.coalesce(1).mapPartitions(_concat_blocks)
    n_tasks = math.ceil(rows.blocks.getNumPartitions() / BLOCKS_PER_TASK)
    return rows.blocks.coalesce(max(n_tasks, rows.blocks.context.defaultParallelism))


def _count_workers(rows: BinnedRows, booster: BoosterParams) -> int:
    """How many tasks should share the rows as partners, or 0. Each gets half a block or more."""
    if rows.fit_one_task or booster.rounds * booster.depth < MIN_BARRIER_LEVELS:
        return 0
    n_blocks = rows.n_rows / rows.block_rows
    # Every block is dealt out anew, so with more partners than it has rows some would get none.
    mean_rows = rows.n_rows // rows.blocks.getNumPartitions()
    n_partners = min(
        int(2 * n_blocks), get_peer_slots(SparkSession.active()), mean_rows
    )
    return n_partners if n_blocks <= n_partners * BLOCKS_PER_TASK else 0


def _repartition_for_workers(rows: BinnedRows, n_partners: int) -> RDD:
    """One block for each partner, with an equal share of every block."""

    def shares(fields: tuple) -> Iterator[tuple[int, tuple]]:
        return enumerate(
            zip(*(np.array_split(values, n_partners) for values in fields))
        )

    return (
        rows.blocks.flatMap(shares)
        .partitionBy(n_partners, int)
        .values()
        .mapPartitions(_concat_blocks)
    )


def _fit_booster_batch(
    rows: BinnedRows,
    booster: BoosterParams,
    seed: int,
    held_out: Sequence[int],
    log: FitLog | None,
) -> list[TreeEnsemble]:
    same = {
        name: getattr(booster, name)
        for name in ("depth", "min_leaf", "l1", "l2", "rate")
    }
    n_tried = max(round(booster.column_share * len(rows.edges)), 1)
    rules = TreeParams(rows.n_bins, n_tried=n_tried, **same)
    folds = np.array(held_out)
    bases = _mean_labels(rows, folds)
    n_partners = _count_workers(rows, booster)
    in_tasks = rows.fit_one_task or n_partners > 0
    sweeps = in_tasks and can_sweep(
        rows.n_rows / (n_partners or 1), rules.n_bins, booster.depth
    )
    kind = SweptResiduals if sweeps else _Residuals
    start = partial(
        kind, n_bins=rules.n_bins, folds=folds, bases=bases, grain=rows.grain
    )
    stride, seldom_used = (
        (ROUNDS_PER_TASK, ()) if in_tasks else (ROUNDS_PER_SAVE, _SAMPLING_KEYS)
    )
    blocks = (
        _repartition_for_workers(rows, n_partners) if n_partners else _by_task(rows)
    )

    saved = log and log.rounds(asdict(booster), held_out)
    parts = saved.read() if saved else []
    n_saved = sum(len(part.roots) for part in parts) // len(folds)
    with closing(
        CollectedSamples(blocks.map(start), kind.BOOSTED, seldom_used)
    ) as residuals:
        change = partial(residuals.change, alters=kind.BOOSTED)
        if 0 < n_saved < booster.rounds:
            change(methodcaller("replay", Trees.joined(parts)))
        for first in range(n_saved, booster.rounds, stride):
            rounds = range(first, min(first + stride, booster.rounds))
            boost = partial(_boost, rules, booster.row_share, len(folds), seed, rounds)
            if rows.fit_one_task:
                parts.append(_boost_in_one_job(residuals, kind.BOOSTED, rules, boost))
            elif n_partners:
                parts.append(_boost_with_allreduce(residuals, rules, boost))
                change(methodcaller("replay", parts[-1]))
            else:
                parts.append(
                    boost(change, partial(splits_across_tasks, rules, residuals))
                )
            if saved:
                saved.append(parts[-1])

    trees = unbin_thresholds(Trees.joined(parts), rows.edges)
    round_no, owner = np.divmod(trees.tree, len(folds))
    by_round = trees._replace(tree=round_no)
    return [
        TreeEnsemble.of(
            by_round.only(owner == number), base=base, weight=1.0, output=BOOSTED_TREES
        )
        for number, base in enumerate(bases.tolist())
    ]


def fit_boosters(
    rows: BinnedRows,
    booster: BoosterParams,
    seed: int,
    held_out: Sequence[int] = (NO_FOLD,),
    log: FitLog | None = None,
) -> list[TreeEnsemble]:
    """Fit one booster for each held-out fold. They share their passes.

    With a `log`, rounds are saved as they are grown, and a fit that was stopped goes on from there.
    """
    together = (
        max(rows.task_rows // rows.n_rows, 1) if rows.fit_one_task else FOLD_BATCH_SIZE
    )
    groups = batched(held_out, min(together, FOLD_BATCH_SIZE))
    fits = (
        partial(_fit_booster_batch, rows, booster, seed, folds, log) for folds in groups
    )
    return list(chain(*run_concurrently(SparkSession.active(), fits)))
