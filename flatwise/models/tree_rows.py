"""Training rows stored on the executors as blocks of bin indices.

Fitting makes one pass per tree level, often thousands in total. The blocks are therefore stored
in an RDD, which avoids query planning overhead on each pass.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from flatwise.functions.columns import json_literal
from flatwise.models.trees import Trees, as_matrix
from flatwise.operators.quantiles import group_quantiles
from flatwise.runtime.parallel import run_concurrently, register_pickle_by_value
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

MAX_BINS = 32

# Sentinel holdout fold used when fitting on all rows.
NO_FOLD = -1

# Aggregating this many rows in one task is faster than launching a job to distribute them.
TASK_ROWS = 1 << 16
# Use one block per core, unless a block would exceed this many cells (rows x features).
BLOCK_CELLS = 1 << 24


class Block(NamedTuple):
    """The training rows of one partition."""

    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray

    def used_without(self, folds: np.ndarray) -> "Block":
        """Return rows used for training with any one of `folds` held out, or all if none match."""
        is_used = (self.fold != folds[:, None]).any(axis=0)
        return Block(*(values[is_used] for values in self)) if is_used.any() else self


def quantize(values: np.ndarray, grain: float) -> np.ndarray:
    """Round each value to the nearest multiple of `grain`."""
    return np.rint(values / grain) * grain


def _compute_quantization_step(n_rows: int, mean_abs_label: float) -> float:
    """Return a power of two whose multiples sum in any order without rounding error.

    This makes trees independent of partitioning and of whether a sum is computed directly or by
    subtraction. Labels keep at least 27 bits of precision. Beyond about 2**25 rows, sums are
    subject to normal floating-point rounding.
    """
    return math.ulp(32 * min(n_rows, 1 << 20) * (mean_abs_label or 1.0))


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data as an RDD of `blocks`, with the bin `edges` of each feature.

    Labels are quantized to multiples of `grain`. Up to `task_rows` rows are not worth distributing,
    and a block holds up to `block_rows` rows. A node or booster within these limits is trained in
    a single task.
    """

    blocks: RDD
    edges: list[np.ndarray]
    n_rows: int
    grain: float
    task_rows: int
    block_rows: int

    @property
    def fit_one_task(self) -> bool:
        """Whether all rows fit in a single block."""
        return self.n_rows <= self.block_rows

    @property
    def n_bins(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([len(edges) + 1 for edges in self.edges])


def unbin_thresholds(trees: Trees, edges: list[np.ndarray]) -> Trees:
    """Return `trees` with split thresholds converted from bin indices to feature values."""
    is_split = np.isfinite(trees.threshold)
    threshold = trees.threshold.copy()
    offsets = np.cumsum([0, *map(len, edges)])[trees.feature[is_split]]
    threshold[is_split] = np.concatenate(edges)[
        offsets + threshold[is_split].astype(int)
    ]
    return trees._replace(threshold=threshold)


def _compute_quantile_cuts(
    values: DataFrame, features: list[int]
) -> dict[int, list[float]]:
    """Compute the exact quantiles that split each of `features` into `MAX_BINS` bins."""
    if not features:
        return {}
    probs = {f"cut_{n}": n / MAX_BINS for n in range(1, MAX_BINS)}
    selected_df = values.filter(col("feature").isin(features))
    cuts_df = group_quantiles(selected_df, "value", probs, ["feature"]).select(
        "feature", *probs
    )
    return {feature: cuts for feature, *cuts in cuts_df.collect()}


def _compute_bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Compute each feature's bin edges as midpoints between adjacent distinct values.

    Features with more than `MAX_BINS` distinct values use only the midpoints at their quantiles.
    Rows are not sampled, and at most `MAX_BINS` ranges per feature are collected to the driver.
    """
    values = rows.select(posexplode("x").alias("feature", "value"))
    distinct = stage(values.distinct(), "feature-values")
    stats = sorted(
        distinct.groupBy("feature").agg(F.count("*"), F.max("value")).collect()
    )
    if not stats:
        raise ValueError("There are no rows to fit")
    cuts = _compute_quantile_cuts(
        values, [feature for feature, count, _ in stats if count > MAX_BINS]
    )

    value = col("value")
    feature_cuts = json_literal(
        [cuts.get(row.feature) for row in stats], "array<array<double>>"
    )
    feature_cuts = get(feature_cuts, "feature")
    # A cut at a feature's maximum would leave an empty bin, so place it just below the maximum.
    is_max = value == get(
        array(*(lit(max_value) for *_, max_value in stats)), "feature"
    )
    bin_index = size(F.filter(feature_cuts, lambda cut: (cut < value) | is_max))
    bins = distinct.groupBy(
        "feature", when(feature_cuts.isNull(), value).otherwise(bin_index)
    )
    ranges = bins.agg(array(F.min("value"), F.max("value")).alias("range"))
    sorted_ranges = ranges.groupBy("feature").agg(sort_array(collect_list("range")))
    bounds = (
        np.array(bin_ranges).T for _, bin_ranges in sorted(sorted_ranges.collect())
    )
    return [highs[:-1] / 2 + lows[1:] / 2 for lows, highs in bounds]


@contextmanager
def binned(train: DataFrame, task_rows: int | None = None) -> Iterator[BinnedRows]:
    """Bin and persist the training data for reuse across fits.

    `train` must contain `features`, `label` and a random `row_key`; `fold` is optional.
    `task_rows` sets the row limit for single-task training of both nodes and boosters.
    """
    fold = col("fold") if "fold" in train.columns else lit(0)
    x = vector_to_array("features").alias("x")
    rows = train.select(x, "label", fold.alias("fold"), "row_key")
    actions = [
        partial(_compute_bin_edges, rows),
        rows.selectExpr("count(*)", "avg(abs(label))").first,
    ]
    edges, (n_rows, mean_abs_label) = run_concurrently(train.sparkSession, actions)
    grain = _compute_quantization_step(n_rows, mean_abs_label)
    block_rows = min(task_rows or math.inf, BLOCK_CELLS // len(edges))
    task_rows = task_rows or TASK_ROWS
    dtypes = Block(
        bins=np.uint8, label=np.float64, fold=np.int16, key=np.uint64
    )._asdict()

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for x, *others in (batch.columns for batch in batches):
            bins = np.column_stack([*map(np.searchsorted, edges, as_matrix(x).T)])
            arrays = zip(
                dtypes.items(), [bins, *(column.to_numpy() for column in others)]
            )
            yield pa.record_batch(
                {name: [a.astype(dtype).tobytes()] for (name, dtype), a in arrays}
            )

    def deserialize_block(batches: Iterable[Row]) -> Iterator[tuple]:
        if buffers := [b"".join(parts) for parts in zip(*batches)]:
            bins, label, *others = map(np.frombuffer, buffers, dtypes.values())
            yield bins.reshape(len(label), -1), quantize(label, grain), *others

    serialized_df = rows.mapInArrow(
        bin_and_serialize, ", ".join(f"{name} binary" for name in dtypes)
    )
    cores = train.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(min(n_rows / task_rows, cores), n_rows * len(edges) / BLOCK_CELLS)
    blocks = serialized_df.coalesce(math.ceil(n_blocks)).rdd.mapPartitions(
        deserialize_block
    )
    try:
        cached_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        # Materialize the cache, or the first task to gather the blocks would bin them all serially.
        cached_blocks.count()
        yield BinnedRows(cached_blocks, edges, n_rows, grain, task_rows, block_rows)
    finally:
        blocks.unpersist()
