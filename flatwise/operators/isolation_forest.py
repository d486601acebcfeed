"""Multivariate outlier detection with an isolation forest (Liu, Ting and Zhou, ICDM 2008).

Anomalies take fewer random splits to isolate than normal rows. By design, each tree is fitted on
a few hundred sampled rows. Trees are fitted in parallel, and then every input row is scored.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pandas_udf,
    sequence,
    struct,
)

from flatwise.functions.columns import column, finite_or_null, deterministic_uniform
from flatwise.operators.impute import column_medians
from flatwise.operators.quantiles import column_quantiles
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import stage

register_pickle_by_value(__name__)

_TREE_SCHEMA = (
    "tree int, feature array<int>, cut array<double>, path_length array<double>"
)


def expected_path_length(n_rows: int) -> float:
    """Return the mean number of random splits needed to isolate one of `n_rows` rows."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def grow_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Grow one tree in a complete binary heap layout: node i has children 2i + 1 and 2i + 2.

    A node that cannot be split routes every row left, so all paths have the same number of steps.
    """
    n_internal = 2**depth - 1
    feature = np.zeros(n_internal, dtype=np.int32)
    threshold = np.full(n_internal, np.inf)
    path_length = np.zeros(n_internal + 1)

    stack = [(0, 0, points)]
    while stack:
        node, level, rows = stack.pop()
        candidate_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if level == depth or not candidate_features.size:
            leftmost_leaf = (node + 1) * 2 ** (depth - level) - 1
            path_length[leftmost_leaf - n_internal] = level + expected_path_length(
                len(rows)
            )
            continue
        feature[node] = candidate_features[rng.integers(candidate_features.size)]
        values = rows[:, feature[node]]
        fraction = rng.random()
        threshold[node] = (1 - fraction) * values.min() + fraction * values.max()
        right = values > threshold[node]
        stack += [
            (2 * node + 1, level + 1, rows[~right]),
            (2 * node + 2, level + 1, rows[right]),
        ]
    return {"feature": feature, "cut": threshold, "path_length": path_length}


def mean_path_length(
    trees: Sequence[dict[str, np.ndarray]], points: np.ndarray
) -> np.ndarray:
    """Return each row's mean path length across trees, traversing one level at a time."""
    values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for tree in trees:
        n_internal = len(tree["cut"])
        node = np.zeros(len(points), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (values[row_offsets + tree["feature"][node]] > tree["cut"][node])
            )
        total += tree["path_length"][node - n_internal]
    return total / len(trees)


def _grow_forest(
    points_df: DataFrame, n_rows: int, n_trees: int, sample_size: int, seed: int
) -> list[dict[str, np.ndarray]]:
    """Fit each tree on an executor, using its own uniform sample of (`id`, `point`) rows."""
    depth = max(math.ceil(math.log2(sample_size)), 1)

    def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates_pdf["tree"].iloc[0])
        sample = np.stack(
            candidates_pdf.nsmallest(sample_size, "draw")["point"].to_numpy()
        )
        tree = grow_tree(sample, depth, np.random.default_rng([seed, tree_id]))
        return pd.DataFrame([{"tree": tree_id, **tree}])

    # Trees sample from a shared pool, so only the pool is replicated once per tree.
    oversample_size = sample_size + 8 * math.sqrt(sample_size) + 16
    pool_size = min(n_rows, n_trees * oversample_size)
    trees_df = (
        points_df.where(deterministic_uniform("id", "pool", seed) < pool_size / n_rows)
        .withColumn("tree", explode(sequence(lit(0), lit(n_trees - 1))))
        .withColumn("draw", deterministic_uniform(struct("id", "tree"), "tree", seed))
        .where(col("draw") < oversample_size / pool_size)
        .repartition(
            min(n_trees, points_df.sparkSession.sparkContext.defaultParallelism), "tree"
        )
        .groupBy("tree")
        .applyInPandas(fit_tree, _TREE_SCHEMA)
    )
    return [
        {field: np.array(tree[field]) for field in ("feature", "cut", "path_length")}
        for tree in sorted(trees_df.collect())
    ]


def fit_anomaly_score(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> Column:
    """Fit a forest on `df` and return a score expression ranging from 0 to 1 (most anomalous).

    Missing values are median-imputed for the model only. With no numeric data, all rows score 0.5.
    """
    medians = column_medians(df, columns)
    n_rows = df.count()
    if not medians or n_rows < 2:
        return lit(0.5)
    sample_size = min(sample_size, n_rows)
    imputed_features = [
        coalesce(finite_or_null(column(name).cast("double")), lit(median))
        for name, median in medians.items()
    ]
    points_df = df.select(
        column(id_column).alias("id"), array(*imputed_features).alias("point")
    )
    trees = _grow_forest(points_df, n_rows, n_trees, sample_size, seed)

    @pandas_udf("double")
    def score(*features: pd.Series) -> pd.Series:
        path_lengths = mean_path_length(trees, np.column_stack(features))
        return pd.Series(np.exp2(-path_lengths / expected_path_length(sample_size)))

    return score(*imputed_features)


@dataclass(frozen=True)
class IsolationForestResult:
    """The original input rows with added `score` and `is_outlier` columns."""

    scored: DataFrame

    @property
    def kept(self) -> DataFrame:
        """The inlier rows with their original, unimputed values."""
        return self.scored.where("NOT is_outlier").drop("score", "is_outlier")


def detect_outliers(
    df: DataFrame,
    columns: Sequence[str],
    id_column: str,
    contamination: float = 0.05,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> IsolationForestResult:
    """Flag the most anomalous `contamination` fraction of rows, scored jointly on `columns`."""
    score = fit_anomaly_score(df, columns, id_column, n_trees, sample_size, seed)
    scored_df = stage(df.withColumn("score", score), "isolation-scores")
    (threshold,) = column_quantiles(scored_df, ["score"], [1 - contamination]).get(
        "score", [1.0]
    )
    return IsolationForestResult(
        scored_df.withColumn("is_outlier", col("score") > threshold)
    )
