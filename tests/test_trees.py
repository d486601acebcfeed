"""Test random forests and gradient boosting against hand-computed values and exhaustive search."""

import tracemalloc
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr, xxhash64

from flatwise.models import boosting, forests, tree_growth, tree_rows, tree_samples
from flatwise.models.boosting import BoosterParams, fit_boosters
from flatwise.models.forests import Forest, grow_forest
from flatwise.models.tree_rows import NO_FOLD, TASK_ROWS, binned
from flatwise.models.tree_samples import TreeSample
from flatwise.runtime import working_set
from flatwise.runtime.storage import shared_dir
from tests.test_runtime import simulate_executor_loss

RNG = np.random.default_rng(3)
X = RNG.integers([2, 5, 20, 1], size=(300, 4)).astype(float)
Y = X[:, 0] * X[:, 1] + np.sin(X[:, 2]) + RNG.normal(0, 0.2, 300)
FOLDS = np.arange(300) % 3


def create_training_df(spark, x, y, partitions=2):
    pdf = pd.DataFrame(
        {"id": range(len(y)), "x": x.tolist(), "label": y, "fold": FOLDS[: len(y)]}
    )
    derived_columns = {"features": array_to_vector("x"), "row_key": xxhash64("id")}
    return spark.createDataFrame(pdf).withColumns(derived_columns).coalesce(partitions)


def predictions(model, train_df):
    rows = model.transform(train_df).select("id", model.get("output")).collect()
    return [prediction for _, prediction in sorted(rows)]


def collect_tree_nodes(spark, model):
    """Return all nodes with their splits and sums, sorted to be independent of growth order."""
    return sorted(model.node_table(spark, "abcd").collect())


def predict_with_exhaustive_tree(node_mask, train_mask, target, params, depth):
    """Return boosting updates for `node_mask` rows using exhaustive split search on `train_mask`."""

    def compute_leaf_stats(mask):
        total = target[mask & train_mask].sum()
        return (
            np.sign(total) * max(abs(total) - params.l1, 0),
            (mask & train_mask).sum() + params.l2,
        )

    def score(*masks):
        return sum(
            gradient**2 / hessian
            for gradient, hessian in map(compute_leaf_stats, masks)
        )

    splits = [
        (node_mask & (x <= threshold), node_mask & (x > threshold))
        for x in X.T
        for threshold in np.unique(x)
    ]
    valid_splits = [
        split for split in splits if all((mask & train_mask).any() for mask in split)
    ]
    best_split = max(valid_splits, key=lambda split: score(*split), default=None)
    if depth and best_split and score(*best_split) > score(node_mask):
        return sum(
            predict_with_exhaustive_tree(mask, train_mask, target, params, depth - 1)
            for mask in best_split
        )
    return node_mask * params.rate * np.divide(*compute_leaf_stats(node_mask))


def test_bin_edges_use_all_rows_and_allow_splits_on_rare_values(spark):
    n = 32_000
    # Features: an indicator for the last three rows, the ID, a constant, and the ID capped at 40.
    features_expr = (
        f"cast(array(int(id >= {n - 3}), id, 7, least(id, 40)) AS array<double>) AS x"
    )
    train_df = spark.range(n, numPartitions=2).selectExpr(
        features_expr, "id AS row_key"
    )
    train_df = train_df.withColumns(
        {"features": array_to_vector("x"), "label": col("x")[0]}
    )
    with binned(train_df) as rows:
        expected = [[0.5], [1000 * i - 0.5 for i in range(1, 32)], [], [39.5]]
        assert [edges.tolist() for edges in rows.edges] == expected
        (model,) = fit_boosters(rows, BoosterParams(rounds=1, depth=1), seed=0)
    root = model.trees.roots[0]
    assert (model.trees.feature[root], model.trees.threshold[root]) == (0, 0.5)


def test_l2_shrinks_leaf_values_and_l1_zeroes_them(spark):
    # The residuals of the three groups sum to -12, 2 and 10.
    x = np.repeat([[0.0], [1.0], [2.0]], 2, axis=0)
    y = np.repeat([4.0, 11.0, 15.0], 2)
    train_df = create_training_df(spark, x, y)
    expected = {
        BoosterParams(rounds=1, rate=1.0): [4, 11, 15],
        BoosterParams(rounds=2, rate=0.5): [5.5, 10.75, 13.75],
        BoosterParams(rounds=1, rate=1.0, depth=1, l2=2.0): [
            10 - 12 / 4,
            10 + 12 / 6,
            10 + 12 / 6,
        ],
        BoosterParams(rounds=1, rate=1.0, l1=2.0): [10 - 10 / 2, 10, 10 + 8 / 2],
        BoosterParams(rounds=1, rate=1.0, l1=12.0): [10, 10, 10],
    }
    with binned(train_df) as rows:
        models = [fit_boosters(rows, params, seed=0)[0] for params in expected]
    for model, expected_by_group in zip(models, expected.values()):
        assert predictions(model, train_df) == pytest.approx(
            np.repeat(expected_by_group, 2)
        )


@pytest.mark.parametrize("task_rows, n_passes", [(150, 7 * 2 + 3), (TASK_ROWS, 0)])
def test_boosters_share_passes_and_match_exhaustive_search_despite_executor_loss(
    spark, monkeypatch, task_rows, n_passes
):
    passes = []

    def find_splits_with_executor_loss(*args):
        passes.append(len(passes))
        if len(passes) % 5 == 0:
            simulate_executor_loss(spark)
        return tree_growth.splits_across_tasks(*args)

    monkeypatch.setattr(boosting, "splits_across_tasks", find_splits_with_executor_loss)
    monkeypatch.setattr(boosting, "ROUNDS_PER_TASK", 1)
    monkeypatch.setattr(working_set, "STEPS_PER_CHECKPOINT", 3)
    checkpoint_dir = Path(urlsplit(shared_dir(spark)).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    param_grid = [BoosterParams(7, 2, 0.3, l1=0.5, l2=4.0), BoosterParams(3, 1, 0.8)]
    folds = (NO_FOLD, 1)
    fit_configs = [(params, fold) for params in param_grid for fold in folds]
    train_df = create_training_df(spark, X, Y)
    with binned(train_df, task_rows) as rows:
        models = [
            model
            for params in param_grid
            for model in fit_boosters(rows, params, 0, folds)
        ]
    assert len(passes) == n_passes
    assert set(checkpoint_dir.glob("rdd-*")) == initial_checkpoints

    for model, (params, fold) in zip(models, fit_configs):
        train_mask = FOLDS != fold
        expected = np.full(len(Y), Y[train_mask].mean())
        for _ in range(params.rounds):
            expected += predict_with_exhaustive_tree(
                np.isfinite(Y), train_mask, Y - expected, params, params.depth
            )
        assert np.array(predictions(model, train_df))[train_mask] == pytest.approx(
            expected[train_mask]
        )


def test_booster_is_independent_of_partitioning(spark, monkeypatch):
    params = BoosterParams(3, 4, 0.5, row_share=0.7, column_share=0.5, l1=0.1, l2=1.0)
    with binned(create_training_df(spark, X, Y)) as rows:
        (single_task_model,) = fit_boosters(rows, params, seed=5)
    monkeypatch.setattr(tree_growth, "CELLS_PER_REDUCER", 200)
    with binned(create_training_df(spark, X, Y, partitions=3), task_rows=100) as rows:
        _, distributed_model = fit_boosters(rows, params, seed=5, held_out=(0, NO_FOLD))
    assert collect_tree_nodes(spark, distributed_model) == collect_tree_nodes(
        spark, single_task_model
    )
    trees = single_task_model.trees
    assert trees.n_rows[trees.roots] == pytest.approx([0.7 * len(Y)] * 3, rel=0.12)
    is_split = np.isfinite(trees.threshold)
    assert all(
        len(set(trees.feature[is_split & (trees.tree == tree)])) <= 2
        for tree in range(3)
    )


def test_histogram_subtraction_scans_only_smaller_sibling_and_is_exact():
    bins = X.astype(np.uint8)
    target = np.rint(Y * 1024)
    n_bins = np.array([2, 5, 20, 1])
    sample = TreeSample(
        bins, n_bins, np.arange(300), np.zeros(300), np.ones(300), target
    )
    tree_params = tree_growth.TreeParams(n_bins, depth=5, n_tried=4)
    rows_read = []

    def find_splits(step):
        splits = tree_growth.splits_in_task(tree_params, sample, step)
        rows_read.append(np.isin(sample.node, step.counted).sum())
        return splits

    root = tree_growth.FrontierNodes(*np.zeros((3, 1), np.uint64))
    trees, _ = tree_growth.grow_trees(tree_params, root, find_splits)
    assert len(rows_read) == 5 and rows_read[0] == 300 and max(rows_read[1:]) <= 150
    sample.descend(trees.routes)
    is_leaf = np.isinf(trees.threshold)
    assert np.array_equal(np.bincount(sample.node)[is_leaf], trees.n_rows[is_leaf])
    assert np.array_equal(
        np.bincount(sample.node, target)[is_leaf], trees.target_sum[is_leaf]
    )


@pytest.mark.parametrize("n_rows", [1, 3])
def test_models_trained_on_identical_rows_predict_their_label(spark, n_rows):
    train_df = create_training_df(spark, np.ones((n_rows, 2)), np.full(n_rows, 1.1))
    with binned(train_df) as rows:
        models = [
            grow_forest(rows, Forest(9), seed=0),
            *fit_boosters(rows, BoosterParams(2), seed=0),
        ]
    for model in models:
        assert predictions(model, train_df) == pytest.approx([1.1] * n_rows, rel=1e-12)


@pytest.fixture(scope="module")
def forest(spark):
    with binned(create_training_df(spark, X, Y)) as rows:
        return grow_forest(rows, Forest(12, None, min_split=25, min_leaf=3), seed=1)


def test_forest_respects_min_split_and_min_leaf(forest):
    trees = forest.trees
    is_split = np.isfinite(trees.threshold)
    assert trees.n_rows[is_split].min() == 25 and trees.n_rows.min() == 3
    n_child_rows = (
        trees.n_rows[trees.left[is_split]] + trees.n_rows[trees.left[is_split] + 1]
    )
    assert np.array_equal(n_child_rows, trees.n_rows[is_split])
    assert len(set(trees.target_sum[trees.roots])) == 12
    assert trees.n_rows[trees.roots].mean() == pytest.approx(len(Y), rel=0.06)


def test_forest_averages_tree_predictions(spark, forest):
    trees = forest.trees

    def predict_tree(node, x):
        while np.isfinite(trees.threshold[node]):
            node = trees.left[node] + (x[trees.feature[node]] > trees.threshold[node])
        return trees.value[node]

    expected = [np.mean([predict_tree(root, x) for root in trees.roots]) for x in X]
    assert predictions(forest, create_training_df(spark, X, Y)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("task_rows", [1, 60])
def test_forest_is_independent_of_partitioning(spark, forest, monkeypatch, task_rows):
    monkeypatch.setattr(forests, "BATCH_ENTRIES", 1000)
    monkeypatch.setattr(forests, "GROUP_ROWS", 100)
    monkeypatch.setattr(tree_growth, "MAX_CELLS", 250)
    monkeypatch.setattr(tree_growth, "CELLS_PER_REDUCER", 400)
    with binned(create_training_df(spark, X, Y, partitions=3), task_rows) as rows:
        distributed_forest = grow_forest(
            rows, Forest(12, None, min_split=25, min_leaf=3), seed=1
        )
    assert collect_tree_nodes(spark, distributed_forest) == collect_tree_nodes(
        spark, forest
    )


def test_deep_distributed_forest_collects_only_nodes_to_driver(spark, monkeypatch):
    monkeypatch.setattr(tree_rows, "BLOCK_CELLS", 10_000)
    features_expr = (
        "transform(sequence(1, 20), n -> double(pmod(xxhash64(id, n), 32))) AS x"
    )
    train_df = spark.range(16_000, numPartitions=32).selectExpr(
        features_expr, "xxhash64(id) AS row_key"
    )
    train_df = train_df.withColumns(
        {"features": array_to_vector("x"), "label": expr("sin(row_key)")}
    )
    spark_conf = spark.sparkContext._jsc.sc().conf()
    # The histograms for one tree level would be several hundred times larger than this limit.
    spark_conf.set("spark.driver.maxResultSize", "2m")
    try:
        with binned(train_df, task_rows=500) as rows:
            assert rows.blocks.getNumPartitions() == 32
            trees = grow_forest(
                rows, Forest(2, 20, min_leaf=2, features="all"), seed=0
            ).trees
    finally:
        spark_conf.remove("spark.driver.maxResultSize")
    assert trees.depth.max() == 20 and len(trees.depth) > 2000


def test_histogram_pass_is_exact_and_peak_memory_is_under_twice_block_size(monkeypatch):
    n = 100_000
    n_bins = np.array([32, 32, 13, 9, 5, 1, *[2] * 24])
    rng = np.random.default_rng(4)
    bins = rng.integers(n_bins, size=(n, len(n_bins))).astype(np.uint8)
    sample_arrays = (
        np.arange(n),
        *rng.integers(3, size=(2, n)),
        np.rint(rng.normal(0, 99, n)),
    )
    tracemalloc.start()
    sample = TreeSample(bins, n_bins, *sample_arrays)
    bytewise_histograms = sample.count(np.array([0, 2]), 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * bins.nbytes
    monkeypatch.setattr(tree_samples, "LEAST_PAIRS_BY_BYTE", 2 * n)
    assert np.array_equal(bytewise_histograms, sample.count(np.array([0, 2]), 3))


def test_multi_block_booster_materializes_rows_once_per_round(spark, monkeypatch):
    params = BoosterParams(2, 4, 0.5, row_share=0.7)
    folds = (0, 1)
    with binned(create_training_df(spark, X, Y)) as rows:
        expected = [
            collect_tree_nodes(spark, model)
            for model in fit_boosters(rows, params, 5, folds)
        ]
    original_read = working_set.WorkingSet.read
    read_calls = []

    def spy_read(samples, job):
        read_calls.append(job)
        return original_read(samples, job)

    monkeypatch.setattr(working_set.WorkingSet, "read", spy_read)
    monkeypatch.setattr(boosting, "SWEEP_START_ROWS", 0)
    with binned(create_training_df(spark, X, Y), task_rows=150) as rows:
        actual = [
            collect_tree_nodes(spark, model)
            for model in fit_boosters(rows, params, 5, folds)
        ]
    assert len(read_calls) == params.rounds and actual == expected


def test_booster_skips_per_level_jobs_when_rows_fit_one_block(spark, monkeypatch):
    monkeypatch.setattr(tree_rows, "TASK_ROWS", 100)
    params = BoosterParams(2, 3, row_share=0.7)
    train_df = create_training_df(spark, X, Y, partitions=3)
    with monkeypatch.context() as patch, binned(train_df) as rows:
        patch.delattr(boosting, "splits_across_tasks")
        assert rows.blocks.getNumPartitions() > 1
        (single_task_model,) = fit_boosters(rows, params, seed=5)
    monkeypatch.setattr(tree_rows, "BLOCK_CELLS", X.size - 1)
    with binned(train_df) as rows:
        assert not rows.fit_one_task
        (distributed_model,) = fit_boosters(rows, params, seed=5)
    assert collect_tree_nodes(spark, single_task_model) == collect_tree_nodes(
        spark, distributed_model
    )


def test_forest_skips_per_level_jobs_when_rows_fit_one_block(
    spark, forest, monkeypatch
):
    monkeypatch.setattr(tree_rows, "TASK_ROWS", 100)
    monkeypatch.setattr(forests, "GROUP_ROWS", 100)
    monkeypatch.delattr(forests, "splits_across_tasks")
    with binned(create_training_df(spark, X, Y, partitions=3)) as rows:
        assert rows.blocks.getNumPartitions() > 1
        actual_forest = grow_forest(
            rows, Forest(12, None, min_split=25, min_leaf=3), seed=1
        )
    assert collect_tree_nodes(spark, actual_forest) == collect_tree_nodes(spark, forest)


def test_boosting_level_passes_omit_keys_and_folds_and_initialize_blocks_once(
    spark, monkeypatch
):
    n_initialized = spark.sparkContext.accumulator(0)
    original_by_task = boosting._by_task
    key_and_fold_omitted = []

    def spy_by_task(rows):
        return original_by_task(rows).map(lambda block: n_initialized.add(1) or block)

    def spy_splits_across_tasks(tree_params, samples, step):
        splits = tree_growth.splits_across_tasks(tree_params, samples, step)
        key_and_fold_omitted.extend(
            samples.objects.map(
                lambda sample: sample.key is sample.fold is None
            ).collect()
        )
        return splits

    monkeypatch.setattr(boosting, "_by_task", spy_by_task)
    monkeypatch.setattr(boosting, "splits_across_tasks", spy_splits_across_tasks)
    with binned(create_training_df(spark, X, Y), task_rows=150) as rows:
        fit_boosters(rows, BoosterParams(1, 2, row_share=0.7), seed=5)
    assert key_and_fold_omitted == [True] * 4 and n_initialized.value == 2


def test_shallow_multi_block_forest_does_not_shuffle_rows(spark, monkeypatch):
    params = Forest(5, 4, min_split=15, min_leaf=4)
    train_df = create_training_df(spark, X, Y, 3)
    with binned(train_df) as rows:
        expected = collect_tree_nodes(
            spark, grow_forest(rows, params, seed=1, held_out=2)
        )
    monkeypatch.delattr(forests, "_finish")
    with binned(train_df, task_rows=100) as rows:
        assert (
            collect_tree_nodes(spark, grow_forest(rows, params, seed=1, held_out=2))
            == expected
        )
