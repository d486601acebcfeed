"""Compare forests kept on shared storage with in-memory forests."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from flatwise.models import forests, stored_forests
from flatwise.models.forests import Forest, grow_forest, grow_forests
from flatwise.models.store import load_model, save_model
from flatwise.models.tree_rows import binned
from flatwise.runtime import task_files
from flatwise.runtime.session import session_settings
from flatwise.runtime.storage import shared_dir
from flatwise.settings import RANDOM_FOREST
from tests.test_trees import X, Y, collect_tree_nodes, predictions, create_training_df

DEEP_FOREST = Forest(6, None, min_split=5, min_leaf=2)


@pytest.fixture(scope="module")
def train(spark):
    return create_training_df(spark, X, Y)


@pytest.fixture(scope="module")
def held(train):
    with binned(train) as rows:
        return grow_forest(rows, DEEP_FOREST, seed=1)


def test_unlimited_depth_forest_is_not_collected_to_driver(spark, tmp_path):
    features_sql = (
        "transform(sequence(1, 4), n -> double(pmod(xxhash64(id, n), 32))) AS x"
    )
    train = spark.range(8000, numPartitions=2).selectExpr(
        "id", features_sql, "xxhash64(id) AS row_key"
    )
    train = train.withColumns(
        {"features": array_to_vector("x"), "label": expr("sin(row_key)")}
    )
    spark_conf = spark.sparkContext._jsc.sc().conf()
    # The nodes total about 40 MB, so collecting them would exceed this limit.
    spark_conf.set("spark.driver.maxResultSize", "1m")
    try:
        with binned(train) as rows:
            model = grow_forest(rows, Forest(70, None, features="all"), seed=0)
        save_model(spark, model, str(tmp_path), "deep")
        loaded = load_model(spark, str(tmp_path), "deep")
        assert predictions(loaded, train) == predictions(model, train)
        assert loaded.transform(train).corr("label", RANDOM_FOREST) > 0.9
        importances = loaded.importances(4)
    finally:
        spark_conf.remove("spark.driver.maxResultSize")
    trees = model.trees
    assert importances == pytest.approx(
        np.bincount(trees.feature, trees.gain) / trees.gain.sum()
    )


@pytest.mark.parametrize("task_rows", [None, 100])
def test_stored_forest_matches_in_memory_forest(
    spark, train, held, monkeypatch, task_rows
):
    monkeypatch.setattr(forests, "FETCHED_NODES", 0)
    monkeypatch.setattr(forests, "GROUP_ROWS", 200)
    monkeypatch.setattr(stored_forests, "CELLS_PER_READING", 250)
    with binned(train, task_rows) as rows:
        stored = grow_forest(rows, DEEP_FOREST, seed=1)
    assert isinstance(stored, stored_forests.StoredForest)
    assert collect_tree_nodes(spark, stored) == collect_tree_nodes(spark, held)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        assert predictions(stored, train) == predictions(held, train)
    assert np.array_equal(stored.scorer()(X, {}), held.scorer()(X, {}))
    assert train.filter(stored.longest_path() != held.longest_path()).isEmpty()
    assert stored.importances(4) == pytest.approx(held.importances(4))


def test_forest_falls_back_to_memory_when_tasks_cannot_write(train, held, monkeypatch):
    monkeypatch.setattr(forests, "FETCHED_NODES", 0)
    monkeypatch.setattr(task_files, "scratch_path", lambda *_: "unknown://store/forest")
    with binned(train) as rows, pytest.warns(UserWarning, match="stays in memory"):
        model = grow_forest(rows, DEEP_FOREST, seed=1)
    assert predictions(model, train) == predictions(held, train)


@pytest.mark.parametrize("task_rows, fetched_nodes", [(None, 1 << 20), (100, 0)])
def test_forests_with_shared_nodes_match_independent_fits(
    spark, train, monkeypatch, tmp_path, task_rows, fetched_nodes
):
    configs = [Forest(2, None, min_split=30), Forest(4, 1), Forest(3, 5, min_split=4)]
    with binned(train) as rows:
        independent = [
            grow_forest(rows, config, seed=1, held_out=0) for config in configs
        ]
    monkeypatch.setattr(forests, "FETCHED_NODES", fetched_nodes)
    with binned(train, task_rows) as rows:
        shared = grow_forests(rows, configs, seed=1, held_out=0)
    save_model(spark, shared[0], str(tmp_path), "cut")
    for actual, expected in zip(
        [*shared, load_model(spark, str(tmp_path), "cut")], 2 * independent
    ):
        assert collect_tree_nodes(spark, actual) == collect_tree_nodes(spark, expected)
        assert np.array_equal(actual.scorer()(X, {}), expected.scorer()(X, {}))
        assert actual.importances(4) == pytest.approx(expected.importances(4))
