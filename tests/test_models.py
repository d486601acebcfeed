"""Tests for regressors, tuning, persistence and explainability on data with a known signal."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import desc, expr

from flatwise.models import regressors, store, svr_solver
from flatwise.models.features import add_split, prepare_training_data
from flatwise.models.svr import LinearSVRModel
from flatwise.models.svr_solver import SVRProblem, solve
from flatwise.plans.training import train_on_matrix
from flatwise.runtime.storage import stage
from flatwise.settings import BOOSTED_TREES, ENSEMBLE, RANDOM_FOREST, SVR
from tests.brute_force import reference_svr_minimum, svr_objective
from tests.support import assert_rows_equal, to_tuples

MODEL_NAMES = {RANDOM_FOREST, BOOSTED_TREES, SVR, ENSEMBLE}
SMALL_PARAMS = {
    RANDOM_FOREST: {"trees": 30, "depth": 5, "features": "all"},
    BOOSTED_TREES: {"rounds": 4, "depth": 3, "rate": 0.6},
    SVR: {"c": 1.0, "epsilon": 0.01},
}


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic data with one strong predictor, one weak one and uninformative features."""
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {
            "id": np.arange(1500) * 10**12,
            "strong.one": rng.uniform(30, 110, 1500),
            "weak": rng.random(1500) < 0.3,
            "noise": rng.integers(9, size=1500),
            "same": 1.0,
        }
    )
    pdf["y"] = 0.02 * pdf["strong.one"] + 0.3 * pdf.weak + rng.normal(0, 0.05, 1500)
    pdf.loc[0, "y"], pdf.loc[1, "strong.one"] = np.nan, np.inf
    return spark.createDataFrame(pdf)


@pytest.fixture(scope="module")
def data(planted):
    return prepare_training_data(planted, "id", "y", ["strong.one"])


@pytest.fixture(scope="module")
def fitted(data):
    return regressors.fit_families(data.train, SMALL_PARAMS)


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    ids = spark.range(500)
    baseline = to_tuples(add_split(ids, "id"))
    assert_rows_equal(add_split(ids.orderBy(desc("id")).repartition(3), "id"), baseline)
    assert to_tuples(add_split(ids, "id", seed=1)) != baseline


def test_training_requires_label_and_valid_rows(planted, data):
    assert data.n_train + data.n_test == 1498
    assert data.features == ["strong.one", "weak", "noise", "same"]
    with pytest.raises(ValueError, match="price"):
        prepare_training_data(planted, "id", "price")
    with pytest.raises(ValueError, match="no usable"):
        prepare_training_data(planted.where("id = 0"), "id", "y")


def test_predictions_are_independent_of_test_labels_and_partitioning(
    planted, data, fitted
):
    perturbed_df = add_split(planted, "id").withColumn(
        "y", expr("y + if(split = 'test', 99, 0)")
    )
    perturbed_data = prepare_training_data(
        perturbed_df.drop("split").repartition(5), "id", "y", ["strong.one"]
    )
    refitted = regressors.fit_families(perturbed_data.train, SMALL_PARAMS)
    vectors = data.vectorize(data.rows)
    before, after = (
        regressors.predict(vectors, models.values()).select("id", *models)
        for models in (fitted, refitted)
    )
    assert_rows_equal(after, to_tuples(before))


@pytest.mark.parametrize(
    "kind", ["heavy tails", "no noise", "few rows", "far from zero"]
)
def test_svr_converges_to_reference_minimum(spark, kind):
    rng = np.random.default_rng(9)
    n = 12 if kind == "few rows" else 600
    a, b = rng.random(n), rng.integers(80, size=n)
    x = np.column_stack([a, b, a + b, np.arange(n) == 3, np.zeros(n)])
    noise = 0 if kind == "no noise" else 0.2 * rng.standard_t(1.5, n)
    y = 2 * a + 0.01 * b + noise + (1e4 if kind == "far from zero" else 0)
    fold = np.arange(n) % 3
    df = spark.createDataFrame(
        pd.DataFrame({"x": x.tolist(), "label": y, "fold": fold})
    )

    problems = [
        SVRProblem(c, eps, held_out)
        for c in (0.01, 10)
        for eps in (0, 0.1)
        for held_out in (-1, 1)
    ]
    solutions = solve(
        df.coalesce(2).withColumn("features", array_to_vector("x")), problems
    )
    for problem, solution in zip(problems, solutions):
        train_xy = (x[fold != problem.held_out], y[fold != problem.held_out])
        params = (problem.c, problem.epsilon)
        expected = svr_objective(
            *train_xy, solution.weights, solution.intercept, *params
        )
        assert solution.objective == pytest.approx(expected)
        assert solution.objective <= 1.002 * reference_svr_minimum(*train_xy, *params)


def test_svr_two_stage_aggregation_matches_single_stage(data, monkeypatch):
    problems = [SVRProblem(c=1.0, epsilon=0.01)]
    (single_stage,) = solve(data.train, problems)
    monkeypatch.setattr(svr_solver, "FINAL_SUMS", 2)
    (two_stage,) = solve(data.train.repartition(5), problems)
    assert two_stage.weights == pytest.approx(single_stage.weights, abs=1e-9)


def test_svr_does_not_stop_early_on_label_outliers(spark):
    label_sql = "if(id < 3, 6e6, id / 150) AS label"
    df = spark.range(0, 300, 1, 1).selectExpr("array(id / 300) AS x", label_sql)
    (solution,) = solve(
        df.withColumn("features", array_to_vector("x")), [SVRProblem(1.0, 0.01)]
    )
    assert (*solution.weights, solution.intercept) == pytest.approx((2, 0), abs=0.03)


def test_svr_raises_if_not_converged(data, monkeypatch):
    monkeypatch.setattr(svr_solver, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="converge"):
        solve(data.train, [SVRProblem()])


def test_store_overwrites_by_name_and_rejects_unknown_or_invalid_names(
    spark, tmp_path, data, fitted
):
    for name in (ENSEMBLE, SVR):
        store.save_model(
            spark,
            store.build_pipeline_model(data, fitted[name]),
            str(tmp_path),
            "current",
        )
    assert isinstance(
        store.load_model(spark, str(tmp_path), "current").stages[2], LinearSVRModel
    )
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, str(tmp_path), "never_saved")
    with pytest.raises(ValueError, match="name"):
        store.save_model(spark, data.scaler, str(tmp_path), "..")
