"""Test that interrupted training resumes from checkpoints only for the same data and settings."""

import json
from dataclasses import replace

import numpy as np
import pytest

from flatwise.models import boosting
from flatwise.models.boosting import BoosterParams, fit_boosters
from flatwise.models.fit_log import FitLog, BoostingCheckpoint
from flatwise.models.regressors import ModelTrainer
from flatwise.models.store import BEST_OVERALL, MANIFEST, load_model
from flatwise.models.tree_rows import TASK_ROWS, binned
from flatwise.plans.training import (
    rank_candidates,
    retrain_and_compare,
    split_model_table,
    tune_and_compare,
)
from flatwise.queries.tables import read
from flatwise.settings import (
    BOOSTED_TREES,
    ENSEMBLE,
    RANDOM_FOREST,
    SVR,
    TrainingSettings,
)
from tests.support import assert_rows_equal, to_tuples

SEARCH_SPACES = {
    RANDOM_FOREST: {"trees": (3,), "depth": (1, 2), "features": ("all",)},
    BOOSTED_TREES: {"rounds": (2, 4), "depth": (1,), "rate": (0.5,)},
    SVR: {"c": (0.01, 0.1), "epsilon": (0.1,)},
}


def only(family):
    return TrainingSettings(
        spaces={family: SEARCH_SPACES[family]}, candidates=2, folds=2
    )


@pytest.fixture(scope="module")
def data(spark, small_tables):
    return split_model_table(read(spark, small_tables, "model_rows"), "sample_id")


@pytest.fixture
def saved_rounds(monkeypatch):
    """Record the tree count per checkpoint file and interrupt the third write, recorded as None."""
    tree_counts = []
    original_append = BoostingCheckpoint.append

    def append_or_interrupt(checkpoint, trees):
        tree_counts.append(None if len(tree_counts) == 2 else len(trees.roots))
        if tree_counts[-1] is None:
            raise InterruptedError
        original_append(checkpoint, trees)

    monkeypatch.setattr(BoostingCheckpoint, "append", append_or_interrupt)
    monkeypatch.setattr(boosting, "ROUNDS_PER_TASK", 2)
    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 2)
    return tree_counts


@pytest.fixture
def fitted_families(monkeypatch):
    families = []
    original_models = ModelTrainer.models

    def models_spy(trainer, family, fits):
        families.append(family)
        return original_models(trainer, family, fits)

    monkeypatch.setattr(ModelTrainer, "models", models_spy)
    return families


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 300])
def test_booster_resumes_from_checkpoint(data, tmp_path, saved_rounds, task_rows):
    params = BoosterParams(
        rounds=7, depth=2, rate=0.3, row_share=0.7, column_share=0.7, l1=0.1, l2=1.0
    )
    with binned(data.train.repartition(2), task_rows) as rows:
        (uninterrupted,) = fit_boosters(rows, params, 1)
        with pytest.raises(InterruptedError):
            fit_boosters(rows, params, 1, log=FitLog(str(tmp_path), data.train, 1))
        (resumed,) = fit_boosters(
            rows, params, 1, log=FitLog(str(tmp_path), data.train, 1)
        )
    assert saved_rounds == [2, 2, None, 2, 1]
    assert all(map(np.array_equal, resumed.trees, uninterrupted.trees))


def test_rerun_does_not_refit_or_rewrite_best_models(data, tmp_path, fitted_families):
    settings = TrainingSettings(spaces=SEARCH_SPACES, candidates=2, folds=2)
    initial_metrics = to_tuples(tune_and_compare(data, settings, str(tmp_path)).metrics)
    assert set(fitted_families) == set(SEARCH_SPACES) and not list(
        tmp_path.rglob("*.arrow")
    )
    mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "models").rglob("*")
    }
    fitted_families.clear()
    assert_rows_equal(
        tune_and_compare(data, settings, str(tmp_path)).metrics, initial_metrics
    )
    assert not fitted_families
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "models").rglob("*")
    }


def test_retraining_fits_only_models_whose_data_or_settings_changed(
    spark, small_tables, data, tmp_path, fitted_families
):
    base_params = {
        RANDOM_FOREST: {"trees": 3, "depth": 3},
        BOOSTED_TREES: {"rounds": 3, "rate": 0.4},
    }
    new_params = {**base_params, BOOSTED_TREES: {"rounds": 4, "rate": 0.4}}
    subset_df = read(spark, small_tables, "model_rows").filter("sample_id % 7 > 0")
    runs = [
        (data, base_params, [BOOSTED_TREES, RANDOM_FOREST, SVR]),
        (data, new_params, [BOOSTED_TREES]),
        (
            split_model_table(subset_df, "sample_id"),
            new_params,
            [BOOSTED_TREES, RANDOM_FOREST, SVR],
        ),
    ]
    for dataset, params, expected_families in runs:
        fitted_families.clear()
        comparison = retrain_and_compare(dataset, str(tmp_path), params)
        assert sorted(fitted_families) == expected_families
        rmse_by_model = dict(
            comparison.metrics.select("model_name", "rmse_test").collect()
        )
        for name, expected_rmse in (
            (ENSEMBLE, rmse_by_model[ENSEMBLE]),
            (BEST_OVERALL, min(rmse_by_model.values())),
        ):
            predictions = load_model(spark, f"{tmp_path}/models", name).transform(
                dataset.test_rows
            )
            (rmse,) = predictions.selectExpr(
                "sqrt(avg(pow(gia - prediction, 2)))"
            ).first()
            assert rmse == pytest.approx(expected_rmse)
    manifest = json.loads((tmp_path / "models" / BOOSTED_TREES / MANIFEST).read_text())
    assert manifest["input"]["n_rows"] == dataset.n_train
    assert (
        manifest["settings"][BOOSTED_TREES].items()
        >= {"rounds": 4, "depth": 6, "l2": 10}.items()
    )


def test_candidates_are_ranked_and_saved_best_models_reproduce_test_rmse(
    spark, data, tmp_path
):
    settings = TrainingSettings(spaces=SEARCH_SPACES, candidates=2, folds=2)
    ranking = rank_candidates(data, settings, str(tmp_path)).orderBy("place").collect()
    for family in SEARCH_SPACES:
        first, second = (row for row in ranking if row.model_name == family)
        assert (first.place, second.place, second.rmse_test) == (1, 2, None)
        assert first.mean_rmse <= second.mean_rmse
        assert first.n_rows == data.n_train + data.n_test
        predictions = load_model(spark, f"{tmp_path}/models", family).transform(
            data.test_rows
        )
        (rmse,) = predictions.selectExpr("sqrt(avg(pow(gia - prediction, 2)))").first()
        assert first.rmse_test == pytest.approx(rmse)
