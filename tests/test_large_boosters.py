"""Tests that the training strategies for many rounds and rows match the baseline boosters."""

from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest

from flatwise.models import boosting, swept_residuals
from flatwise.models.boosting import BoosterParams, fit_boosters
from flatwise.models.fit_log import FitLog
from flatwise.models.tree_rows import NO_FOLD, binned
from flatwise.runtime import partners
from flatwise.runtime.storage import shared_dir
from tests.test_runtime import simulate_executor_loss
from tests.test_trees import X, Y, predictions, create_training_df

LARGE_BOOSTER = BoosterParams(
    12, 8, 0.3, row_share=0.7, column_share=0.7, l1=0.1, l2=1.0
)
HELD_OUT_FOLDS = (NO_FOLD, 1)


@pytest.fixture(scope="module")
def train(spark):
    return create_training_df(spark, X, Y, partitions=3)


@pytest.fixture(scope="module")
def plain(train):
    with binned(train) as rows:
        return fit_boosters(rows, LARGE_BOOSTER, 5, HELD_OUT_FOLDS)


def assert_equal_models(actual, expected):
    for actual_model, expected_model in zip(actual, expected, strict=True):
        assert actual_model.get("base") == expected_model.get("base")
        assert all(map(np.array_equal, actual_model.trees, expected_model.trees))


def test_bitset_traversal_matches_baseline_and_resumes_from_checkpoint(
    train, plain, monkeypatch, tmp_path
):
    monkeypatch.setattr(swept_residuals, "LEAST_ROWS", 1)
    monkeypatch.setattr(swept_residuals, "_ROWS_AT_ONCE", 70)
    monkeypatch.setattr(swept_residuals, "_COMBINATIONS", (300, 300))
    monkeypatch.setattr(boosting, "ROUNDS_PER_TASK", 5)
    monkeypatch.setattr(boosting, "_Residuals", None)
    with binned(train) as rows:
        for _ in range(2):
            log = FitLog(str(tmp_path), train, 5)
            assert_equal_models(
                fit_boosters(rows, LARGE_BOOSTER, 5, HELD_OUT_FOLDS, log), plain
            )
            max(tmp_path.rglob("*.arrow")).unlink()


@pytest.mark.parametrize("least_swept_rows", [1, 1000])
def test_multi_block_boosting_avoids_per_level_jobs_and_survives_executor_loss(
    spark, train, plain, monkeypatch, least_swept_rows
):
    task_counts = []

    def run_with_executor_loss(rdd, task_fn):
        task_counts.append(rdd.getNumPartitions())
        if len(task_counts) == 2:
            simulate_executor_loss(spark)
        return partners.run_as_partners(rdd, task_fn)

    monkeypatch.setattr(swept_residuals, "LEAST_ROWS", least_swept_rows)
    monkeypatch.setattr(partners, "MOST_PARTNERS", 2)
    monkeypatch.setattr(boosting, "ROUNDS_PER_TASK", 5)
    monkeypatch.setattr(boosting, "run_as_partners", run_with_executor_loss)
    monkeypatch.delattr(boosting, "splits_across_tasks")
    with binned(train, task_rows=100) as rows:
        assert_equal_models(fit_boosters(rows, LARGE_BOOSTER, 5, HELD_OUT_FOLDS), plain)
    assert task_counts == [2, 2, 2]
    assert not list(Path(urlsplit(shared_dir(spark)).path).glob("sums-*"))


def test_all_peer_tasks_restart_when_one_fails(spark, tmp_path):
    failure_marker = tmp_path / "failed"

    def run_task(number, all_reduce):
        total = all_reduce(np.full((2, 2), float(number)))
        if number == 2 and not failure_marker.exists():
            failure_marker.touch()
            raise InterruptedError
        return all_reduce(total * number).tolist()

    rdd = spark.sparkContext.parallelize([1, 2], 2)
    assert (
        partners.run_as_partners(rdd, run_task) == [[9, 9], [9, 9]]
        and failure_marker.exists()
    )


def test_no_peer_slots_when_shared_dir_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(partners, "shared_dir", lambda _: "unknown://store/shared")
    assert partners.get_peer_slots(spark) == 0
