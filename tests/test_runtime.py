"""Shared storage, concurrent submission, and the shape of physical plans."""

import re

import pytest
from pyspark import SparkContext

from flatwise.queries import (
    modelling,
    parsing,
    preprocessing,
    recipes,
    rows,
    statistics,
)
from flatwise.runtime import storage
from flatwise.runtime.parallel import run_concurrently, repartition_small_scan
from flatwise.runtime.session import session_settings
from tests.support import assert_rows_equal, get_physical_plan, to_tuples


def test_intermediate_results_go_to_the_configured_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    staged = storage.stage(spark.range(3), "numbers")
    assert staged.count() == 3
    assert all(configured in path for path in staged.inputFiles())


def test_only_a_single_machine_may_go_without_a_shared_folder(spark, monkeypatch):
    folders = [None]
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.left.unset")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: folders[-1])
    monkeypatch.setattr(
        SparkContext, "setCheckpointDir", lambda _, path: folders.append(path)
    )
    with monkeypatch.context() as on_cluster, pytest.raises(
        RuntimeError, match="share"
    ):
        on_cluster.setattr(spark.sparkContext, "master", "yarn")
        storage.shared_dir(spark)
    assert "flatwise-" in storage.shared_dir(spark)


def test_concurrent_actions_keep_their_order_job_group_and_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "side by side")
    try:
        counts = run_concurrently(spark, [spark.range(n).count for n in range(1, 5)])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert counts == [1, 2, 3, 4]
    assert context.statusTracker().getJobIdsForGroup("side by side")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_only_scans_that_leave_cores_idle_are_spread(spark, medium_tables):
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, cores)
    assert repartition_small_scan(wide) is wide
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        one_row_group = spark.read.parquet(f"{medium_tables}/raw_listings.parquet")
        busy = (
            repartition_small_scan(one_row_group)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
    assert busy == cores


def simulate_executor_loss(spark) -> None:
    """Forget all shuffle output and cached blocks, as when every executor is lost."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [preprocessing.encode_label, rows.duplicate_report, modelling.linear_svr],
    ids=lambda query: query.__name__,
)
def test_results_survive_the_loss_of_executor_state(
    spark, monkeypatch, medium_tables, query
):
    expected = to_tuples(query(spark, medium_tables))

    def then_lose_state(action):
        def run(*arguments):
            outcome = action(*arguments)
            simulate_executor_loss(spark)
            return outcome

        return run

    frame = type(spark.range(0))
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(frame, name, then_lose_state(getattr(frame, name)))
    result = query(spark, medium_tables)
    for _ in range(2):
        assert_rows_equal(result, expected)


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = get_physical_plan(rows.filter_range(spark, small_tables))
    assert "GreaterThanOrEqual(dientich_m2,30.0)" in plan
    assert "ReadSchema: struct<row_id:bigint,dientich_m2:double>" in plan
    plan = get_physical_plan(statistics.direction_premium_test(spark, small_tables))
    assert "GreaterThanOrEqual(gia,0.8)" in plan
    assert "ReadSchema: struct<gia:double,gia_m2:double,huongbancong:string>" in plan


@pytest.mark.parametrize(
    "query",
    [parsing.split_price_area, preprocessing.impute_median, recipes.clean_listings],
    ids=lambda query: query.__name__,
)
def test_rows_are_transformed_without_shuffle_join_or_python(
    spark, small_tables, query
):
    assert not re.findall(
        "Exchange|Join|Python|MapInArrow", get_physical_plan(query(spark, small_tables))
    )


def test_a_filter_does_not_parse_the_text_again(spark, small_tables):
    plan = get_physical_plan(parsing.impute_from_identity(spark, small_tables))
    (condition,) = re.findall("Condition : .*", plan)
    assert "regexp_extract" not in condition


def test_top_values_are_limited_before_they_are_ranked(spark, small_tables):
    assert "row_number(), 20, Partial" in get_physical_plan(
        statistics.top_values(spark, small_tables)
    )
