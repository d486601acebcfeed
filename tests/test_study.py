"""End-to-end tests for the study, from input files to saved models and scoring new listings."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flatwise.__main__ import main
from flatwise.functions.prices import TY
from flatwise.models.store import load_model
from flatwise.operators.extract import extract_listing_fields
from flatwise.plans.exploration import prepare_report_tables
from flatwise.queries import feed, modelling, recipes_sql
from flatwise.queries import sql_fragments as sql
from flatwise.runtime.session import session_settings
from flatwise.settings import RANDOM_FOREST, SVR, StudySettings
from flatwise.streaming.views import price_estimates
from tests.brute_force import rmse
from tests.support import assert_rows_equal, run_duckdb

TINY_SEARCH = {
    "spaces": {
        "RandomForest": {"trees": [10], "depth": [4, 5], "features": ["all"]},
        "BoostedTrees": {"rounds": [3], "depth": [2, 3], "rate": [0.6]},
        "SVR": {"c": [0.1, 1], "epsilon": [0.1]},
    },
    "folds": 2,
}


def read_csv_output(path: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, path.glob("*.csv")), ignore_index=True)


@pytest.mark.parametrize(
    "query", [modelling.score_new_listings, feed.stream_score_listings]
)
def test_predictions_for_new_crawls_outperform_mean_baseline(
    spark, small_tables, query
):
    select_exprs = (
        f"{sql.price('gia')} AS asked, {sql.parse_number('dientich')} AS area"
    )
    crawls_sql = f"SELECT DISTINCT crawl_id, {select_exprs} FROM listing_feed"
    crawls = run_duckdb(small_tables, crawls_sql).to_pandas()
    predictions = query(spark, small_tables).toPandas()
    assert sorted(predictions.crawl_id) == sorted(crawls.crawl_id)
    predictions = predictions.merge(crawls)
    assert predictions.scored.equals(predictions.area.between(30, 110))
    assert predictions.scored.equals(predictions.predicted_ty.notna())

    sales = predictions.query("scored and 0.8 <= asked <= 10")
    mean_label = (
        run_duckdb(small_tables, recipes_sql.MODEL_TABLE).to_pandas().gia.mean()
    )
    actual = np.log1p(sales.asked)
    predicted = np.log1p(sales.predicted_ty)
    assert ((actual - predicted) ** 2).sum() < ((actual - mean_label) ** 2).sum()


def test_monitoring_metrics_match_prediction_errors(spark, small_tables):
    crawls_df = spark.read.parquet(f"{small_tables}/listing_feed.parquet")
    parsed_df = extract_listing_fields(crawls_df, TY, price=("gia", "price"))
    parsed_df = parsed_df.selectExpr(
        "crawl_id", "unix_seconds(crawled_at) AS at", "price", "quan"
    )
    scored_df = modelling.score_new_listings(spark, small_tables).join(
        parsed_df.distinct(), "crawl_id"
    )
    sales = scored_df.toPandas().dropna().query("0.8 <= price <= 10")
    # The baseline is the mean of the full model table, which verifies that no rows were held out.
    mean_label = (
        run_duckdb(small_tables, recipes_sql.MODEL_TABLE).to_pandas().gia.mean()
    )

    expected = []
    months = pd.to_datetime(sales["at"], unit="s").dt.date.map(
        lambda day: day.replace(day=1)
    )
    for key, group in sales.groupby([months, "quan"]):
        actual = np.log1p(group.price)
        predicted = group.predicted_log
        mape = 100 * (group.predicted_ty / group.price - 1).abs().mean()
        errors = ((actual - predicted).abs().mean(), rmse(actual - predicted), mape)
        metrics = (actual.mean(), predicted.mean(), *errors, rmse(actual - mean_label))
        expected.append((*key, len(group), *map(float, metrics)))
    assert_rows_equal(modelling.monitor_price_model(spark, small_tables), expected)


def test_cli_fails_on_empty_input(spark, tmp_path):
    (tmp_path / "raw.json").write_text("[]")
    settings = {
        "input_path": f"{tmp_path}/raw.json",
        "output_dir": f"{tmp_path}/output",
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    timezone_context = session_settings(spark, {"spark.sql.session.timeZone": "UTC"})
    with timezone_context, pytest.raises(ValueError, match="no listings"):
        main([f"{tmp_path}/settings.json"])
    assert not (tmp_path / "output/clean.csv").exists()


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.json"
    overrides = {"input_path": "in", "output_dir": "out", "cleaning": {"max_area": 150}}
    path.write_text(json.dumps({**overrides, "training": {"folds": 3}}))
    settings = StudySettings.from_file(str(path))
    assert (settings.cleaning.min_area, settings.cleaning.max_area) == (30, 150)
    assert (settings.training.folds, settings.training.candidates) == (3, 20)
    assert settings.training.spaces[RANDOM_FOREST]["trees"] == (200, 300, 500)

    path.write_text(json.dumps({**overrides, "training": {"fold": 3}}))
    with pytest.raises(TypeError, match="fold"):
        StudySettings.from_file(str(path))
