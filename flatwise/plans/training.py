"""Tune price models, compare them on a held-out test set, and save the results."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, row_number, sqrt, when

from flatwise.functions.text import lookup
from flatwise.models.evaluation import (
    export_metrics,
    predictions,
    rank_models,
    regression_metrics,
)
from flatwise.models.features import TrainingData, prepare_training_data
from flatwise.models.regressors import ModelTrainer, Params, Regressor, add_ensemble
from flatwise.models.search import SearchResult, random_search, search_report
from flatwise.models.store import ModelStore, save_model
from flatwise.operators.impute import ImputerModel
from flatwise.plans.reconciled import LEAKING_FEATURE, MATRIX_NUMBERS, ModelMatrix
from flatwise.runtime.parallel import run_concurrently, repartition_small_scan
from flatwise.runtime.storage import materialize_summary, stage
from flatwise.schema import LABEL, LISTING_ID, NUMERIC_FEATURES
from flatwise.settings import (
    ENSEMBLE,
    RECONCILED_SEARCH_SPACES,
    TUNED_PARAMS,
    TrainingSettings,
)
from flatwise.sources.sinks import write_csv

ENSEMBLE_PARAMS = "Ensemble (Soft Voting)"

RECONCILED_TRAINING = TrainingSettings(
    spaces=RECONCILED_SEARCH_SPACES, candidates=4, folds=3
)

# Prices outside this range are mostly deposits, rents or unit parsing errors.
VALID_PRICE_RANGE_TY = (0.8, 10.0)


@dataclass(frozen=True)
class ModelComparison:
    """Fitted models with their `params` and `metrics`; `winner` names the best on the test set."""

    data: TrainingData
    regressors: Mapping[str, Regressor]
    params: Mapping[str, Params]
    metrics: DataFrame
    winner: str


class _TrainingOutputs:
    """Manages a training run's `models`, `metrics` and `progress` (checkpoint) directories."""

    def __init__(self, data: TrainingData, output_dir: str, seed: int) -> None:
        self.shelf = ModelStore(data, f"{output_dir}/models", seed)
        self.progress_dir = f"{output_dir}/progress"
        self._metrics_dir = f"{output_dir}/metrics"
        self._train = data.train

    def search(self, settings: TrainingSettings) -> dict[str, SearchResult]:
        """Run the hyperparameter search, or resume it if it was interrupted."""
        return random_search(self._train, settings, self.progress_dir, self.shelf)

    def store(
        self,
        comparison: ModelComparison,
        search_results: Mapping[str, SearchResult] | None = None,
    ) -> None:
        """Write the models, comparison metrics and, if provided, per-fold search scores."""
        spark = comparison.metrics.sparkSession
        write_tasks = [
            lambda: self.shelf.put_all(
                comparison.regressors, comparison.params, comparison.winner
            ),
            lambda: export_metrics(comparison.metrics, self._metrics_dir),
        ]
        if search_results:
            scores = search_report(spark, search_results).coalesce(1)
            write_tasks.append(
                partial(write_csv, scores, f"{self._metrics_dir}/search.csv")
            )
        run_concurrently(spark, write_tasks)


def split_model_table(
    df: DataFrame,
    id_column: str = LISTING_ID,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingData:
    """Split into train and test sets, and min-max scale numeric features by the training range."""
    return prepare_training_data(
        df, id_column, LABEL, NUMERIC_FEATURES, settings.test_share, settings.seed
    )


def compare_models(
    data: TrainingData,
    regressors: Mapping[str, Regressor],
    params: Mapping[str, Params],
) -> ModelComparison:
    """Evaluate all models on the training and test sets in a single pass."""
    if not data.n_test:
        raise ValueError("There are no test rows to compare the models on")
    param_strings = {name: json.dumps(params[name]) for name in params} | {
        ENSEMBLE: ENSEMBLE_PARAMS
    }
    ranked = rank_models(
        regression_metrics(
            predictions(data, regressors, repartition_small_scan(data.rows))
        )
    )
    metrics = materialize_summary(
        ranked.select(
            "model_name",
            expr("n_train + n_test AS n_rows"),
            expr("* EXCEPT (model_name, n_train, place, is_best)"),
            lookup("model_name", param_strings).alias("best_params"),
            "is_best",
        )
    )
    best_model_name = metrics.filter("is_best").first().model_name
    return ModelComparison(
        data, regressors, params, metrics.coalesce(1), best_model_name
    )


def _compare_best_models(
    data: TrainingData,
    search_results: Mapping[str, SearchResult],
    regressors: Mapping[str, Regressor],
) -> ModelComparison:
    return compare_models(
        data,
        regressors,
        {name: result.best_params for name, result in search_results.items()},
    )


def tune_and_compare(
    data: TrainingData, settings: TrainingSettings, output_dir: str
) -> ModelComparison:
    """Tune each model family, add the ensemble, and compare the best models on the test set.

    Writes the scaler, the tuned models and the best overall model to `models`, and the comparison
    and per-fold scores to `metrics`. A rerun with the same data and settings skips completed fits,
    restoring scores and boosting rounds from `progress` and the best models from `models`.
    """
    outputs = _TrainingOutputs(data, output_dir, settings.seed)
    search_results = outputs.search(settings)
    regressors = add_ensemble(result.best for result in search_results.values())
    comparison = _compare_best_models(data, search_results, regressors)
    outputs.store(comparison, search_results)
    return comparison


def retrain_and_compare(
    data: TrainingData,
    output_dir: str,
    params: Mapping[str, Params] = TUNED_PARAMS,
    seed: int = 42,
) -> ModelComparison:
    """Fit each family with fixed hyperparameters, add the ensemble, and compare on the test set.

    Values missing from `params` default to `TUNED_PARAMS`. Outputs and resume behaviour match
    `tune_and_compare`, so changing one family's hyperparameters refits only that family.
    """
    merged_params = {
        f: {**TUNED_PARAMS.get(f, {}), **params.get(f, {})}
        for f in (*TUNED_PARAMS, *params)
    }
    outputs = _TrainingOutputs(data, output_dir, seed)
    with ModelTrainer(data.train, seed, outputs.progress_dir) as trainer:
        fit_tasks = (
            partial(outputs.shelf.regressor, trainer, *entry)
            for entry in merged_params.items()
        )
        regressors = add_ensemble(run_concurrently(data.rows.sparkSession, fit_tasks))
    comparison = compare_models(data, regressors, merged_params)
    outputs.store(comparison)
    return comparison


def rank_candidates(
    data: TrainingData, settings: TrainingSettings, output_dir: str
) -> DataFrame:
    """Run the search, save the best models, and rank candidates within each family as `place`.

    Only each family's best candidate has `rmse_test`, measured after a refit on the full training
    set. Outputs and resume behaviour match `tune_and_compare`, without the ensemble.
    """
    outputs = _TrainingOutputs(data, output_dir, settings.seed)
    search_results = outputs.search(settings)
    comparison = _compare_best_models(
        data,
        search_results,
        {name: result.best for name, result in search_results.items()},
    )
    outputs.store(comparison, search_results)
    rank = row_number().over(
        Window.partitionBy("model_name").orderBy("mean_rmse", "candidate_no")
    )
    return (
        search_report(data.rows.sparkSession, search_results)
        .filter("fold_no = 0")
        .join(
            comparison.metrics.select("model_name", "n_rows", "rmse_test"), "model_name"
        )
        .select(
            *("model_name", "candidate_no", "params", "n_rows", "mean_rmse"),
            rank.alias("place"),
            when(col("chosen"), col("rmse_test")).alias("rmse_test"),
        )
    )


def _compare_with_baseline(comparison: ModelComparison) -> DataFrame:
    """Return test metrics with the price outlier count, baseline RMSE and MAE without outliers."""
    data = comparison.data
    mean_price = data.train.select(avg("label")).first()[0]
    n_outliers = data.rows.filter(~col(LABEL).between(*VALID_PRICE_RANGE_TY)).count()
    is_valid_price = col("actual").between(*VALID_PRICE_RANGE_TY)
    extra_metrics = (
        predictions(data, comparison.regressors, data.test_rows)
        .groupBy("model_name")
        .agg(
            lit(n_outliers).cast("long").alias("n_extreme"),
            sqrt(avg(F.pow(col("actual") - mean_price, 2))).alias("baseline_rmse"),
            avg(when(is_valid_price, expr("abs(actual - predicted)"))).alias(
                "mae_ordinary"
            ),
        )
    )
    return comparison.metrics.join(extra_metrics, "model_name").select(
        *("model_name", "n_rows", "n_extreme", "n_test"),
        *(
            "mae_test",
            "mse_test",
            "rmse_test",
            "r2_test",
            "baseline_rmse",
            "mae_ordinary",
        ),
        *("best_params", "is_best"),
    )


def train_on_matrix(
    matrix: ModelMatrix,
    output_dir: str,
    settings: TrainingSettings = RECONCILED_TRAINING,
    drop_price_outliers: bool = False,
) -> ModelComparison:
    """Tune, compare and save models of the untransformed price, excluding the unit price feature.

    A few misparsed prices dominate any squared error, so the metrics report the outlier count and
    the error on the remaining rows; `drop_price_outliers` removes them entirely. Categories with
    no ordinal mapping are imputed with the mean so their listings can still be used for training.
    The pipeline that transforms reconciled listings into model input is saved as 'encoding'.
    """
    mean_imputer = ImputerModel(fills={f"num__{name}": 0.0 for name in MATRIX_NUMBERS})
    df = mean_imputer.transform(matrix.table).drop(LEAKING_FEATURE)
    if drop_price_outliers:
        df = df.filter(col(LABEL).between(*VALID_PRICE_RANGE_TY))
    data = split_model_table(stage(df, "matrix"), settings=settings)
    outputs = _TrainingOutputs(data, output_dir, settings.seed)
    search_results = outputs.search(settings)
    comparison = _compare_best_models(
        data,
        search_results,
        {name: result.best for name, result in search_results.items()},
    )
    comparison = replace(
        comparison,
        metrics=materialize_summary(_compare_with_baseline(comparison)).coalesce(1),
    )
    outputs.store(comparison, search_results)
    encoding = PipelineModel([*matrix.encoding.stages, mean_imputer])
    save_model(df.sparkSession, encoding, f"{output_dir}/models", "encoding")
    return comparison
