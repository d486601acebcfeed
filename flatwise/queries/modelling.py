"""Jobs that train, tune, save and explain price models.

Jobs that only need a fitted model use `QUICK_PARAMS`. Jobs that report search results run the full
search, while jobs that use the tuned models search with `QUICK_TRAINING`. To override this, set the
session's `spark.flatwise.training` to `TrainingSettings` as JSON; `{}` selects the full search.
"""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatwise.models import evaluation, features, importance, store
from flatwise.models.features import FeatureAssembler, TrainingData
from flatwise.models.regressors import (
    QUICK_PARAMS,
    Regressor,
    fit_families,
    predict,
    add_ensemble,
)
from flatwise.models.search import random_search, search_report
from flatwise.models.svr import LinearSVR
from flatwise.operators.scale import Scaler
from flatwise.operators.table import create_local_df
from flatwise.plans import scoring, training
from flatwise.plans.appraisal import appraise
from flatwise.plans.cleaning import clean_listings
from flatwise.plans.diagnostics import write_diagnostics
from flatwise.plans.monitoring import compute_monthly_errors
from flatwise.plans.reconciled import build_model_matrix, reconcile_listings
from flatwise.plans.study import run_study
from flatwise.queries.tables import output_dir, read, table_path
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.schema import LABEL, LISTING_ID, NUMERIC_FEATURES
from flatwise.settings import (
    BOOSTED_TREES,
    ENSEMBLE,
    RANDOM_FOREST,
    QUICK_TRAINING,
    SVR,
    StudySettings,
    TrainingSettings,
)

SAMPLE_ID = "sample_id"
TRAINING_SETTING = "spark.flatwise.training"
MODELS_SETTING = "spark.flatwise.models"


def search_budget(
    spark: SparkSession, default: TrainingSettings = QUICK_TRAINING
) -> TrainingSettings:
    """Return the session's hyperparameter search settings, or `default` if none are set."""
    settings_json = spark.conf.get(TRAINING_SETTING, None)
    return (
        default
        if settings_json is None
        else TrainingSettings(**json.loads(settings_json))
    )


def _usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_valid_rows(read(spark, data_dir, "model_rows"))


def _training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    df = read(spark, data_dir, "model_rows")
    return training.split_model_table(df, SAMPLE_ID, search_budget(spark))


def _tree_models(data: TrainingData) -> dict[str, Regressor]:
    return fit_families(
        data.train,
        {name: QUICK_PARAMS[name] for name in (RANDOM_FOREST, BOOSTED_TREES)},
    )


def _predict_all(
    data: TrainingData, regressor: Regressor, *member_exprs: str
) -> DataFrame:
    predictions = predict(
        data.vectorize(repartition_small_scan(data.rows)), [regressor]
    )
    return predictions.selectExpr(
        SAMPLE_ID, "split", LABEL, *member_exprs, f"{regressor.name} prediction"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's label and feature array, with feature names in column metadata."""
    df = _usable_rows(spark, data_dir)
    feature_names = features.get_feature_names(df, SAMPLE_ID, LABEL)
    feature_array = features.build_feature_array(feature_names).alias(
        "features", metadata={"feature_names": feature_names}
    )
    return df.select(SAMPLE_ID, col(LABEL).alias("label"), feature_array)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid rows to a reproducible 80/20 train/test split."""
    return features.add_split(_usable_rows(spark, data_dir), SAMPLE_ID).select(
        SAMPLE_ID, "split"
    )


def scale_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric features using only the training set's range, and save the scaler."""
    df = features.add_split(_usable_rows(spark, data_dir), SAMPLE_ID)
    train_df = df.filter(col("split") == features.TRAIN)
    scaler = Scaler(columns=list(NUMERIC_FEATURES), method="minmax").fit(train_df)
    store.save_model(spark, scaler, output_dir(spark, "scale_train_only"), store.SCALER)
    return scaler.transform(df).select(SAMPLE_ID, "split", LABEL, *NUMERIC_FEATURES)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 200-tree, depth-10 forest on the training set and predict every row's log price."""
    data = _training_data(spark, data_dir)
    params = {
        RANDOM_FOREST: {"trees": 200, "depth": 10, "min_leaf": 4, "features": "sqrt"}
    }
    return _predict_all(data, fit_families(data.train, params)[RANDOM_FOREST])


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 200 boosted trees of depth 3 on the training set and predict every row's log price."""
    data = _training_data(spark, data_dir)
    params = {BOOSTED_TREES: {"rounds": 200, "depth": 3, "rate": 0.1}}
    return _predict_all(data, fit_families(data.train, params)[BOOSTED_TREES])


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every row's log price with a random forest, boosted trees and their average."""
    data = _training_data(spark, data_dir)
    member_exprs = (
        f"{RANDOM_FOREST} AS forest_prediction",
        f"{BOOSTED_TREES} AS boosted_prediction",
    )
    return _predict_all(data, _tree_models(data)[ENSEMBLE], *member_exprs)


def linear_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVR of log price on all valid rows and return its coefficients."""
    df = _usable_rows(spark, data_dir)
    feature_names = features.get_feature_names(df, SAMPLE_ID, LABEL)
    scaler = Scaler(columns=list(NUMERIC_FEATURES), method="minmax").fit(df)
    assembled_df = FeatureAssembler(columns=feature_names).transform(
        scaler.transform(repartition_small_scan(df))
    )
    model = LinearSVR(c=0.01, epsilon=0.1).fit(
        assembled_df.withColumnRenamed(LABEL, "label")
    )

    terms = zip(
        [*feature_names, "intercept"], [*model.get("weights"), model.get("intercept")]
    )
    weights = [(term, weight, model.get("objective")) for term, weight in terms]
    return create_local_df(
        spark, weights, "term string, weight double, objective double"
    )


def random_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's per-fold error, flagging the best candidate in each model family."""
    data = _training_data(spark, data_dir)
    settings = search_budget(spark, TrainingSettings())
    return search_report(spark, random_search(data.train, settings))


def full_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 46 candidates by 5-fold cross-validation, ignoring the session's search settings.

    Saves each family's best model. If an output root is set, an interrupted search resumes.
    """
    data = training.split_model_table(read(spark, data_dir, "model_rows"), SAMPLE_ID)
    job_dir = output_dir(spark, "full_model_search")
    return training.rank_candidates(data, TrainingSettings(), job_dir)


def resumable_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates per model family. If an output root is set, an interrupted search resumes."""
    data = _training_data(spark, data_dir)
    job_dir = output_dir(spark, "resumable_model_search")
    return training.rank_candidates(data, search_budget(spark), job_dir)


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tuned models and their ensemble, saving the models and metrics."""
    data = _training_data(spark, data_dir)
    job_dir = output_dir(spark, "train_and_compare")
    return training.tune_and_compare(data, search_budget(spark), job_dir).metrics


def retrain_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the four models with tuned hyperparameters, and predict every row's log price.

    `spark.flatwise.models` overrides hyperparameters, e.g. `{"SVR": {"c": 1}}`. If an output root
    is set, only models whose data or hyperparameters changed are refitted.
    """
    data = _training_data(spark, data_dir)
    job_dir = output_dir(spark, "retrain_tuned_models")
    params = json.loads(spark.conf.get(MODELS_SETTING, "{}"))
    seed = search_budget(spark).seed
    regressors = training.retrain_and_compare(data, job_dir, params, seed).regressors
    prefixes = {
        RANDOM_FOREST: "forest",
        BOOSTED_TREES: "boosted",
        SVR: "svr",
        ENSEMBLE: "ensemble",
    }
    return predict(
        data.vectorize(repartition_small_scan(data.rows)), regressors.values()
    ).select(
        *(SAMPLE_ID, "split", LABEL),
        *(col(name).alias(f"{prefix}_prediction") for name, prefix in prefixes.items()),
        regressors[RANDOM_FOREST].stages[0].longest_path().alias("forest_depth"),
    )


def appraise_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean listing's out-of-sample valuation and its rank within its district."""
    return appraise(
        clean_listings(repartition_small_scan(read(spark, data_dir, "raw_listings")))
    )


def train_on_reconciled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune models of price (billion VND) on the reconciled matrix: 4 candidates each, 3 folds."""
    reconciled = reconcile_listings(
        repartition_small_scan(read(spark, data_dir, "raw_listings"))
    ).table
    job_dir = output_dir(spark, "train_on_reconciled_matrix")
    return training.train_on_matrix(build_model_matrix(reconciled), job_dir).metrics


def export_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest and regularised boosted trees on all valid, unscaled rows; return every node."""
    df = read(spark, data_dir, "model_rows")
    data = features.prepare_training_data(df, SAMPLE_ID, LABEL, test_share=0)
    subsampling = {"row_share": 0.7, "column_share": 0.7}
    params = {
        RANDOM_FOREST: {"trees": 200, "depth": 10, "min_split": 15, "min_leaf": 4},
        BOOSTED_TREES: {
            "rounds": 500,
            "depth": 3,
            "rate": 0.02,
            "l1": 0.1,
            "l2": 10.0,
            **subsampling,
        },
    }
    models = fit_families(data.train, params)
    forest_nodes, boosted_nodes = (
        models[name]
        .stages[0]
        .node_table(spark, data.features)
        .select(lit(name).alias("model_name"), "*")
        for name in params
    )
    return forest_nodes.union(boosted_nodes)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions for every row before and after a save/load round trip."""
    data = _training_data(spark, data_dir)
    job_dir = output_dir(spark, "model_roundtrip")
    regressors = fit_families(data.train, QUICK_PARAMS)
    best_model_name = training.compare_models(data, regressors, QUICK_PARAMS).winner
    store.ModelStore(data, job_dir).put_all(regressors, QUICK_PARAMS, best_model_name)
    saved_models = {**regressors, store.BEST_OVERALL: regressors[best_model_name]}
    return store.compare_with_saved(
        data, saved_models, job_dir, repartition_small_scan(data.rows)
    )


def score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's actual and predicted log price for each of the four models."""
    data = _training_data(spark, data_dir)
    regressors = fit_families(data.train, QUICK_PARAMS)
    return evaluation.predictions(data, regressors, data.test_rows).select(
        SAMPLE_ID, "model_name", "actual", "predicted"
    )


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by importance for each tree model."""
    data = _training_data(spark, data_dir)
    models = _tree_models(data)
    return importance.tree_importance(
        data, [models[RANDOM_FOREST], models[BOOSTED_TREES]]
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by permutation importance for the SVR and the ensemble."""
    data = _training_data(spark, data_dir)
    models = fit_families(data.train, QUICK_PARAMS)
    return importance.permutation_importance(data, [models[SVR], models[ENSEMBLE]])


def model_diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tuned model's predictions, residuals and importances, and return a summary."""
    data = _training_data(spark, data_dir)
    job_dir = output_dir(spark, "model_diagnostics_report")
    search_results = random_search(data.train, search_budget(spark)).values()
    return write_diagnostics(
        data, add_ensemble(result.best for result in search_results), job_dir
    )


def saved_price_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> PipelineModel:
    """Train a price model on the raw listings, save it in `model_dir` and load the saved copy."""
    model = scoring.train_price_model(
        repartition_small_scan(read(spark, data_dir, "raw_listings"))
    )
    store.save_model(spark, model, model_dir, scoring.PRICE_MODEL)
    return store.load_model(spark, model_dir, scoring.PRICE_MODEL)


def score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each crawl's price from its raw text using a saved model."""
    model = saved_price_model(spark, data_dir, output_dir(spark, "score_new_listings"))
    crawls = model.transform(
        repartition_small_scan(read(spark, data_dir, "listing_feed"))
    )
    predictions = crawls.select(
        "crawl_id", LISTING_ID, "scored", "predicted_log", "predicted_ty"
    )
    return predictions.distinct()


def monitor_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved price model's error metrics on later crawls, by month and district."""
    model = saved_price_model(spark, data_dir, output_dir(spark, "monitor_price_model"))
    return compute_monthly_errors(
        repartition_small_scan(read(spark, data_dir, "listing_feed")), model
    )


def price_study_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end study on the raw listings and return each model's metrics."""
    settings = StudySettings(
        input_path=table_path(data_dir, "raw_listings"),
        output_dir=output_dir(spark, "price_study"),
        training=search_budget(spark),
    )
    return run_study(spark, settings)
