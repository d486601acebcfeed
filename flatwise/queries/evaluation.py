"""Jobs that evaluate previous models from their stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from flatwise.models import evaluation
from flatwise.queries.tables import output_dir, read


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's training and test metrics, and flag overfitting."""
    return evaluation.regression_metrics(read(spark, data_dir, "past_predictions"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by ascending test error, with hyperparameters, and export to CSV and JSON."""
    predictions = read(spark, data_dir, "past_predictions")
    ranked = evaluation.leaderboard(predictions, read(spark, data_dir, "past_models"))
    evaluation.export_metrics(ranked, output_dir(spark, "model_leaderboard"))
    return ranked


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted prices for each test row, with each model's plot axis range."""
    return evaluation.actual_vs_predicted(read(spark, data_dir, "past_predictions"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each model's test residuals."""
    return evaluation.residual_histogram(read(spark, data_dir, "past_predictions"))


def residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's residuals by prediction bin to reveal bias or heteroscedasticity."""
    return evaluation.residuals_by_prediction(read(spark, data_dir, "past_predictions"))
