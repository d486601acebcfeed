"""Preprocessing pipelines that produce all-numeric tables through scaling and label encoding."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from flatwise.operators.impute import Imputer
from flatwise.operators.label_codes import LabelEncoder
from flatwise.operators.outliers import remove_outliers
from flatwise.operators.scale import Scaler
from flatwise.operators.table import numeric_columns, text_columns
from flatwise.plans.cleaning import clean_listings
from flatwise.runtime.parallel import run_concurrently
from flatwise.schema import CATEGORIES, LISTING_ID, MEASURES
from flatwise.settings import CleaningRules
from flatwise.sources.sinks import write_csv

SCALED_RECIPE = CleaningRules(
    district_rule="waterfall", max_area=120.0, drop_reposts=True
)


def fit_scaler_and_encoder(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    method: str,
) -> PipelineModel:
    """Concurrently fit a scaler on numeric columns and a label encoder on categorical columns."""
    fit_tasks = [
        lambda: Scaler(columns=list(numeric_cols), method=method).fit(df),
        lambda: LabelEncoder(columns=list(categorical_cols)).fit(df),
    ]
    return PipelineModel(run_concurrently(df.sparkSession, fit_tasks))


def clean_and_scale(
    raw_df: DataFrame, output_dir: str, rules: CleaningRules = SCALED_RECIPE
) -> DataFrame:
    """Clean, min-max scale and label-encode listings, keeping those without a price.

    Writes `clean.csv`, `scaled.csv` and `audit.csv`. The audit includes the dropped repost count.
    """
    cleaning_result = clean_listings(raw_df, rules)
    clean_df = cleaning_result.survivors.select(LISTING_ID, *MEASURES, *CATEGORIES)

    def scale_and_write() -> DataFrame:
        scaled_df = fit_scaler_and_encoder(
            clean_df, MEASURES, CATEGORIES, "minmax"
        ).transform(clean_df)
        write_csv(scaled_df, f"{output_dir}/scaled.csv")
        return scaled_df

    tasks = [
        scale_and_write,
        lambda: write_csv(clean_df, f"{output_dir}/clean.csv"),
        lambda: write_csv(cleaning_result.audit(), f"{output_dir}/audit.csv"),
    ]
    return run_concurrently(raw_df.sparkSession, tasks)[0]


def auto_preprocess(df: DataFrame, leave_alone: Sequence[str] = ()) -> DataFrame:
    """Preprocess a DataFrame based on its column types, skipping the columns in `leave_alone`.

    Imputes numeric columns with the mean and string columns with the mode, removes IQR outliers
    column by column, then standardises and label-encodes the remaining rows.
    """
    columns = [name for name in df.columns if name not in leave_alone]
    numeric_cols = numeric_columns(df, columns)
    categorical_cols = text_columns(df, columns)
    strategies = {
        **dict.fromkeys(numeric_cols, "mean"),
        **dict.fromkeys(categorical_cols, "mode"),
    }
    imputed_df = Imputer(strategies=strategies).fit(df).transform(df)
    inliers_df = remove_outliers(imputed_df, numeric_cols).kept
    return fit_scaler_and_encoder(
        inliers_df, numeric_cols, categorical_cols, "standard"
    ).transform(inliers_df)
