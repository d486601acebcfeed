"""Sparse feature matrix encoding every address, unit code and block, with no cardinality limit."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from flatwise.functions.numbers import parse_area, parse_rooms
from flatwise.operators.scale import Scaler
from flatwise.operators.sparse_levels import SparseEncoder
from flatwise.operators.stage import Stage

SPARSE_NUMERIC_COLUMNS = ("num__dientich_m2", "num__phongngu", "num__phongtam")
SPARSE_CATEGORICAL_COLUMNS = ("diachi", "macanho", "tenphankhu", "loai")


class SizeFeatureExtractor(Stage, Transformer):
    """Parses the area and room counts of raw listings into `SPARSE_NUMERIC_COLUMNS`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        size_exprs = (
            parse_area("dientich"),
            parse_rooms("phongngu"),
            parse_rooms("phongtam"),
        )
        return dataset.withColumns(dict(zip(SPARSE_NUMERIC_COLUMNS, size_exprs)))


def fit_sparse_encoding(listings: DataFrame) -> PipelineModel:
    """Fit a pipeline on raw listings that standardises size features and indexes categories."""
    numeric_cols = list(SPARSE_NUMERIC_COLUMNS)
    encoder = SparseEncoder(
        numbers=numeric_cols, columns=list(SPARSE_CATEGORICAL_COLUMNS)
    )
    return Pipeline(
        stages=[SizeFeatureExtractor(), Scaler(columns=numeric_cols), encoder]
    ).fit(listings)


def build_sparse_matrix(
    pipeline_model: PipelineModel, df: DataFrame, *keys: str
) -> DataFrame:
    """Encode raw rows as keys, numerics, `hot_positions`, `n_features` and a `features` vector."""
    encoder = pipeline_model.stages[-1]
    n_features_expr = f"{encoder.get('n_features')}L AS n_features"
    matrix = pipeline_model.transform(df).selectExpr(
        *keys, *SPARSE_NUMERIC_COLUMNS, "hot_positions", n_features_expr
    )
    return matrix.withColumn("features", encoder.features())
