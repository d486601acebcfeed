"""Queries for imputation, outlier handling, scaling and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession

from flatwise.functions.columns import quoted
from flatwise.models.store import SCALER, save_model
from flatwise.operators import outliers
from flatwise.operators.impute import fill_missing, impute
from flatwise.operators.indicators import OneHotEncoder
from flatwise.operators.isolation_forest import detect_outliers
from flatwise.operators.label_codes import LabelEncoder
from flatwise.operators.scale import Scaler
from flatwise.plans import scaled
from flatwise.queries.tables import output_dir, read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.schema import (
    CATEGORIES,
    INDICATOR_CATEGORIES,
    LISTING_ID,
    MEASURES,
    ROOM_COLUMNS,
)
from flatwise.sources.sinks import write_csv, write_parquet
from flatwise.vocabulary import IMPUTATION_DEFAULTS

_PRICE_AREA_COLUMNS = ("gia", "gia_m2", "dientich_m2")

# Filter on unit price first because it catches most invalid listings.
_OUTLIER_FILTER_ORDER = ("gia_m2", "dientich_m2", "gia")


def _read_typed_listings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read(spark, data_dir, "typed_listings").select("row_id", *columns)


def _impute_all(
    spark: SparkSession, data_dir: str, strategy: str, *columns: str
) -> DataFrame:
    listings = _read_typed_listings(spark, data_dir, *columns)
    return impute(listings, dict.fromkeys(columns, strategy), order_by="row_id")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each measure column with its mean."""
    return _impute_all(spark, data_dir, "mean", *MEASURES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each measure column with its exact median."""
    return _impute_all(spark, data_dir, "median", *MEASURES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing room counts and categories with each column's mode."""
    return _impute_all(spark, data_dir, "mode", *ROOM_COLUMNS, *CATEGORIES)


def impute_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill price, bathroom count and balcony direction in `row_id` order."""
    return _impute_all(spark, data_dir, "ffill", "gia", "phongtam", "huongbancong")


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing legal status, furnishing and directions with their default values."""
    return fill_missing(
        _read_typed_listings(spark, data_dir, *IMPUTATION_DEFAULTS), IMPUTATION_DEFAULTS
    )


def impute_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply per-column imputation strategies in order, skipping the absent frontage column."""
    strategies = {
        "gia_m2": "median",
        "gia": "drop",
        "dientich_m2": "mean",
        "quan": "drop",
        "phongtam": "mode",
        "huongbancong": "ffill",
        "giayto": "constant",
        "mattien": "mean",
    }
    listings = _read_typed_listings(
        spark,
        data_dir,
        *_PRICE_AREA_COLUMNS,
        "phongtam",
        "quan",
        "huongbancong",
        "giayto",
    )
    return impute(listings, strategies, fill_value="Giấy tờ khác", order_by="row_id")


def _remove_outliers(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    result = outliers.remove_outliers(
        _read_typed_listings(spark, data_dir, *_PRICE_AREA_COLUMNS),
        _OUTLIER_FILTER_ORDER,
        method,
    )
    write_csv(result.report, f"{output_dir(spark, f'outliers_{method}')}/removed.csv")
    return result.kept


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings outside the IQR bounds and write per-column counts to `removed.csv`."""
    return _remove_outliers(spark, data_dir, "iqr")


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop z-score outliers (threshold 1.5) and write per-column counts to `removed.csv`."""
    return _remove_outliers(spark, data_dir, "z-score")


def outliers_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set price, unit price and area outliers to null, in separate IQR and z-score columns."""
    methods = {"iqr": "iqr", "z": "z-score"}
    alias_exprs = (
        f"{name} AS {name}_{suffix}"
        for suffix in methods
        for name in _PRICE_AREA_COLUMNS
    )
    listings = read(spark, data_dir, "typed_listings").selectExpr(
        "row_id", *alias_exprs
    )
    for suffix, method in methods.items():
        columns = [f"{name}_{suffix}" for name in _PRICE_AREA_COLUMNS]
        listings = outliers.nullify_outliers(listings, columns, method)
    return listings


def outliers_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate IQR bounds and outlier counts for price, unit price and area."""
    return outliers.build_approximate_iqr_report(
        read(spark, data_dir, "typed_listings"), _PRICE_AREA_COLUMNS
    )


def outliers_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolation forest anomaly scores; write all rows but the top 5% to `kept.parquet`."""
    listings = repartition_small_scan(read(spark, data_dir, "typed_listings"))
    result = detect_outliers(listings, MEASURES, "row_id")
    write_parquet(
        result.kept, f"{output_dir(spark, 'outliers_isolation_forest')}/kept.parquet"
    )
    return result.scored.select("row_id", "score", "is_outlier")


def _scale(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    listings = _read_typed_listings(spark, data_dir, *MEASURES)
    scaler = Scaler(columns=list(MEASURES), method=method).fit(listings)
    save_model(spark, scaler, output_dir(spark, f"scale_{method}"), SCALER)
    return scaler.transform(listings)


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the measure columns to zero mean and unit variance, and save the scaler."""
    return _scale(spark, data_dir, "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the measure columns to [0, 1] and save the scaler, which can invert the transform."""
    return _scale(spark, data_dir, "minmax")


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode legal status, door direction and full address, and save the mappings."""
    columns = ["giayto", "huongcuachinh", "diachi"]
    listings = read(spark, data_dir, "raw_listings").select(LISTING_ID, *columns)
    encoder = LabelEncoder(columns=columns, code_type="long").fit(listings)
    save_model(spark, encoder, output_dir(spark, "encode_label"), "label_codes")
    return encoder.transform(listings)


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-hot columns to `encoded.parquet` and return them as a bit string per listing."""
    listings = read(spark, data_dir, "typed_listings")
    encoder = OneHotEncoder(columns=list(INDICATOR_CATEGORIES)).fit(listings)
    path = f"{output_dir(spark, 'encode_onehot')}/encoded.parquet"
    one_hot_columns = encoder.indicator_columns()
    bit_exprs = ", ".join(f"if({quoted(name)}, '1', '0')" for name in one_hot_columns)
    return write_parquet(encoder.transform(listings), path).selectExpr(
        "row_id",
        f"concat({bit_exprs}) AS indicators",
        f"{len(one_hot_columns)} AS n_indicators",
    )


def auto_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, remove outliers, standardize and encode based only on column types."""
    return scaled.auto_preprocess(
        read(spark, data_dir, "typed_listings"), leave_alone=["row_id"]
    )
