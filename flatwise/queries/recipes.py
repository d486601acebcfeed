"""End-to-end pipelines from raw listings to cleaned and model-ready tables."""

from pyspark.sql import DataFrame, SparkSession

from flatwise.models.features import get_feature_names
from flatwise.models.store import load_model, save_model
from flatwise.operators.indicators import transform_compactly
from flatwise.plans import cleaning, reconciled, scaled
from flatwise.plans.model_table import build_model_table
from flatwise.plans.sparse_matrix import fit_sparse_encoding, build_sparse_matrix
from flatwise.queries.tables import output_dir, read
from flatwise.runtime.parallel import run_concurrently, repartition_small_scan
from flatwise.schema import (
    CODED_CATEGORIES,
    INDICATOR_CATEGORIES,
    LABEL,
    LISTING_ID,
    NUMERIC_FEATURES,
    RAW_COLUMNS,
)
from flatwise.sources.listings import require_rows
from flatwise.sources.sinks import write_csv, write_parquet


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "raw_listings"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, impute and remove outliers; write the result to `clean.csv` and return it."""
    raw = read(spark, data_dir, "raw_listings")
    require_rows(raw)
    cleaned = cleaning.clean_listings(repartition_small_scan(raw)).table
    write_csv(cleaned, f"{output_dir(spark, 'clean_listings')}/clean.csv")
    return cleaned


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main cleaning pipeline's parsed, imputed, unmapped and removed row counts."""
    return cleaning.clean_listings(_read_raw_listings(spark, data_dir)).audit()


def district_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and return the listing count and median prices per district."""
    return cleaning.summarize_district_prices(
        cleaning.clean_listings(_read_raw_listings(spark, data_dir)).table
    )


def clean_listings_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, remove outliers, then apply min-max scaling and label encoding."""
    return scaled.clean_and_scale(
        _read_raw_listings(spark, data_dir), output_dir(spark, "clean_listings_scaled")
    )


def clean_listings_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile prices and areas, and write the listings, row counts and unresolved addresses."""
    reconciliation = reconciled.reconcile_listings(_read_raw_listings(spark, data_dir))
    reconciliation.write(output_dir(spark, "clean_listings_reconciled"))
    return reconciliation.table


def reconciled_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the reconciled matrix and encoder; return rows with active one-hot column names."""
    listings = reconciled.reconcile_listings(_read_raw_listings(spark, data_dir)).table
    matrix = reconciled.build_model_matrix(listings)
    output_path = output_dir(spark, "reconciled_model_matrix")
    write_tasks = [
        lambda: write_csv(matrix.table, f"{output_path}/matrix.csv"),
        lambda: save_model(spark, matrix.encoding, output_path, "encoding"),
    ]
    run_concurrently(spark, write_tasks)

    n_features = len(get_feature_names(matrix.table, LISTING_ID, LABEL))
    compact = transform_compactly(matrix.encoding, listings)
    return compact.selectExpr(
        f"* EXCEPT ({LABEL})", f"{n_features} AS n_features", LABEL
    )


def model_ready_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training table and preprocessor; return rows with active one-hot column names."""
    encoded = build_model_table(
        cleaning.clean_listings(_read_raw_listings(spark, data_dir))
    )
    output_path = output_dir(spark, "model_ready_table")
    write_tasks = [
        lambda: write_csv(encoded.table, f"{output_path}/model_table.csv"),
        lambda: save_model(spark, encoded.preparation, output_path, "preparation"),
    ]
    run_concurrently(spark, write_tasks)
    return transform_compactly(encoded.encoding, encoded.labelled)


def prepare_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each crawl record using a saved preprocessor fitted on the raw listings."""
    encoded = build_model_table(
        cleaning.clean_listings(_read_raw_listings(spark, data_dir))
    )
    output_path = output_dir(spark, "prepare_new_listings")
    save_model(spark, encoded.preparation, output_path, "preparation")

    preprocessor = load_model(spark, output_path, "preparation")
    crawls = transform_compactly(
        preprocessor, repartition_small_scan(read(spark, data_dir, "listing_feed"))
    )
    one_hot_columns = (f"{name}_hot" for name in INDICATOR_CATEGORIES)
    features = crawls.select(
        "crawl_id", LISTING_ID, *NUMERIC_FEATURES, *CODED_CATEGORIES, *one_hot_columns
    )
    return features.distinct()


def sparse_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode listings and crawls with a one-hot index per address, unit code, block and type.

    The encoder is fitted on the listings, saved, then reloaded and applied. The output file
    `matrix.parquet` also stores each row as a sparse vector.
    """
    listings = _read_raw_listings(spark, data_dir)
    output_path = output_dir(spark, "sparse_model_matrix")
    save_model(spark, fit_sparse_encoding(listings), output_path, "encoding")
    crawls = read(spark, data_dir, "listing_feed").dropDuplicates(["crawl_id"])
    combined = listings.selectExpr(
        "'listings' AS source", f"{LISTING_ID} AS source_id", *RAW_COLUMNS
    )
    combined = combined.union(crawls.selectExpr("'feed'", "crawl_id", *RAW_COLUMNS))
    matrix = build_sparse_matrix(
        load_model(spark, output_path, "encoding"), combined, "source", "source_id"
    )
    return write_parquet(matrix, f"{output_path}/matrix.parquet").drop("features")
