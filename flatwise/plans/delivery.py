"""Clean a delivery of CSV and JSON files into one table, with a per-file status report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, substring_index

from flatwise.plans.cleaning import clean_raw_listings
from flatwise.schema import LISTING_ID, RAW_COLUMNS
from flatwise.settings import CleaningRules
from flatwise.sources.deliveries import (
    LoadedDelivery,
    load_delivery,
    load_folder,
    mark_resent,
)
from flatwise.sources.listings import require_rows
from flatwise.sources.sinks import write_csv


def _clean_and_write(
    delivery: LoadedDelivery, output_dir: str, rules: CleaningRules
) -> DataFrame:
    write_csv(delivery.report, f"{output_dir}/report.csv")
    require_rows(delivery.records)
    raw = delivery.records.select(
        struct("file_id", "record_no").alias(LISTING_ID), *RAW_COLUMNS
    )
    clean_df = (
        clean_raw_listings(raw, rules)
        .table.select(f"{LISTING_ID}.*", "*")
        .drop(LISTING_ID)
    )
    write_csv(clean_df, f"{output_dir}/clean.csv")
    return clean_df


def clean_delivery(
    files: DataFrame, output_dir: str, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Deduplicate files by name and content, then clean all their records together.

    Writes each file's status to `report.csv` and the returned rows to `clean.csv`.
    Raises an error if the delivery contains no records.
    """
    return _clean_and_write(load_delivery(mark_resent(files)), output_dir, rules)


def clean_folder(
    spark: SparkSession,
    path: str,
    output_dir: str,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Clean a folder like `clean_delivery`, detecting duplicate files across subfolders."""
    base_name = substring_index("file_name", "/", -1)
    return _clean_and_write(
        load_folder(spark, path, resent_by=base_name), output_dir, rules
    )
