"""Jobs that load delivered files and export tables."""

from pyspark.sql import DataFrame, SparkSession

from flatwise.functions.districts import district_by_number
from flatwise.operators.table import filter_values, with_columns_no_pushdown
from flatwise.plans.delivery import clean_delivery
from flatwise.queries.tables import output_dir, read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.runtime.storage import checkpoint
from flatwise.schema import LISTING_ID
from flatwise.sources.deliveries import check_delivery, file_format, load_delivery
from flatwise.sources.sinks import read_written_csv, write_csv
from flatwise.vocabulary import OTHER


def _load_files(spark: SparkSession, data_dir: str, format_name: str) -> DataFrame:
    files = repartition_small_scan(
        read(spark, data_dir, "listing_files").filter(file_format() == format_name)
    )
    delivery = load_delivery(files)
    write_csv(
        delivery.report, f"{output_dir(spark, f'load_{format_name}_files')}/report.csv"
    )
    return delivery.records.drop(LISTING_ID)


def load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the delivered CSV files, recording unreadable files in `report.csv`."""
    return _load_files(spark, data_dir, "csv")


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings from the delivered JSON files, recording unreadable files in `report.csv`."""
    return _load_files(spark, data_dir, "json")


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's format, load status and listing count."""
    return check_delivery(
        repartition_small_scan(read(spark, data_dir, "listing_files"))
    ).drop("file_name")


def clean_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all delivered listings, skipping redeliveries, and write them with a report."""
    files = repartition_small_scan(read(spark, data_dir, "listing_files"))
    return clean_delivery(files, output_dir(spark, "clean_delivered_files"))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw listings to CSV and read them back as a downstream stage would."""
    listings = repartition_small_scan(read(spark, data_dir, "raw_listings"))
    path = f"{output_dir(spark, 'sink_csv')}/listings.csv"
    write_csv(listings, path)
    return read_written_csv(spark, path, listings.schema)


def export_unresolved_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export addresses with no matching district so the lookup can be extended manually."""
    addresses = repartition_small_scan(
        read(spark, data_dir, "raw_listings").select("listing_id", "diachi")
    )
    with_district = with_columns_no_pushdown(
        addresses, {"quan": district_by_number("diachi")}
    )
    unresolved = checkpoint(filter_values(with_district, "quan", [OTHER]).drop("quan"))
    write_csv(
        unresolved, f"{output_dir(spark, 'export_unresolved_addresses')}/addresses.csv"
    )
    return unresolved
