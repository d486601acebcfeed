"""Crawl feed jobs. Each processes all available data and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from flatwise.queries.modelling import saved_price_model
from flatwise.queries.tables import output_dir, read, table_path
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.streaming import views
from flatwise.streaming.current_listings import CurrentListings, split_into_batches
from flatwise.streaming.feed import read_feed
from flatwise.streaming.outputs import AppendOnlyTable, SummaryTable, process_available

BACKLOG_DELIVERIES = 3


def _read_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "listing_feed"))


def stream_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each crawl's area, price and district, and append them exactly once."""
    parsed = views.parsed_crawls(_read_listing_feed(spark, data_dir))
    return process_available(
        AppendOnlyTable(parsed, output_dir(spark, "stream_extract_fields"))
    )


def stream_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by listing text, appending only the first occurrence."""
    deduplicated = views.new_listing_texts(_read_listing_feed(spark, data_dir))
    return process_available(
        AppendOnlyTable(deduplicated, output_dir(spark, "stream_drop_duplicates"))
    )


def stream_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price per square metre by day and district, including late-arriving crawls."""
    prices = views.daily_district_prices(_read_listing_feed(spark, data_dir))
    job_dir = output_dir(spark, "stream_district_prices")
    return process_available(SummaryTable(prices, job_dir, views.DAILY_PRICE_KEYS))


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each crawl's price with a model trained and saved before the stream starts."""
    job_dir = output_dir(spark, "stream_score_listings")
    model = saved_price_model(spark, data_dir, f"{job_dir}/models")
    return process_available(
        AppendOnlyTable(
            views.price_estimates(_read_listing_feed(spark, data_dir), model), job_dir
        )
    )


def upsert_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawls in batches and return the current state of every listing."""
    current_listings = CurrentListings(spark, output_dir(spark, "upsert_listing_feed"))
    current_listings.start_from(
        repartition_small_scan(read(spark, data_dir, "raw_listings"))
    )
    for batch in split_into_batches(
        read(spark, data_dir, "listing_feed"), BACKLOG_DELIVERIES
    ):
        current_listings.merge(batch)
    return current_listings.read()
