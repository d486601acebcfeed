"""Streaming views of the crawl feed. Results are independent of arrival order and batch size."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from flatwise.functions.columns import row_hash
from flatwise.functions.dates import utc_day
from flatwise.functions.districts import find_district
from flatwise.functions.numbers import parse_area
from flatwise.functions.prices import TRIEU_PER_TY, TY, parse_price
from flatwise.operators.extract import extract_listing_fields
from flatwise.operators.table import filter_range, with_columns_no_pushdown
from flatwise.plans.exploration import PRICE_FLOOR_TY, UNIT_PRICE_FLOOR_TRIEU
from flatwise.schema import LISTING_ID, RAW_COLUMNS
from flatwise.settings import CleaningRules
from flatwise.streaming.feed import deduplicate_stream

DAILY_PRICE_KEYS = ("crawl_day", "quan")


def parsed_crawls(feed: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Parse each crawl's area, price in triệu and district, deduplicating by `crawl_id`."""
    parsed = extract_listing_fields(feed, rules=rules).select(
        "crawl_id", LISTING_ID, "crawled_at", "dientich_m2", "gia_trieu", "quan"
    )
    return deduplicate_stream(parsed, "crawl_id")


def new_listing_texts(feed: DataFrame) -> DataFrame:
    """Deduplicate listing texts. The state stores a 32-byte digest instead of the full text."""
    texts = feed.select(*RAW_COLUMNS, row_hash(RAW_COLUMNS).alias("digest"))
    return deduplicate_stream(texts, "digest").drop("digest")


def daily_district_prices(
    feed: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Aggregate asking prices (triệu/m²) of dated, in-range crawls by UTC day and district."""
    parsed = with_columns_no_pushdown(
        feed.filter("crawled_at IS NOT NULL"),
        {
            "area": parse_area("dientich"),
            "price": parse_price("gia", TY, rules.unit_factors),
        },
    ).withColumn("unit_price", try_divide("price", "area") * TRIEU_PER_TY)
    valid_crawls = (
        filter_range(parsed, "area", rules.min_area, rules.max_area)
        .transform(filter_range, "price", PRICE_FLOOR_TY)
        .transform(filter_range, "unit_price", UNIT_PRICE_FLOOR_TRIEU)
        .select(
            "crawl_id",
            utc_day("crawled_at").alias("crawl_day"),
            find_district("diachi", rules.district_rule, rules.district_aliases).alias(
                "quan"
            ),
            "unit_price",
        )
    )
    return (
        deduplicate_stream(valid_crawls, "crawl_id")
        .groupBy(*DAILY_PRICE_KEYS)
        .agg(
            count("*").alias("n_crawls"),
            avg("unit_price").alias("mean_unit_price"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
        )
    )


def price_estimates(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Score crawls with a saved price model, deduplicating by `crawl_id`."""
    predictions = model.transform(feed).select(
        "crawl_id", LISTING_ID, "scored", "predicted_ty"
    )
    return deduplicate_stream(predictions, "crawl_id")
