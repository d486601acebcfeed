"""Queries that select, filter, clean and deduplicate listings and add derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, log1p

from flatwise.functions import measures
from flatwise.functions.prices import TRIEU_PER_TY
from flatwise.operators import duplicates, table
from flatwise.plans import exploration
from flatwise.queries.tables import read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.schema import CATEGORIES, LISTING_ID, MEASURES, ROOM_INTERACTIONS
from flatwise.settings import CleaningRules
from flatwise.vocabulary import CORNER, MISSING_LEVEL, OTHER, UNDETERMINED

_VALID_AREA_RANGE = (CleaningRules.min_area, CleaningRules.max_area)


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "typed_listings").select("row_id", *MEASURES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the mostly empty floor, unit code and block columns from the raw listings."""
    listings = read(spark, data_dir, "raw_listings")
    return table.drop_columns(listings, ["sotang", "macanho", "tenphankhu"])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the measure columns to their English equivalents."""
    english_names = ("price_ty", "unit_price_ty", "area_m2", "bedrooms", "bathrooms")
    return table.rename_columns(
        _read_measures(spark, data_dir), dict(zip(MEASURES, english_names))
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the row ID and all string-typed columns of the parsed listings."""
    listings = read(spark, data_dir, "typed_listings")
    return listings.select("row_id", *table.text_columns(listings))


def nonfinite_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values in the measure columns with null."""
    return table.nonfinite_to_null(_read_measures(spark, data_dir))


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from the categorical columns and replace nulls with 'nan'."""
    categories = read(spark, data_dir, "typed_listings").select("row_id", *CATEGORIES)
    return table.strip_strings(categories, null_as=MISSING_LEVEL)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed listings with an area between 30 and 110 square metres."""
    areas = _read_measures(spark, data_dir).select("row_id", "dientich_m2")
    return table.filter_range(areas, "dientich_m2", *_VALID_AREA_RANGE)


def filter_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed listings priced at least 10 triệu per square metre and 0.8 tỷ in total."""
    return exploration.build_analysis_table(_read_measures(spark, data_dir)).select(
        "row_id", "gia", "gia_m2"
    )


def filter_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed listings with a valid corner flag whose district is not 'Khác'."""
    listings = read(spark, data_dir, "typed_listings").select(
        "row_id", "quan", "cangoc"
    )
    valid_listings = table.filter_values(listings, "cangoc", [CORNER, UNDETERMINED])
    return table.filter_values(valid_listings, "quan", [OTHER], exclude=True)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed listings with a missing price or area."""
    required_columns = ["gia", "dientich_m2"]
    return table.drop_missing(
        _read_measures(spark, data_dir).select("row_id", *required_columns),
        required_columns,
    )


def inspect_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed listings whose area is out of range or is the overall minimum or maximum."""
    areas = _read_measures(spark, data_dir).select("row_id", "dientich_m2")
    return table.flag_extremes(areas, "dientich_m2", *_VALID_AREA_RANGE)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priced parsed listings."""
    prices = read(spark, data_dir, "typed_listings").select("row_id", "quan", "gia")
    return table.top_k(prices, "gia", 20, tie_break="row_id")


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw listings, keeping the first occurrence of each."""
    return duplicates.drop_duplicates(read(spark, data_dir, "raw_listings"), LISTING_ID)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate with its original listing, rank within the group and group size."""
    return duplicates.build_duplicate_report(
        repartition_small_scan(read(spark, data_dir, "raw_listings")), LISTING_ID
    )


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parsed listing's price per square metre in tỷ and in triệu."""
    return (
        nonfinite_to_null(spark, data_dir)
        .select("row_id", measures.ratio("gia", "dientich_m2").alias("gia_m2"))
        .withColumn("gia_m2_trieu", col("gia_m2") * TRIEU_PER_TY)
    )


def room_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parsed listing's total rooms, area per room and bedroom-to-bathroom ratio."""
    features = nonfinite_to_null(spark, data_dir).withColumns(
        measures.room_interaction_features()
    )
    return features.select("row_id", *ROOM_INTERACTIONS)


def area_per_bedroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parsed listing's area per bedroom in square metres."""
    per_bedroom = measures.area_per_bedroom("dientich_m2", "phongngu")
    return nonfinite_to_null(spark, data_dir).select(
        "row_id", per_bedroom.alias("dt_per_pn")
    )


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parsed listing's ln(1 + price) and its inverse transform."""
    log_prices = nonfinite_to_null(spark, data_dir).select(
        "row_id", log1p("gia").alias("log_gia")
    )
    return log_prices.withColumn("gia", expm1("log_gia"))


def clip_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each parsed listing's room counts at four bedrooms and three bathrooms."""
    return nonfinite_to_null(spark, data_dir).select(
        "row_id",
        measures.clip_upper("phongngu", exploration.MAX_BEDROOMS).alias(
            "phongngu_clipped"
        ),
        measures.clip_upper("phongtam", exploration.MAX_BATHROOMS).alias(
            "phongtam_clipped"
        ),
    )


def price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a market segment by price: luxury at 10 tỷ or more, null if the price is missing."""
    segment = measures.price_segment("gia")
    return nonfinite_to_null(spark, data_dir).select(
        "row_id", segment.alias("phan_khuc")
    )
