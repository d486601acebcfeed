"""Queries that parse numbers, dates, districts and categories from listing text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from flatwise.functions import categories, districts, prices
from flatwise.functions.numbers import parse_area, parse_rooms
from flatwise.operators import extract, repair
from flatwise.operators.aliases import add_district_with_aliases
from flatwise.operators.table import with_columns_no_pushdown
from flatwise.plans import reconciled
from flatwise.queries.tables import read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.schema import LISTING_ID, ROOM_COLUMNS


def _read_raw_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read(spark, data_dir, "raw_listings").select(LISTING_ID, *columns)


def _extract_districts(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    addresses = repartition_small_scan(_read_raw_columns(spark, data_dir, "diachi"))
    return addresses.select(
        LISTING_ID, districts.find_district("diachi", rule).alias("quan")
    )


def normalize_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's area in square metres, both as stated and with 0 treated as null."""
    return _read_raw_columns(spark, data_dir, "dientich").select(
        LISTING_ID,
        parse_area("dientich").alias("dientich_m2"),
        parse_area("dientich", positive_only=True).alias("dientich_positive"),
    )


def normalize_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's asking price in triệu and in tỷ; both are null if either overflows."""
    parsed = _read_raw_columns(spark, data_dir, "gia").select(
        LISTING_ID,
        prices.parse_price("gia", prices.TRIEU).alias("gia_trieu"),
        prices.parse_price("gia", prices.TY).alias("gia_ty"),
    )
    return parsed.withColumn("gia_ty", when(isnotnull("gia_trieu"), col("gia_ty")))


def normalize_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's stated price per square metre in triệu and in tỷ."""
    return (
        _read_raw_columns(spark, data_dir, "gia_m2")
        .select(LISTING_ID, prices.parse_unit_price("gia_m2").alias("gia_m2_trieu"))
        .withColumn("gia_m2_ty", col("gia_m2_trieu") / prices.TRIEU_PER_TY)
    )


def split_price_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the price text into price and embedded area, and include the simple parser's price."""
    raw = _read_raw_columns(spark, data_dir, "gia")
    return extract.split_price_area(raw, "gia", "gia_ty", "embedded_area").select(
        LISTING_ID,
        "gia_ty",
        prices.parse_simple_price("gia").alias("gia_simple"),
        "embedded_area",
    )


def normalize_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's bedroom and bathroom counts."""
    raw = _read_raw_columns(spark, data_dir, *ROOM_COLUMNS)
    return raw.withColumns({name: parse_rooms(name) for name in ROOM_COLUMNS})


def extract_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's area, price in triệu and district in a single pass."""
    raw = repartition_small_scan(
        _read_raw_columns(spark, data_dir, "dientich", "gia", "diachi")
    )
    return extract.extract_listing_fields(raw).drop("dientich", "gia", "diachi")


def district_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's district using only the alias dictionary."""
    return _extract_districts(spark, data_dir, "dictionary")


def district_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve districts by alias, then by number, then by an address part with a district prefix."""
    return _extract_districts(spark, data_dir, "numbered")


def district_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's district, starting from the end of its address."""
    return _extract_districts(spark, data_dir, "waterfall")


def district_custom_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve districts with user-defined aliases and flag results that differ from the default."""
    addresses = repartition_small_scan(_read_raw_columns(spark, data_dir, "diachi"))
    resolved = add_district_with_aliases(
        addresses, read(spark, data_dir, "district_aliases")
    )
    changed = col("quan") != districts.district_by_waterfall("diachi")
    return resolved.select(LISTING_ID, "quan", changed.alias("changed"))


def district_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three district rules, counting listings and distinct addresses per outcome."""
    return extract.compare_district_rules(_read_raw_columns(spark, data_dir, "diachi"))


def classify_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's property class and ordinal type code."""
    return _read_raw_columns(spark, data_dir, "loai").withColumns(
        {
            "loai": categories.property_class("loai"),
            "loai_code": categories.property_code("loai"),
        }
    )


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize furnishing, corner flag and balcony side, and flag unmapped furnishing values."""
    furnishing = categories.furnishing_label("tinhtrangnoithat")
    return read(spark, data_dir, "raw_listings").select(
        LISTING_ID,
        furnishing.alias("tinhtrangnoithat"),
        (furnishing.isNull() & isnotnull("tinhtrangnoithat")).alias("unmapped"),
        categories.corner_flag("dacdiem").alias("cangoc"),
        categories.direction_side("huongbancong").alias("huong_group"),
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's posting date and extract its year, month and day."""
    posting_dates = read(spark, data_dir, "typed_listings").select("row_id", "ngaydang")
    return extract.add_date_parts(posting_dates, ["ngaydang"])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each listing's floor to a number; non-numeric values become null."""
    return extract.coerce_numeric(
        _read_raw_columns(spark, data_dir, "sotang"), ["sotang"]
    )


def repair_area_implied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stated area with price / unit price where it far exceeds that implied area."""
    parsed = repartition_small_scan(
        _read_raw_columns(spark, data_dir, "gia", "gia_m2", "dientich")
    ).select(
        LISTING_ID,
        parse_area("dientich").alias("stated_area"),
        prices.parse_price("gia", prices.TY).alias("price"),
        (prices.parse_unit_price("gia_m2") / prices.TRIEU_PER_TY).alias("unit_price"),
    )
    areas = parsed.withColumn("dientich_m2", col("stated_area"))
    repaired = repair.repair_area_from_unit_price(
        areas, "dientich_m2", "price", "unit_price"
    )
    return repaired.select(
        LISTING_ID, "stated_area", "implied_area", "dientich_m2", "repaired"
    )


def repair_area_embedded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stated area with the area in the price text where it far exceeds that value."""
    areas = _read_raw_columns(spark, data_dir, "gia", "dientich").select(
        LISTING_ID,
        parse_area("dientich", positive_only=True).alias("stated_area"),
        prices.embedded_area("gia").alias("embedded_area"),
    )
    areas = areas.withColumn("dientich_m2", col("stated_area"))
    return repair.repair_area(
        areas, "dientich_m2", "embedded_area", repair.EMBEDDED_AREA_FACTOR
    )


def impute_from_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute using price = unit price * area; drop rows still missing a price or unit price."""
    raw = repartition_small_scan(
        _read_raw_columns(spark, data_dir, "gia", "gia_m2", "dientich")
    )
    parsed = with_columns_no_pushdown(raw, reconciled.stated_figures())
    return reconciled.reconcile_figures(parsed).select(
        LISTING_ID, "gia", "gia_m2", "dientich_m2", "unit_price_filled", "area_filled"
    )


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical columns using predefined mappings."""
    encoded = reconciled.code_categories(read(spark, data_dir, "raw_listings"))
    return encoded.select(LISTING_ID, *reconciled.ORDINAL_COLUMNS)
