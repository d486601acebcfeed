"""Parse the text fields of listing DataFrames into typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dayofmonth, greatest, least, month, year

from flatwise import vocabulary
from flatwise.functions.categories import direction_code, ordinal_rank, property_code
from flatwise.functions.columns import column
from flatwise.functions.dates import parse_date
from flatwise.functions.districts import DISTRICT_RULES, find_district
from flatwise.functions.numbers import parse_area, to_number
from flatwise.functions.prices import (
    TRIEU,
    TY,
    embedded_area,
    parse_price,
    strip_embedded_area,
)
from flatwise.functions.text import map_values, presence_flag
from flatwise.operators.table import existing_columns, text_columns
from flatwise.runtime.parallel import get_shuffle_partitions
from flatwise.settings import CleaningRules


def extract_listing_fields(
    df: DataFrame,
    unit: str = TRIEU,
    rules: CleaningRules = CleaningRules(),
    area: tuple[str, str] = ("dientich", "dientich_m2"),
    price: tuple[str, str] = ("gia", "gia_trieu"),
    district: tuple[str, str] = ("diachi", "quan"),
) -> DataFrame:
    """Parse area, price and district in a single projection.

    Each pair is (source column, output column). Fields with a missing source column are skipped.
    """
    parsers = {
        area: parse_area,
        price: lambda text: parse_price(text, unit, rules.unit_factors),
        district: lambda text: find_district(
            text, rules.district_rule, rules.district_aliases
        ),
    }
    return df.withColumns(
        {
            output: parse(src)
            for (src, output), parse in parsers.items()
            if src in df.columns
        }
    )


def split_price_area(
    df: DataFrame,
    source: str,
    price: str,
    area: str,
    unit: str = TY,
    unit_factors: Mapping[str, float] = vocabulary.UNIT_FACTORS,
) -> DataFrame:
    """Split strings such as '5.5 Tỷ - 80m2' into the new columns `price` and `area`."""
    asking_price = parse_price(strip_embedded_area(source), unit, unit_factors)
    return df.withColumns({price: asking_price, area: embedded_area(source)})


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to double; values that are not plain numbers become null."""
    return df.withColumns(
        {name: to_number(name) for name in existing_columns(df, columns)}
    )


def add_date_parts(
    df: DataFrame, columns: list[str], pattern: str | None = None
) -> DataFrame:
    """Parse string columns as dates and add `_year`, `_month` and `_day` columns for each."""
    parsed = df.withColumns(
        {name: parse_date(name, pattern) for name in text_columns(df, columns)}
    )
    extractors = {"year": year, "month": month, "day": dayofmonth}
    return parsed.withColumns(
        {
            f"{name}_{part}": extract(column(name))
            for name in existing_columns(df, columns)
            for part, extract in extractors.items()
        }
    )


def add_ordinal_codes(listings: DataFrame) -> DataFrame:
    """Encode the categorical columns using the predefined ordinal mappings."""
    return listings.withColumns(
        {
            "tinhtrangbds": map_values("tinhtrangbds", vocabulary.HANDOVER_CODES),
            "tinhtrangnoithat": ordinal_rank(
                "tinhtrangnoithat", vocabulary.FURNISHING_CODES
            ),
            "loai": property_code("loai"),
            "giayto": ordinal_rank("giayto", vocabulary.LEGAL_STATUS_CODES),
            "huongcuachinh": direction_code("huongcuachinh"),
            "huongbancong": direction_code("huongbancong"),
            "cangoc": presence_flag("dacdiem", 1, 0),
        }
    )


def compare_district_rules(df: DataFrame, address: str = "diachi") -> DataFrame:
    """Count listings and distinct addresses for each combination of district rule results.

    Rows are grouped by address first, so each rule is evaluated once per distinct address.
    """
    addresses = df.groupBy(column(address).alias("address")).agg(
        count("*").alias("copies")
    )
    rule_exprs = {
        f"by_{name}": rule("address") for name, rule in DISTRICT_RULES.items()
    }
    return (
        addresses.repartition(get_shuffle_partitions(df.sparkSession))
        .withColumns(rule_exprs)
        .groupBy(*rule_exprs)
        .agg(F.sum("copies").alias("n_listings"), count("address").alias("n_addresses"))
        .withColumn("agree", least(*rule_exprs) == greatest(*rule_exprs))
    )
