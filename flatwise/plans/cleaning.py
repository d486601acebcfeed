"""The main cleaning pipeline: parse raw listings, impute missing values and remove outliers.

Text is parsed exactly once, into a staged table. The modes, quartiles, audit and all downstream
consumers then scan only the typed columns they need. No step shuffles the listings unless
repost deduplication is enabled.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, lit

from flatwise.functions.categories import corner_flag, furnishing_label, property_class
from flatwise.functions.columns import row_hash
from flatwise.functions.measures import ratio, room_interaction_features
from flatwise.functions.numbers import parse_rooms
from flatwise.functions.prices import TRIEU_PER_TY, TY
from flatwise.operators.duplicates import drop_duplicates
from flatwise.operators.extract import extract_listing_fields
from flatwise.operators.impute import column_modes, fill_missing
from flatwise.operators.outliers import build_outlier_flags
from flatwise.operators.quantiles import MEDIAN, group_quantiles
from flatwise.operators.stage import Stage, declare_param
from flatwise.operators.table import count_where, filter_range, melt
from flatwise.runtime.parallel import run_concurrently
from flatwise.runtime.storage import stage
from flatwise.schema import (
    CATEGORIES,
    LISTING_ID,
    MEASURES,
    RAW_COLUMNS,
    ROOM_COLUMNS,
    ROOM_INTERACTIONS,
)
from flatwise.settings import CleaningRules
from flatwise.sources.listings import as_raw_listings
from flatwise.vocabulary import IMPUTATION_DEFAULTS, OTHER

MODE_IMPUTED_COLUMNS = (*ROOM_COLUMNS, "tinhtrangbds", "loai")

# Two listings are duplicates only if these raw text columns match exactly.
_RAW_TEXT_COLUMNS = ("gia", "dientich", "gia_m2", "sotang")


def parse_listings(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Replace the raw columns with typed fields, preserving all other columns.

    Prices are in billions of VND. The unit price is price / area, regardless of the listed value.
    """
    rooms = {name: parse_rooms(name) for name in ROOM_COLUMNS}
    derived = {"cangoc": corner_flag("dacdiem"), "gia_m2": ratio("gia", "dientich_m2")}
    return (
        extract_listing_fields(raw, TY, rules, price=("gia", "gia"))
        .withColumns({**rooms, **derived})
        .drop(*(name for name in RAW_COLUMNS if name not in (*MEASURES, *CATEGORIES)))
    )


def complete_listings(parsed: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Impute missing values, normalize category labels and add room interaction features."""
    return fill_missing(parsed, fill_values).withColumns(
        {
            "tinhtrangnoithat": furnishing_label("tinhtrangnoithat"),
            "loai": property_class("loai"),
            **room_interaction_features(),
        }
    )


class ListingNormalizer(Stage, Transformer):
    """Applies a cleaning run's preprocessing to new raw listings, without dropping any rows."""

    rules = declare_param("rules", "the fields of the CleaningRules")
    fills = declare_param("fills", "the value for each column's gaps")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parsed = parse_listings(dataset, CleaningRules(**self.get("rules")))
        return complete_listings(parsed, self.get("fills"))


@dataclass(frozen=True)
class CleaningResult:
    """The fitted values and intermediate DataFrames of one cleaning run.

    `parsed` holds every listing. `candidates` holds the imputed listings with a valid area, and
    `is_outlier` flags their unit price outliers.
    """

    rules: CleaningRules
    fills: Mapping[str, Any]
    parsed: DataFrame
    candidates: DataFrame
    is_outlier: Column

    @property
    def survivors(self) -> DataFrame:
        """The candidates that are not outliers, including those without a price."""
        return self.candidates.filter(~self.is_outlier)

    @cached_property
    def table(self) -> DataFrame:
        """The cleaned table: non-outlier rows that have a price, with `log_gia` = ln(1 + price)."""
        return self.survivors.filter("gia IS NOT NULL").selectExpr(
            LISTING_ID,
            *CATEGORIES,
            *MEASURES,
            *ROOM_INTERACTIONS,
            "log1p(gia) AS log_gia",
        )

    @property
    def normalizer(self) -> ListingNormalizer:
        """A transformer that applies this run's preprocessing to new listings."""
        return ListingNormalizer(rules=asdict(self.rules), fills=dict(self.fills))

    def audit(self) -> DataFrame:
        """Return counts of parsed, imputed and unmapped values, and of removed rows by reason."""
        furnishing = coalesce("tinhtrangnoithat", lit(self.fills["tinhtrangnoithat"]))
        has_valid_area = col("dientich_m2").between(
            self.rules.min_area, self.rules.max_area
        )
        parsed_conditions = {
            "read": lit(True),
            "price_parsed": isnotnull("gia"),
            "area_parsed": isnotnull("dientich_m2"),
            "district_unresolved": col("quan") == OTHER,
            **{
                f"filled_{name}": isnull(name) if name in self.fills else lit(False)
                for name in (*MODE_IMPUTED_COLUMNS, *IMPUTATION_DEFAULTS)
            },
            "furnishing_unmapped": furnishing_label(furnishing).isNull(),
            "removed_area": ~has_valid_area.eqNullSafe(True),
        }
        candidate_conditions = {
            "removed_outlier": self.is_outlier,
            "removed_no_price": isnull("gia"),
            "kept": ~self.is_outlier & isnotnull("gia"),
        }
        counts = count_where(self.parsed, parsed_conditions).union(
            count_where(self.candidates, candidate_conditions)
        )
        if not self.rules.drop_reposts:
            return counts
        n_distinct = self.candidates.select(count("*")).scalar()
        reposts = count_where(self.parsed, {"removed_repost": has_valid_area})
        return counts.union(reposts.withColumn("n_rows", col("n_rows") - n_distinct))


def clean_listings(
    raw: DataFrame, rules: CleaningRules = CleaningRules()
) -> CleaningResult:
    """Clean listings, fitting modes on all rows and outlier bounds on rows with a valid area."""
    return clean_raw_listings(as_raw_listings(raw), rules)


def clean_raw_listings(raw: DataFrame, rules: CleaningRules) -> CleaningResult:
    """Clean a DataFrame that has only the raw columns and a `listing_id` of any type."""
    if rules.drop_reposts:
        raw = raw.withColumn("stated", row_hash(_RAW_TEXT_COLUMNS))
    parsed = stage(parse_listings(raw, rules), "parsed")
    valid_area_df = filter_range(parsed, "dientich_m2", rules.min_area, rules.max_area)

    def compute_fill_values() -> dict[str, Any]:
        return {**column_modes(parsed, MODE_IMPUTED_COLUMNS), **IMPUTATION_DEFAULTS}

    def fit_outlier_flag(df: DataFrame) -> Column:
        return build_outlier_flags(df, ["gia_m2"], "iqr", rules.outlier_threshold)[
            "gia_m2"
        ]

    if not rules.drop_reposts:
        tasks = [compute_fill_values, partial(fit_outlier_flag, valid_area_df)]
        fill_values, is_outlier = run_concurrently(raw.sparkSession, tasks)
        return CleaningResult(
            rules,
            fill_values,
            parsed,
            complete_listings(valid_area_df, fill_values),
            is_outlier,
        )

    # Deduplicate after imputation and before fitting, so reposts do not affect the IQR bounds.
    fill_values = compute_fill_values()
    deduplicated = drop_duplicates(
        complete_listings(valid_area_df, fill_values), LISTING_ID
    )
    candidates = stage(deduplicated.drop("stated"), "distinct")
    return CleaningResult(
        rules, fill_values, parsed, candidates, fit_outlier_flag(candidates)
    )


def summarize_district_prices(clean_df: DataFrame) -> DataFrame:
    """Return the listing count and exact median unit price, price and area for each district."""
    measures = {
        "median_gia_m2_trieu": col("gia_m2") * TRIEU_PER_TY,
        "median_gia": col("gia"),
        "median_area": col("dientich_m2"),
    }
    values = melt(clean_df, measures, keep=["quan"])
    medians = group_quantiles(values, "value", MEDIAN, ["quan", "column_name"])
    return medians.groupBy("quan").agg(
        F.max("n_rows").alias("n_listings"),
        *(
            expr(f"max(median) FILTER (WHERE column_name = '{m}') AS {m}")
            for m in measures
        ),
    )
