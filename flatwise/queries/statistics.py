"""Column profiles, distributions, correlations and hypothesis tests.

"Sales" are the parsed listings that meet the minimum price thresholds of the exploratory analysis.
"""

from pyspark.sql import DataFrame, SparkSession

from flatwise.models.features import get_feature_names, filter_valid_rows
from flatwise.operators.quantiles import QUARTILES, approximate_quantiles
from flatwise.operators.table import melt_numeric
from flatwise.plans import exploration
from flatwise.plans.exploration import (
    GROUPINGS,
    OVERLAPPING_FEATURES,
    TARGET,
    TREND_FEATURES,
)
from flatwise.queries.tables import output_dir, read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.schema import CATEGORIES, LABEL, MEASURES, RAW_COLUMNS
from flatwise.stats import correlation, frequencies, hypothesis, profile, shape


def _read_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_numeric(read(spark, data_dir, "typed_listings"), MEASURES)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.build_analysis_table(read(spark, data_dir, "typed_listings"))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all EDA report tables and return the derived analysis columns for sales."""
    listings = read(spark, data_dir, "typed_listings")
    exploration.write_report(
        repartition_small_scan(listings), output_dir(spark, "eda_report")
    )
    return exploration.build_analysis_table(listings).drop(
        *listings.drop("row_id").columns
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and exact distinct count of each raw column."""
    return profile.profile_columns(read(spark, data_dir, "raw_listings"))


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count and approximate distinct count of each raw column."""
    return profile.sketch_columns(read(spark, data_dir, "raw_listings"))


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the numeric and string columns of the parsed listings."""
    return profile.describe(read(spark, data_dir, "typed_listings").drop("row_id"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, zero count and distribution statistics of each measure."""
    return profile.profile_numbers(_read_measure_values(spark, data_dir), MEASURES)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column in the parsed listings."""
    return frequencies.distinct_values(
        read(spark, data_dir, "typed_listings"), CATEGORIES
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value frequencies of each categorical column in sales."""
    return frequencies.value_frequencies(_read_sales(spark, data_dir), CATEGORIES)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each raw column."""
    return frequencies.top_values(read(spark, data_dir, "raw_listings"), RAW_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each measure."""
    return shape.histogram(_read_measure_values(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 200-point density curve for each measure."""
    return shape.density_curve(_read_measure_values(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure."""
    return shape.box_summary(_read_measure_values(spark, data_dir))


def box_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log sale price for each category level and segment."""
    return shape.box_summary_by_group(_read_sales(spark, data_dir), GROUPINGS, TARGET)


def group_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate unit price quartiles for the sales in each district."""
    sales_with_district = _read_sales(spark, data_dir).filter("quan IS NOT NULL")
    return approximate_quantiles(sales_with_district, "gia_m2", QUARTILES, ["quan"])


def log_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sale price and unit price distributions before and after a log transform."""
    return exploration.log_shape_report(_read_sales(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of area, unit price and room counts in sales."""
    return correlation.correlation_matrix(
        _read_sales(spark, data_dir), OVERLAPPING_FEATURES
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors (VIF) for area, unit price and room counts in sales."""
    return correlation.variance_inflation(
        _read_sales(spark, data_dir), OVERLAPPING_FEATURES
    )


def variance_inflation_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each feature in the model table."""
    valid_df = filter_valid_rows(read(spark, data_dir, "model_rows"))
    return correlation.variance_inflation(
        valid_df, get_feature_names(valid_df, "sample_id", LABEL)
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by their correlation with log sale price."""
    return correlation.target_correlations(
        _read_sales(spark, data_dir), TREND_FEATURES, TARGET
    )


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of log sale price on each numeric feature."""
    return correlation.trend_lines(_read_sales(spark, data_dir), TREND_FEATURES, TARGET)


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of log sale price for each grouping column."""
    return hypothesis.anova_oneway(_read_sales(spark, data_dir), GROUPINGS, TARGET)


def corner_premium_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether corner units sell at a premium."""
    return hypothesis.corner_premium_test(_read_sales(spark, data_dir))


def direction_premium_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether units with cool-facing balconies sell at a premium over sun-facing ones."""
    return hypothesis.direction_premium_test(_read_sales(spark, data_dir))
