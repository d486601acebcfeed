"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flatwise.queries import (
    evaluation,
    evaluation_sql,
    feed,
    feed_sql,
    files,
    files_sql,
    modelling,
    modelling_sql,
    parsing,
    parsing_sql,
    preprocessing,
    preprocessing_sql,
    recipes,
    recipes_sql,
    rows,
    rows_sql,
    statistics,
    statistics_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    recipes.clean_listings: recipes_sql.CLEAN_LISTINGS,
    recipes.cleaning_audit: recipes_sql.CLEANING_COUNTS,
    recipes.district_price_summary: recipes_sql.DISTRICT_MEDIANS,
    recipes.clean_listings_scaled: recipes_sql.SCALED_LISTINGS,
    recipes.clean_listings_reconciled: recipes_sql.RECONCILED_LISTINGS,
    recipes.reconciled_model_matrix: recipes_sql.RECONCILED_MATRIX,
    recipes.model_ready_table: recipes_sql.MODEL_TABLE,
    recipes.sparse_model_matrix: recipes_sql.SPARSE_MATRIX,
    recipes.prepare_new_listings: recipes_sql.CRAWL_FEATURES,
    files.sink_csv: files_sql.LISTINGS_AFTER_CSV,
    files.export_unresolved_addresses: files_sql.UNRESOLVED_ADDRESSES,
    parsing.normalize_area: parsing_sql.AREAS,
    parsing.normalize_price: parsing_sql.PRICES,
    parsing.normalize_unit_price: parsing_sql.UNIT_PRICES,
    parsing.split_price_area: parsing_sql.PRICES_AND_EMBEDDED_AREAS,
    parsing.normalize_rooms: parsing_sql.ROOM_COUNTS,
    parsing.extract_listing_fields: parsing_sql.LISTING_FIELDS,
    parsing.district_dictionary: parsing_sql.DISTRICTS_BY_DICTIONARY,
    parsing.district_numbered: parsing_sql.DISTRICTS_BY_NUMBER,
    parsing.district_waterfall: parsing_sql.DISTRICTS_BY_WATERFALL,
    parsing.district_custom_aliases: parsing_sql.DISTRICTS_WITH_CUSTOM_ALIASES,
    parsing.district_method_agreement: parsing_sql.DISTRICT_RULE_AGREEMENT,
    parsing.classify_property: parsing_sql.PROPERTY_CLASSES,
    parsing.standardize_categories: parsing_sql.STANDARD_CATEGORIES,
    parsing.date_parts: parsing_sql.POSTING_DATES,
    parsing.coerce_numeric: parsing_sql.FLOOR_NUMBERS,
    parsing.repair_area_implied: parsing_sql.AREAS_REPAIRED_BY_UNIT_PRICE,
    parsing.repair_area_embedded: parsing_sql.AREAS_REPAIRED_BY_PRICE_TEXT,
    parsing.impute_from_identity: parsing_sql.IMPUTED_PRICES_AND_AREAS,
    parsing.encode_ordinal: parsing_sql.ORDINAL_CODES,
    rows.drop_columns: rows_sql.WITHOUT_SPARSE_COLUMNS,
    rows.rename_columns: rows_sql.MEASURES_IN_ENGLISH,
    rows.select_by_type: rows_sql.TEXT_COLUMNS,
    rows.nonfinite_to_null: rows_sql.FINITE_MEASURES,
    rows.strip_strings: rows_sql.STRIPPED_CATEGORIES,
    rows.filter_range: rows_sql.PLAUSIBLE_AREAS,
    rows.filter_floor: rows_sql.ABOVE_PRICE_FLOORS,
    rows.filter_membership: rows_sql.WITH_CORNER_FLAG_AND_DISTRICT,
    rows.drop_missing: rows_sql.WITH_PRICE_AND_AREA,
    rows.inspect_extremes: rows_sql.EXTREME_AREAS,
    rows.top_k: rows_sql.MOST_EXPENSIVE_LISTINGS,
    rows.drop_duplicates: rows_sql.DEDUPLICATED_LISTINGS,
    rows.duplicate_report: rows_sql.REPOSTS,
    rows.unit_price: rows_sql.PRICE_PER_AREA,
    rows.room_interactions: rows_sql.ROOM_INTERACTIONS,
    rows.area_per_bedroom: rows_sql.AREA_PER_BEDROOM,
    rows.log_transform: rows_sql.LOG_PRICES,
    rows.clip_upper: rows_sql.CLIPPED_ROOMS,
    rows.price_segment: rows_sql.PRICE_SEGMENTS,
    preprocessing.impute_mean: preprocessing_sql.FILLED_WITH_MEANS,
    preprocessing.impute_median: preprocessing_sql.FILLED_WITH_MEDIANS,
    preprocessing.impute_mode: preprocessing_sql.FILLED_WITH_MODES,
    preprocessing.impute_ffill: preprocessing_sql.FORWARD_FILLED,
    preprocessing.impute_constant: preprocessing_sql.FILLED_WITH_CONSTANTS,
    preprocessing.impute_by_strategy: preprocessing_sql.FILLED_BY_STRATEGY,
    preprocessing.outliers_iqr: preprocessing_sql.IQR_FILTERED,
    preprocessing.outliers_zscore: preprocessing_sql.ZSCORE_FILTERED,
    preprocessing.outliers_to_null: preprocessing_sql.OUTLIERS_NULLIFIED,
    preprocessing.scale_standard: preprocessing_sql.STANDARDIZED_MEASURES,
    preprocessing.scale_minmax: preprocessing_sql.MIN_MAX_SCALED_MEASURES,
    preprocessing.encode_label: preprocessing_sql.LABEL_CODES,
    preprocessing.encode_onehot: preprocessing_sql.ONE_HOT_STRINGS,
    preprocessing.auto_preprocess: preprocessing_sql.PREPROCESSED_BY_TYPE,
    statistics.eda_report: statistics_sql.ANALYSIS_COLUMNS,
    statistics.profile_columns: statistics_sql.COLUMN_PROFILES,
    statistics.describe_all: statistics_sql.COLUMN_SUMMARIES,
    statistics.profile_numeric: statistics_sql.NUMERIC_PROFILES,
    statistics.distinct_values: statistics_sql.CATEGORY_LEVELS,
    statistics.value_frequencies: statistics_sql.LEVEL_FREQUENCIES,
    statistics.top_values: statistics_sql.MOST_FREQUENT_RAW_VALUES,
    statistics.numeric_histograms: statistics_sql.HISTOGRAMS,
    statistics.box_summary: statistics_sql.BOX_PLOTS,
    statistics.box_by_group: statistics_sql.BOX_PLOTS_BY_LEVEL,
    statistics.log_shape_report: statistics_sql.SHAPE_STATS_BEFORE_AND_AFTER_LOG,
    statistics.correlation_matrix: statistics_sql.FEATURE_CORRELATIONS,
    statistics.target_correlations: statistics_sql.TARGET_CORRELATIONS,
    statistics.trend_lines: statistics_sql.TREND_LINES,
    modelling.assemble_features: modelling_sql.FEATURE_ARRAYS,
    evaluation.regression_metrics: evaluation_sql.MODEL_ERRORS,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.actual_vs_predicted: evaluation_sql.ACTUAL_AND_PREDICTED,
    evaluation.residual_histogram: evaluation_sql.RESIDUAL_HISTOGRAMS,
    evaluation.residuals_by_prediction: evaluation_sql.RESIDUALS_VS_PREDICTIONS,
    feed.stream_extract_fields: feed_sql.PARSED_CRAWLS,
    feed.stream_drop_duplicates: feed_sql.DISTINCT_TEXTS,
    feed.stream_district_prices: feed_sql.DAILY_DISTRICT_PRICES,
    feed.upsert_listing_feed: feed_sql.CURRENT_LISTINGS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected comparisons concurrently, since Spark overhead dominates on small tables."""

    def compare(query) -> None:
        assert_matches_sql(query(spark, tables), tables, SQL_BY_QUERY[query])

    items = (item for item in request.session.items if item.module is request.module)
    selected_queries = dict.fromkeys(item.callspec.params["query"] for item in items)
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
