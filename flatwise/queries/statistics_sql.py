"""DuckDB SQL equivalents of the queries in `statistics` that are exact and need no p-value."""

from flatwise.plans.exploration import GROUPINGS, OVERLAPPING_FEATURES, TREND_FEATURES
from flatwise.queries.sql_fragments import (
    SALES_CTES,
    TYPED_CTE,
    histogram_ctes,
    for_each_column,
    union_over_columns,
)
from flatwise.schema import CATEGORIES, MEASURES, RAW_COLUMNS

_MEASURE_POINTS_CTES = f"""{TYPED_CTE}, points AS (
    {union_over_columns("SELECT '@' AS name, @ AS x FROM typed WHERE @ IS NOT NULL", MEASURES)}
)"""

_SHAPE_STATS_CTE = """shapes AS (
    SELECT name, avg(d ** 3) / avg(d ** 2) ** 1.5 AS skewness,
        avg(d ** 4) / avg(d ** 2) ** 2 - 3 AS kurtosis
    FROM (SELECT name, x, x - avg(x) OVER (PARTITION BY name) AS d FROM points)
    GROUP BY name HAVING min(x) < max(x)
)"""

_BOX_PLOT_CTES = """quartiles AS (
    SELECT name, count(*) AS n_rows, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3
    FROM points GROUP BY name
), boxes AS (
    SELECT name, n_rows, q1, median, q3,
        least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_low,
        greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_high,
        count(*) FILTER (x < q1 - 1.5 * (q3 - q1)) AS n_below,
        count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS n_above
    FROM points JOIN quartiles USING (name) GROUP BY name, n_rows, q1, median, q3
)"""

ANALYSIS_COLUMNS = f"""
WITH {SALES_CTES}
SELECT row_id, gia_m2_trieu, log_gia_m2_trieu, log_gia, phan_khuc, phongngu_clipped,
    phongtam_clipped, dt_per_pn
FROM sales
"""

_COLUMN_PROFILE = """
SELECT '@' AS column_name, if('@' = 'listing_id', 'bigint', 'string') AS data_type,
    count(*) AS n_rows, count(*) - count(@) AS n_missing,
    100 * n_missing / nullif(n_rows, 0) AS missing_pct, count(DISTINCT @) AS n_distinct
FROM raw_listings
"""

COLUMN_PROFILES = f"""
SELECT *, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place
FROM ({union_over_columns(_COLUMN_PROFILE, ("listing_id", *RAW_COLUMNS))})
"""

_MODE_CLAUSES = (
    "FROM typed WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1"
)
_NUMBER_SUMMARY = """
SELECT '@' AS column_name, count(@) AS n_present, avg(@) AS mean, stddev_samp(@) AS std,
    min(@) AS min_value, quantile_cont(@, 0.25) AS q1, quantile_cont(@, 0.5) AS median,
    quantile_cont(@, 0.75) AS q3, max(@) AS max_value
FROM typed
"""
_TEXT_SUMMARY = f"""
SELECT '@' AS column_name, count(@) AS n_present, count(DISTINCT @) AS n_distinct,
    (SELECT @ {_MODE_CLAUSES}) AS top_value, (SELECT count(*) {_MODE_CLAUSES}) AS top_count
FROM typed
"""

COLUMN_SUMMARIES = f"""
WITH {TYPED_CTE}
FROM ({union_over_columns(_NUMBER_SUMMARY, MEASURES)})
UNION ALL BY NAME
FROM ({union_over_columns(_TEXT_SUMMARY, (*CATEGORIES, "ngaydang"))})
"""

_NUMERIC_PROFILE = f"""
SELECT '@' AS column_name, count(*) AS n_rows, count(*) - count(@) AS n_missing,
    count(*) FILTER (@ = 0) AS n_zero, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
    100 * n_zero / nullif(n_rows, 0) AS zero_pct, avg(@) AS mean, median(@) AS median,
    (SELECT @ {_MODE_CLAUSES}) AS mode, stddev_samp(@) AS std, min(@) AS min_value, max(@) AS max_value
FROM typed
"""

NUMERIC_PROFILES = f"""
WITH {_MEASURE_POINTS_CTES}, {_SHAPE_STATS_CTE}
SELECT profiles.*, skewness, kurtosis,
    CASE WHEN skewness > 0 THEN 'right' WHEN skewness <= 0 THEN 'left' END AS skew_side
FROM ({union_over_columns(_NUMERIC_PROFILE, MEASURES)}) profiles LEFT JOIN shapes ON name = column_name
"""

CATEGORY_LEVELS = union_over_columns(
    "SELECT DISTINCT '@' AS column_name, @ AS value FROM typed_listings", CATEGORIES
)

_FREQUENCIES = """
SELECT '@' AS column_name, row_number() OVER (ORDER BY count(*) DESC, @ NULLS LAST)::INT AS place,
    @ AS category, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS pct,
    count(@) OVER () AS cardinality
FROM counted GROUP BY @
"""

LEVEL_FREQUENCIES = f"WITH {SALES_CTES}, counted AS (FROM sales) {union_over_columns(_FREQUENCIES, CATEGORIES)}"

MOST_FREQUENT_RAW_VALUES = f"""
WITH counted AS (FROM raw_listings)
SELECT column_name, place, category AS raw_value, n_rows, pct
FROM ({union_over_columns(_FREQUENCIES, RAW_COLUMNS)}) WHERE place <= 20
"""

HISTOGRAMS = f"""
WITH {_MEASURE_POINTS_CTES}, {histogram_ctes(30)} SELECT * RENAME (name AS column_name) FROM histogram
"""

BOX_PLOTS = f"WITH {_MEASURE_POINTS_CTES}, {_BOX_PLOT_CTES} SELECT * RENAME (name AS column_name) FROM boxes"

_LEVEL_POINTS = "SELECT ['@', @] AS name, log_gia AS x FROM sales WHERE @ IS NOT NULL"

BOX_PLOTS_BY_LEVEL = f"""
WITH {SALES_CTES}, points AS ({union_over_columns(_LEVEL_POINTS, GROUPINGS)}), {_BOX_PLOT_CTES}
SELECT name[1] AS column_name, name[2] AS category,
    row_number() OVER (PARTITION BY name[1] ORDER BY median, name[2])::INT AS place,
    * EXCLUDE (name)
FROM boxes
"""

_PRICE_COLUMNS = ("gia", "gia_m2_trieu", "log_gia", "log_gia_m2_trieu")

SHAPE_STATS_BEFORE_AND_AFTER_LOG = f"""
WITH {SALES_CTES}, points AS ({union_over_columns("SELECT '@' AS name, @ AS x FROM sales", _PRICE_COLUMNS)}),
{histogram_ctes(50)}, {_SHAPE_STATS_CTE}
SELECT name AS measure, bin_no, bin_low, n_rows, skewness, kurtosis
FROM histogram LEFT JOIN shapes USING (name)
"""


def _pearson(a: str, b: str) -> str:
    return f"if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)"


_PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows, {_pearson(a, b)} AS r "
    "FROM complete"
    for a in OVERLAPPING_FEATURES
    for b in OVERLAPPING_FEATURES
)

FEATURE_CORRELATIONS = f"""
WITH {SALES_CTES}, complete AS (FROM sales WHERE {for_each_column("@ IS NOT NULL", OVERLAPPING_FEATURES, " AND ")})
{_PAIRWISE_CORRELATIONS}
"""

_TARGET_CORRELATION = f"""
SELECT '@' AS feature, count(*) AS n_rows, {_pearson("@", "log_gia")} AS r
FROM sales WHERE isfinite(@)
"""

TARGET_CORRELATIONS = f"""
WITH {SALES_CTES}
SELECT *, row_number() OVER (ORDER BY r DESC NULLS LAST, feature)::INT AS place
FROM ({union_over_columns(_TARGET_CORRELATION, TREND_FEATURES)})
"""

_FEATURE_POINTS = (
    "SELECT '@' AS feature, @ AS x, log_gia AS y FROM sales WHERE isfinite(@)"
)

TREND_LINES = f"""
WITH {SALES_CTES}, points AS ({union_over_columns(_FEATURE_POINTS, TREND_FEATURES)}),
lines AS (
    SELECT feature, count(x) AS n_rows, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
        avg(y) - slope * avg(x) AS intercept, min(x) AS x_min, max(x) AS x_max,
        avg(x) AS centre, var_pop(x) * count(x) AS sxx
    FROM unnest({list(TREND_FEATURES)}) AS names(feature) LEFT JOIN points USING (feature)
    GROUP BY feature
), noise AS (
    SELECT feature, sqrt(sum((y - intercept - slope * x) ** 2) / (count(*) - 2)) AS s
    FROM points JOIN lines USING (feature) GROUP BY feature HAVING count(*) > 2
)
SELECT feature, n_rows, slope, intercept, x_min, x_max,
    s * sqrt(1 / n_rows + (x_min - centre) ** 2 / sxx) AS se_at_min,
    s * sqrt(1 / n_rows + (x_max - centre) ** 2 / sxx) AS se_at_max
FROM lines LEFT JOIN noise USING (feature)
"""
