"""The numbers behind histograms, density curves and box plots.

Every function takes a numeric column and grouping columns, which default to those of a melted
table. Missing values are left out. Rows are only scanned and aggregated, never sorted.

The functions ending in `_of` start from figures that were measured before, and from points. A point
stands for `weight` values from `value` to `largest`, whose mean is `centre`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct, when

from flatwise.functions.columns import column, quoted
from flatwise.operators.joins import join_lookup
from flatwise.operators.ordering import add_row_number
from flatwise.operators.outliers import compute_iqr_bounds
from flatwise.operators.quantiles import QUARTILES, group_quantiles
from flatwise.operators.table import drop_missing, melt_strings
from flatwise.runtime.storage import materialize_summary

BY_COLUMN = ("column_name",)
BY_LEVEL = ("column_name", "category")

# Skewness and excess kurtosis are uncorrected, and null for a constant.
_MOMENT_EXPRS = (
    "count(*) AS n_rows",
    "count(value) AS n_present",
    "count_if(value = 0) AS n_zero",
    "avg(value) AS mean",
    "stddev_samp(value) AS std",
    "min(value) AS min_value",
    "max(value) AS max_value",
    "if(min(value) < max(value), skewness(value), NULL) AS skewness",
    "if(min(value) < max(value), kurtosis(value), NULL) AS kurtosis",
)

# From the moments: the ends of a histogram, which a constant gets 0.5 to either side, and the width
# of a density's kernel by Scott's rule.
RANGE_EXPRS = (
    "min_value - if(min_value = max_value, 0.5d, 0d) AS lo",
    "max_value + if(min_value = max_value, 0.5d, 0d) AS hi",
)
BANDWIDTH_EXPR = "nullif(std, 0d) * pow(n_present, -0.2d) AS bandwidth"

# Values this close together act as one point of the density, at their mean. The error that
# this causes falls with the square of the distance.
_CELLS_PER_BANDWIDTH = 64

# Beyond this many bandwidths a normal kernel is below 1e-21 of its peak.
_KERNEL_REACH = 10


def _select_non_missing(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    return drop_missing(
        df.selectExpr(*keys, f"double({quoted(value)}) AS value"), ["value"]
    )


def _to_weighted_points(values: DataFrame) -> DataFrame:
    return values.selectExpr("*", "value AS largest", "value AS centre", "1L AS weight")


def aggregate_points(values: DataFrame, by: Sequence[str], *cuts: Column) -> DataFrame:
    """One point for all values of a group that agree in `cuts`."""
    parts = {"value": F.min, "largest": F.max, "centre": avg, "weight": count}
    summed = values.groupBy(*by, *cuts).agg(
        *(of("value").alias(n) for n, of in parts.items())
    )
    return summed.select(*by, *parts)


def moments(values: DataFrame, by: Sequence[str] = BY_COLUMN) -> DataFrame:
    """Each group's counts, centre, spread, extremes and shape. Only what is used is computed."""
    return values.groupBy(*map(quoted, by)).agg(*map(expr, _MOMENT_EXPRS))


def compute_bin_ranges(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Each group's `lo` and `hi`."""
    keys = [quoted(name) for name in by]
    return materialize_summary(
        moments(_select_non_missing(df, value, keys), by).selectExpr(
            *keys, *RANGE_EXPRS
        )
    )


def bin_no(value: str, bins: int) -> Column:
    """The number of a value's bin among equal ones from `lo` to `hi`, the last one closed."""
    place = f"floor(try_divide({bins}d * ({quoted(value)} - lo), hi - lo))"
    return expr(f"int(least({place}, {bins - 1}))")


def assign_bins(
    df: DataFrame, ranges: DataFrame, value: str, by: Sequence[str], bins: int
) -> DataFrame:
    """Add each row's range and its `bin_no`."""
    return join_lookup(df, ranges, by).withColumn("bin_no", bin_no(value, bins))


def histogram_from_points(
    points: DataFrame,
    measured: DataFrame,
    by: Sequence[str],
    bins: int,
    with_moments: bool = False,
) -> DataFrame:
    """`histogram`, from points that lie within one bin each and their groups' `moments`."""
    keys = [quoted(name) for name in by]
    shape = ("skewness", "kurtosis") if with_moments else ()
    ranges = materialize_summary(
        measured.filter("min_value IS NOT NULL").selectExpr(*keys, *RANGE_EXPRS, *shape)
    )
    every_bin = ranges.withColumn("bin_no", expr(f"explode(sequence(0, {bins - 1}))"))
    return (
        assign_bins(points, ranges, "value", by, bins)
        .unionByName(every_bin, allowMissingColumns=True)
        .groupBy(*keys, "lo", "hi", *shape, "bin_no")
        .agg(expr("coalesce(sum(weight), 0) AS n_rows"))
        .selectExpr(
            *keys,
            "bin_no",
            f"lo + bin_no * (hi - lo) / {bins} AS bin_low",
            f"lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high",
            "n_rows",
            *shape,
        )
    )


def histogram(
    df: DataFrame,
    value: str = "value",
    by: Sequence[str] = BY_COLUMN,
    bins: int = 30,
    with_moments: bool = False,
) -> DataFrame:
    """Count each group's values in equal bins from its minimum to its maximum, empty bins too.

    `with_moments` repeats the skewness and kurtosis of the unbinned values in the group's rows.
    """
    values = _select_non_missing(df, value, [quoted(name) for name in by])
    return histogram_from_points(
        _to_weighted_points(values), moments(values, by), by, bins, with_moments
    )


def density_cell_index() -> Column:
    """The number of the narrow cell that holds `value`, given `lo` and `bandwidth`."""
    return expr(f"floor((value - lo) / bandwidth * {_CELLS_PER_BANDWIDTH})")


def density_curve_from_points(
    points: DataFrame, measured: DataFrame, by: Sequence[str], n_points: int = 200
) -> DataFrame:
    """`density_curve`, from points that lie within one cell each and their groups' `moments`."""
    keys = [quoted(name) for name in by]
    last = n_points - 1
    grid = (
        "n_present AS n",
        "min_value AS lo",
        "max_value - min_value AS span",
        BANDWIDTH_EXPR,
    )
    grids = materialize_summary(
        measured.selectExpr(*keys, *grid).filter("span > 0 AND bandwidth > 0")
    )

    first_point = f"greatest(floor((centre - {_KERNEL_REACH} * bandwidth - lo) / span * {last}), 0)"
    last_point = f"least(ceil((centre + {_KERNEL_REACH} * bandwidth - lo) / span * {last}), {last})"
    reached = (
        join_lookup(points, grids, by)
        .groupBy(*keys, "n", "lo", "span", "bandwidth", density_cell_index())
        .agg(
            *map(
                expr,
                ("sum(weight * centre) / sum(weight) centre", "sum(weight) weight"),
            )
        )
        .withColumn(
            "point_no",
            expr(f"explode(sequence(int({first_point}), int({last_point})))"),
        )
    )
    every_point = grids.withColumn("point_no", expr(f"explode(sequence(0, {last}))"))
    kernel = "weight * exp(-0.5d * pow((x - centre) / bandwidth, 2)) / (n * bandwidth)"
    return (
        reached.unionByName(every_point, allowMissingColumns=True)
        .withColumn("x", expr(f"lo + point_no * span / {last}"))
        .groupBy(*keys, "point_no", "x", "bandwidth")
        .agg(expr(f"coalesce(sum({kernel}), 0d) / sqrt(2 * pi()) AS density"))
    )


def density_curve(
    df: DataFrame,
    value: str = "value",
    by: Sequence[str] = BY_COLUMN,
    points: int = 200,
) -> DataFrame:
    """A Gaussian kernel density at evenly spaced points over each group's range.

    The bandwidth follows Scott's rule. Values are first counted into narrow cells, and each cell
    is spread only over the points within the kernel's reach. A constant group has no curve.
    """
    values = _select_non_missing(df, value, [quoted(name) for name in by])
    return density_curve_from_points(
        _to_weighted_points(values), moments(values, by), by, points
    )


def outlier_side() -> Column:
    """-1 if `value` lies below the fences of `q1` and `q3`, 1 if above them, and else 0."""
    low, high = compute_iqr_bounds(col("q1"), col("q3"))
    return when(col("value") < low, -1).when(col("value") > high, 1).otherwise(0)


def box_summary_from_points(
    points: DataFrame, quartiles: DataFrame, by: Sequence[str]
) -> DataFrame:
    """`box_summary`, from points that no fence runs through and their groups' quartiles."""
    figures = [*map(quoted, by), "n_rows", *QUARTILES]
    return (
        join_lookup(points, materialize_summary(quartiles.select(*figures)), by)
        .withColumn("side", outlier_side())
        .groupBy(*figures)
        .agg(
            expr("least(min(value) FILTER (WHERE side >= 0), q1) AS whisker_low"),
            expr("greatest(max(largest) FILTER (WHERE side <= 0), q3) AS whisker_high"),
            expr("sum(if(side < 0, weight, 0)) AS n_below"),
            expr("sum(if(side > 0, weight, 0)) AS n_above"),
        )
    )


def box_summary(
    df: DataFrame, value: str = "value", by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Exact quartiles, whiskers at the furthest values within the fences, and counts beyond."""
    values = _select_non_missing(df, value, [quoted(name) for name in by])
    return box_summary_from_points(
        _to_weighted_points(values), group_quantiles(values, "value", QUARTILES, by), by
    )


def rank_by_median(boxes: DataFrame) -> DataFrame:
    """Boxes by `column_name` and `category`, each with its `place` by rising median."""
    placed = add_row_number(
        materialize_summary(boxes), struct("median", "category"), by=["column_name"]
    )
    return placed.selectExpr(
        *boxes.columns[:2], "int(place) AS place", *boxes.columns[2:]
    )


def box_summary_by_group(
    df: DataFrame, categories: Sequence[str], target: str
) -> DataFrame:
    """`box_summary` of the target for each level of each category, placed by rising median."""
    return rank_by_median(
        box_summary(values_by_level(df, categories, target), by=BY_LEVEL)
    )


def values_by_level(df: DataFrame, categories: Sequence[str], target: str) -> DataFrame:
    """The target as `value` beside each `column_name` and `category` that is not missing."""
    with_target = drop_missing(df, [target]).withColumn(
        "_y", column(target).cast("double")
    )
    levels = melt_strings(with_target, categories, keep=["_y"]).filter(
        "value IS NOT NULL"
    )
    return levels.selectExpr("column_name", "value AS category", "_y AS value")
