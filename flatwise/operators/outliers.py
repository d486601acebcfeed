"""Univariate outlier detection using IQR bounds or z-scores.

Missing values are never outliers. Absent and non-numeric columns are skipped.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, stddev_samp, when

from flatwise.functions.columns import column
from flatwise.operators.joins import join_lookup
from flatwise.operators.quantiles import approximate_quantiles, column_quantiles
from flatwise.operators.stage import require_choice
from flatwise.operators.table import (
    count_where,
    create_local_df,
    melt_numeric,
    nonfinite_to_null,
    numeric_columns,
)
from flatwise.runtime.storage import materialize_summary

DEFAULT_THRESHOLD = 1.5


def compute_iqr_bounds(q1, q3, threshold: float = DEFAULT_THRESHOLD) -> tuple:
    """Return the bounds `threshold` IQRs below `q1` and above `q3` (numbers or Columns)."""
    margin = threshold * (q3 - q1)
    return q1 - margin, q3 + margin


def _flag_iqr_outliers(
    df: DataFrame, names: Sequence[str], threshold: float
) -> dict[str, Column]:
    return {
        name: ~column(name).between(*compute_iqr_bounds(q1, q3, threshold))
        for name, (q1, q3) in column_quantiles(df, names, [0.25, 0.75]).items()
    }


def _flag_zscore_outliers(
    df: DataFrame, names: Sequence[str], threshold: float
) -> dict[str, Column]:
    stats_df = (
        melt_numeric(df, names)
        .groupBy("column_name")
        .agg(avg("value"), stddev_samp("value"), F.min("value") < F.max("value"))
    )
    return {
        name: F.abs(column(name) - mean) / stddev > threshold
        for name, mean, stddev, has_variance in stats_df.collect()
        if has_variance and stddev > 0
    }


METHODS = {"iqr": _flag_iqr_outliers, "z-score": _flag_zscore_outliers}


def build_outlier_flags(
    df: DataFrame,
    columns: Iterable[str],
    method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
) -> dict[str, Column]:
    """Fit bounds on `df` and return a non-null boolean outlier flag for each column."""
    require_choice("outlier method", method, METHODS)
    names = numeric_columns(df, columns)
    conditions = METHODS[method](df, names, threshold) if names else {}
    flags = dict.fromkeys(names, lit(False))
    for name, condition in conditions.items():
        is_finite = F.abs(column(name).cast("double")) < float("inf")
        flags[name] = (condition & is_finite).eqNullSafe(True)
    return flags


@dataclass(frozen=True)
class OutlierRemovalResult:
    """The retained rows and a report with `column_name` and `n_removed` columns."""

    kept: DataFrame
    report: DataFrame


def remove_outliers(
    df: DataFrame,
    columns: Iterable[str],
    method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
) -> OutlierRemovalResult:
    """Remove outlier rows column by column, fitting each column's bounds on the remaining rows."""
    require_choice("outlier method", method, METHODS)
    names = numeric_columns(df, columns)
    if not names:
        empty_report = create_local_df(
            df.sparkSession, [], "column_name string, n_removed long"
        )
        return OutlierRemovalResult(df, empty_report)

    is_retained = lit(True)
    removal_conditions = {}
    for name in names:
        is_outlier = build_outlier_flags(
            df.filter(is_retained), [name], method, threshold
        )[name]
        removal_conditions[name] = is_retained & is_outlier
        is_retained &= ~is_outlier
    return OutlierRemovalResult(
        kept=nonfinite_to_null(df.filter(is_retained), names),
        report=count_where(df, removal_conditions).toDF("column_name", "n_removed"),
    )


def nullify_outliers(
    df: DataFrame,
    columns: Iterable[str],
    method: str = "iqr",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replace outliers with null, keeping every row. Columns are processed independently."""
    flags = build_outlier_flags(df, columns, method, threshold)
    nullified = {
        name: when(~is_outlier, column(name)) for name, is_outlier in flags.items()
    }
    return nonfinite_to_null(df.withColumns(nullified), flags)


def build_approximate_iqr_report(
    df: DataFrame,
    columns: Iterable[str],
    threshold: float = DEFAULT_THRESHOLD,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each column's approximate IQR bounds and the exact count of values outside them."""
    values = melt_numeric(df, columns)
    keys = ["column_name"]
    quartiles = approximate_quantiles(
        values, "value", {"q1": 0.25, "q3": 0.75}, keys, rank_error
    )
    low, high = compute_iqr_bounds(col("q1"), col("q3"), threshold)
    bounds = materialize_summary(
        quartiles.withColumnRenamed("n_rows", "n_present").withColumns(
            {"fence_low": low, "fence_high": high}
        )
    )
    outlier_count = expr(
        "count_if(value < fence_low OR value > fence_high) AS n_outliers"
    )
    return join_lookup(values, bounds, keys).groupBy(*bounds.columns).agg(outlier_count)
