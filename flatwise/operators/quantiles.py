"""Exact quantiles using iterative histogram refinement.

Spark's `percentile` collects every distinct value of a group in one task. Here each pass only
counts values per bin, which allows partial aggregation before the shuffle, and keeps the bin
containing the target rank. Values with up to four significant digits resolve in one pass, and
arbitrary doubles in at most four. Results match `percentile`: linear interpolation at position
p * (n - 1).
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, percentile_approx, when

from flatwise.functions.columns import column, finite_or_null, quoted
from flatwise.operators.joins import join_lookup
from flatwise.operators.table import melt_numeric, numeric_columns
from flatwise.runtime.storage import materialize_summary

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# Log-scale bins, each 0.01% wider than the previous one, so the first pass needs no statistics.
_MAGNITUDE_BIN = "floor(ln(abs(_value)) * 10000)"

# Later passes split the selected bin into this many sub-bins.
SUB_BINS = 1 << 16

_CONTAINS_RANK = "floor(_p * (_n - 1)) BETWEEN _below AND _below + _size - 1"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_BIN_SUMMARY = ("count(*) AS _size", "min(_value) AS _low", "max(_value) AS _high")


def _build_initial_bins(
    values: DataFrame, keys: list[str], probabilities: list[float]
) -> DataFrame:
    """Return the log-scale bin containing the target rank for each group and probability.

    `_below` counts the group's values before the bin, and `_next` is the first value after it.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY _low"
    return (
        values.groupBy(*keys, expr("signum(_value)"), expr(_MAGNITUDE_BIN))
        .agg(*map(expr, _BIN_SUMMARY))
        .selectExpr(
            *keys,
            "_size",
            "_low",
            "_high",
            f"sum(_size) OVER ({window_spec} {_UNBOUNDED_FRAME}) AS _n",
            f"sum(_size) OVER ({window_spec}) - _size AS _below",
            f"lead(_low) OVER ({window_spec}) AS _next",
        )
        .selectExpr(
            "*", f"explode(array({', '.join(f'{p!r}d' for p in probabilities)})) AS _p"
        )
        .filter(_CONTAINS_RANK)
    )


def _refine_bins(values_with_bins: DataFrame, keys: list[str]) -> DataFrame:
    """Split bins with multiple distinct values and keep the sub-bin containing the target rank."""
    sub_bin = f"if(_size <= {SUB_BINS}, _value, floor((_value - _low) / (_high - _low) * {SUB_BINS}))"
    window_spec = f"PARTITION BY {', '.join(keys)}, _p ORDER BY _low"
    return (
        values_with_bins.filter("_low < _high AND _value BETWEEN _low AND _high")
        .groupBy(*keys, "_p", "_n", "_below", "_next", expr(sub_bin))
        .agg(*map(expr, _BIN_SUMMARY))
        .selectExpr(
            *keys,
            "_size",
            "_low",
            "_high",
            "_n",
            f"_below + sum(_size) OVER ({window_spec}) - _size AS _below",
            f"coalesce(lead(_low) OVER ({window_spec}), _next) AS _next",
            "_p",
        )
        .filter(_CONTAINS_RANK)
    )


def _interpolate(resolved_bins: DataFrame, keys: list[str]) -> DataFrame:
    """Interpolate each quantile from a bin that contains a single distinct value."""
    return resolved_bins.selectExpr(
        *keys,
        "_p",
        "_n",
        "floor(_p * (_n - 1)) AS _rank",
        "_p * (_n - 1) - _rank AS _share",
        "if(_share = 0 OR _rank + 1 < _below + _size, _low, _next) AS _upper",
        "if(_upper = _low, _low, (1 - _share) * _low + _share * _upper) AS _quantile",
    )


def _compute_quantiles(
    df: DataFrame, value_col: str, probabilities: Iterable[float], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and probability, with `_n` (group size), `_p` and `_quantile`."""
    probabilities = sorted({float(p) for p in probabilities})
    if not probabilities or probabilities[0] < 0 or probabilities[-1] > 1:
        raise ValueError(f"Expected probabilities from 0 to 1, not {probabilities}")
    keys = [quoted(name) for name in by]
    values = df.selectExpr(*keys, f"double({quoted(value_col)}) AS _value")
    values = values.filter("abs(_value) < double('inf')")

    passes = [materialize_summary(_build_initial_bins(values, keys, probabilities))]
    while not passes[-1].filter("_low < _high").isEmpty():
        passes.append(
            materialize_summary(_refine_bins(join_lookup(values, passes[-1], by), keys))
        )
    return _interpolate(
        reduce(DataFrame.unionByName, passes).filter("_low = _high"), keys
    )


def group_quantiles(
    df: DataFrame, value_col: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Return exact quantiles per group, as `by`, `n_rows` and one column per named probability.

    Missing values are ignored, and groups with only missing values are omitted. Supports any
    number of groups of any size.
    """
    if not by:
        raise ValueError("Name at least one grouping column, or use column_quantiles")
    quantile_cols = (
        F.max(when(col("_p") == p, col("_quantile"))).alias(name)
        for name, p in probabilities.items()
    )
    quantiles_df = _compute_quantiles(df, value_col, probabilities.values(), by)
    return quantiles_df.groupBy(*map(quoted, by)).agg(
        F.max("_n").alias("n_rows"), *quantile_cols
    )


def column_quantiles(
    df: DataFrame, columns: Iterable[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return exact quantiles per numeric column, omitting columns with no finite values."""
    names = numeric_columns(df, columns)
    if not names:
        return {}
    quantiles_df = _compute_quantiles(
        melt_numeric(df, names), "value", probabilities, ["column_name"]
    )
    quantiles = {
        (row["column_name"], row["_p"]): row["_quantile"]
        for row in quantiles_df.collect()
    }
    return {
        name: [quantiles[name, p] for p in probabilities]
        for name in names
        if (name, probabilities[0]) in quantiles
    }


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `group_quantiles` in one pass, with each rank off by at most `rank_error` * n."""
    # Use twice the requested accuracy to absorb rounding errors when sketches are merged.
    estimates = percentile_approx(
        "_value", list(probabilities.values()), int(2 / rank_error)
    )
    keys = [quoted(name) for name in by]
    return (
        df.select(
            *keys, finite_or_null(column(value_col).cast("double")).alias("_value")
        )
        .filter("_value IS NOT NULL")
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"), estimates.alias("_estimates"))
        .withColumns(
            {name: get("_estimates", i) for i, name in enumerate(probabilities)}
        )
        .drop("_estimates")
    )
