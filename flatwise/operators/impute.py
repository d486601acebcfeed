"""Missing value imputation. Null, NaN and infinity count as missing; empty strings do not."""

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import groupby
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, count, lit

from flatwise.functions.columns import column, finite_or_null, quoted
from flatwise.operators.ordering import forward_fill
from flatwise.operators.quantiles import column_quantiles
from flatwise.operators.stage import Stage, require_choice, declare_param
from flatwise.operators.table import (
    drop_missing,
    existing_columns,
    nonfinite_to_null,
    numeric_columns,
)
from flatwise.runtime.parallel import run_concurrently


def column_means(df: DataFrame, columns: Iterable[str]) -> dict[str, float]:
    """Return the mean of each numeric column, skipping columns with no values."""
    names = numeric_columns(df, columns)
    if not names:
        return {}
    means = df.agg(
        *(avg(finite_or_null(column(name).cast("double"))) for name in names)
    ).first()
    return {name: mean for name, mean in zip(names, means) if mean is not None}


def column_medians(df: DataFrame, columns: Iterable[str]) -> dict[str, float]:
    """Return the exact median of each numeric column, skipping columns with no values."""
    return {
        name: median for name, (median,) in column_quantiles(df, columns, [0.5]).items()
    }


def column_modes(df: DataFrame, columns: Iterable[str]) -> dict[str, Any]:
    """Return each column's mode (the smallest value on ties), skipping columns with no values.

    Values are counted with a grouped aggregation, so high-cardinality columns are safe. One
    grouping set per column lets columns of different types share a single scan.
    """
    names = existing_columns(df, columns)
    if not names:
        return {}
    keys = [quoted(name) for name in names]
    counts_df = (
        nonfinite_to_null(df, names)
        .groupingSets([[key] for key in keys], *keys)
        .agg(count("*").alias("_count"))
    )
    modes = counts_df.selectExpr(
        *(
            f"min(struct(-_count, {key})) FILTER (WHERE {key} IS NOT NULL)"
            for key in keys
        )
    ).first()
    return {name: mode[1] for name, mode in zip(names, modes) if mode is not None}


_STATISTICS = {"mean": column_means, "median": column_medians, "mode": column_modes}

LEARNED_STRATEGIES = (*_STATISTICS, "constant")
STRATEGIES = (*LEARNED_STRATEGIES, "ffill", "drop")


def fill_missing(df: DataFrame, fills: Mapping[str, Any]) -> DataFrame:
    """Replace missing values with each column's fill value.

    Integer columns are widened for fractional values, and strings are cast to the column's type.
    """

    def build_fill_literal(name: str) -> Column:
        value = lit(fills[name])
        return (
            value.cast(df.schema[name].dataType)
            if isinstance(fills[name], str)
            else value
        )

    names = existing_columns(df, fills)
    fill_exprs = {
        name: coalesce(column(name), build_fill_literal(name)) for name in names
    }
    return nonfinite_to_null(df, names).withColumns(fill_exprs)


class ImputerModel(Stage, Model):
    """Replaces missing values with the fitted fill values."""

    fills = declare_param(
        "fills", "the value for each column's gaps; None leaves them null"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_missing(dataset, self.get("fills"))


class Imputer(Stage, Estimator):
    """Learns a fill value per column. Columns missing from the DataFrame are skipped."""

    strategies = declare_param(
        "strategies", "mean, median, mode or constant for each column"
    )
    fill_value = declare_param("fill_value", "what the constant strategy fills in")
    defaults = {"fill_value": None}

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        strategies = self.get("strategies")
        by_strategy: dict[str, list[str]] = {}
        for name in existing_columns(dataset, strategies):
            require_choice("strategy", strategies[name], LEARNED_STRATEGIES)
            by_strategy.setdefault(strategies[name], []).append(name)

        fills = dict.fromkeys(existing_columns(dataset, strategies))
        fills.update(
            dict.fromkeys(by_strategy.pop("constant", ()), self.get("fill_value"))
        )
        jobs = (
            partial(_STATISTICS[stat], dataset, names)
            for stat, names in by_strategy.items()
        )
        for column_stats in run_concurrently(dataset.sparkSession, jobs):
            fills.update(column_stats)
        return ImputerModel(fills=fills)


def impute(
    df: DataFrame,
    strategies: Mapping[str, str],
    fill_value: Any = None,
    order_by: str | None = None,
) -> DataFrame:
    """Handle each column's missing values with one of `STRATEGIES`, in the order given.

    'drop' removes rows before statistics are computed for later columns. 'ffill' orders by the
    unique column `order_by`, and 'constant' fills with `fill_value`.
    """
    for strategy in strategies.values():
        require_choice("strategy", strategy, STRATEGIES)
    if "ffill" in strategies.values() and order_by is None:
        raise ValueError("The ffill strategy needs an order_by column")

    # Filling a column never affects the others, so statistics can be computed on unfilled rows.
    result = fit_df = df
    ordered_columns = existing_columns(df, strategies)
    for is_drop, group in groupby(
        ordered_columns, key=lambda name: strategies[name] == "drop"
    ):
        names = list(group)
        if is_drop:
            result = drop_missing(result, names)
            fit_df = drop_missing(fit_df, names)
            continue
        ffill_columns = [name for name in names if strategies[name] == "ffill"]
        to_fit = {name: strategies[name] for name in names if name not in ffill_columns}
        result = (
            Imputer(strategies=to_fit, fill_value=fill_value)
            .fit(fit_df)
            .transform(result)
        )
        if ffill_columns:
            result = forward_fill(result, ffill_columns, order_by)
    return result
