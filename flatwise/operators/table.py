"""Projections, filters and reshaping. Null, NaN and infinite values all count as missing."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count_if, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from flatwise.functions.columns import column, finite_or_null, quoted
from flatwise.functions.text import strip

# Spark chains the predicates it pushes down to a scan, so thousands cause a stack overflow.
_MAX_PUSHDOWN_PREDICATES = 50


def _get_columns_by_type(
    df: DataFrame, data_types: type | tuple, subset: Iterable[str] | None
) -> list[str]:
    column_types = {field.name: field.dataType for field in df.schema}
    candidates = column_types if subset is None else subset
    return [
        name for name in candidates if isinstance(column_types.get(name), data_types)
    ]


def numeric_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the numeric columns in `df`, optionally restricted to `subset`."""
    return _get_columns_by_type(df, NumericType, subset)


def text_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the string columns in `df`, optionally restricted to `subset`."""
    return _get_columns_by_type(df, StringType, subset)


def existing_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the `candidates` that are columns of `df`, preserving their order."""
    names = set(df.columns)
    return [name for name in candidates if name in names]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if any of the given columns is missing from `df`."""
    missing_cols = sorted(set(names) - set(df.columns))
    if missing_cols:
        raise ValueError(f"The table lacks the columns {missing_cols}")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*existing_columns(df, names))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Trim whitespace from every column name, then apply the `new_names` mapping."""
    stripped = (name.strip() for name in df.columns)
    return df.toDF(*(new_names.get(name, name) for name in stripped))


def nonfinite_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns (all by default)."""
    float_cols = _get_columns_by_type(df, (DoubleType, FloatType), columns)
    return df.withColumns({name: finite_or_null(name) for name in float_cols})


def strip_strings(
    df: DataFrame, columns: Iterable[str] | None = None, null_as: str | None = None
) -> DataFrame:
    """Trim the given string columns (all by default) and fill their nulls with `null_as`."""
    fallback = lit(null_as)
    return df.withColumns(
        {name: coalesce(strip(name), fallback) for name in text_columns(df, columns)}
    )


def filter_range(
    df: DataFrame,
    value: str | Column,
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Keep rows whose value is not missing and lies within the inclusive bounds."""
    value = column(value)
    meets_lower_bound = value > float("-inf") if low is None else value >= low
    meets_upper_bound = value < float("inf") if high is None else value <= high
    return df.where(meets_lower_bound & meets_upper_bound)


def filter_values(
    df: DataFrame, name: str, values: Iterable, exclude: bool = False
) -> DataFrame:
    """Keep rows whose value is in `values`, or with `exclude`, all other rows including nulls."""
    is_match = column(name).isin(list(values))
    return df.where(column(name).isNull() | ~is_match if exclude else is_match)


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a missing value in any of `columns`. Scales to thousands of columns."""
    names = existing_columns(df, columns)
    float_cols = set(_get_columns_by_type(df, (DoubleType, FloatType), names))
    is_complete = " AND ".join(
        (
            f"abs({quoted(name)}) < double('inf')"
            if name in float_cols
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in names
    )
    if len(names) <= _MAX_PUSHDOWN_PREDICATES:
        return df.where(is_complete or "true")
    flagged = with_columns_no_pushdown(df, {"_complete": expr(is_complete)})
    return flagged.where("_complete").drop("_complete")


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """Return the `k` rows with the largest `measure`. Each task emits only its local top `k`."""
    return (
        drop_missing(df, [measure])
        .orderBy(column(measure).desc(), column(tie_break))
        .limit(k)
    )


def flag_extremes(df: DataFrame, name: str, low: float, high: float) -> DataFrame:
    """Flag and return the rows whose value is outside [low, high] or is the column's min or max."""
    valid_df = drop_missing(df, [name])
    value = column(name)
    min_value, max_value = valid_df.agg(F.min(value), F.max(value)).first()
    flags = {
        "out_of_range": ~value.between(low, high),
        "is_min": value == min_value,
        "is_max": value == max_value,
    }
    return valid_df.withColumns(flags).where(" OR ".join(flags))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown for expensive expressions.

    Spark pushes a filter below a projection by inlining the expression into every comparison.
    It does not push one through a generator, so each expression here is evaluated once per row.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    computed = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed)))


def melt(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `values` to long format, returning the `keep` columns, `column_name` and `value`.

    Grouping the result by `column_name` aggregates any number of columns in one scan.
    """
    if not values:
        raise ValueError("None of the requested columns can be used")
    id_cols = [quoted(name) for name in keep]
    wide_df = df.select(
        *id_cols, *(value.alias(name) for name, value in values.items())
    )
    return wide_df.unpivot(
        id_cols, [quoted(name) for name in values], "column_name", "value"
    )


def melt_numeric(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, converting missing values to null."""
    names = numeric_columns(df, columns)
    values = melt(df, {name: column(name).cast("double") for name in names}, keep)
    return values.withColumn("value", finite_or_null("value"))


def melt_strings(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type as strings, converting missing values to null."""
    names = existing_columns(df, columns)
    string_cols = {name: column(name).cast("string") for name in names}
    return melt(nonfinite_to_null(df, names), string_cols, keep)


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in one scan, as `measure` and `n_rows`."""
    counts = df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot(
        [], [quoted(name) for name in conditions], "measure", "n_rows"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as collected aggregates."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
