"""Test helpers for comparing DataFrames, running SQL in DuckDB and inspecting query plans."""

import contextlib
import io
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, converting timestamps to epoch seconds."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in arrow.columns
    ]
    return list(zip(*columns))


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list | None)]
    return exact, [f"{value:.6e}" if isinstance(value, float) else "" for value in row]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _is_close(a, b, tolerance)
    ]
    assert not mismatches[:3]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same column names and rows as the DuckDB query output."""
    expected = run_duckdb(data_dir, sql)
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))


def evaluate(
    spark: SparkSession,
    expression: Callable[[str], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each input and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, given {data_type}")
    return [
        value for _, value in sorted(df.select("place", expression("given")).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class RowCounter:
    """Counts the rows that jobs read from instrumented DataFrames, using an accumulator."""

    def __init__(self, spark: SparkSession) -> None:
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def watch_results(self, func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        return lambda *args: self.watch(func(*args))
