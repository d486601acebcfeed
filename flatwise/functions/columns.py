"""Helpers for building column expressions."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

_SQL_TYPES = {str: "string", int: "int", float: "double", bool: "boolean"}


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with exactly this name. Column expressions are returned unchanged."""
    return col(quoted(name)) if isinstance(name, str) else name


def json_literal(value: list | dict, sql_type: str) -> Column:
    """Build a literal from JSON-serialisable data, sent to Spark in one call regardless of size."""
    return from_json(lit(json.dumps(value)), sql_type)


def _infer_sql_type(values: Iterable) -> str:
    types = {type(value) for value in values if value is not None} or {str}
    if types == {int, float}:
        types = {float}
    if len(types) > 1 or not types <= _SQL_TYPES.keys():
        raise TypeError(
            f"Expected only texts, only numbers or only booleans, not {types}"
        )
    return _SQL_TYPES[types.pop()]


def literal_array(values: Iterable[str | int | float | bool]) -> Column:
    """Build an array literal of all strings, all numbers or all booleans."""
    values = list(values)
    return json_literal(values, f"array<{_infer_sql_type(values)}>")


def literal_map(values: Mapping[str, str | int | float | bool]) -> Column:
    """Build a string-keyed map literal whose values are all strings, numbers or booleans."""
    return json_literal(dict(values), f"map<string,{_infer_sql_type(values.values())}>")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, no matter how often `func` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def finite_or_null(number: str | Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    number = column(number)
    return when(F.abs(number) < math.inf, number)


def row_hash(names: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 digest of the named columns for each row.

    Nulls hash the same as each other but differently from the empty string.
    """
    fields = struct(
        *(column(name).alias(str(index)) for index, name in enumerate(names))
    )
    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    digest = unhex(sha2(to_json(fields, json_options), 256))
    # A non-nullable digest lets joins skip a null check that would recompute it.
    return coalesce(digest, lit(b""))


def deterministic_uniform(key: str | Column, salt: str, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the arguments.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    bits = xxhash64(lit(f"{salt}:{seed}"), column(key))
    return shiftrightunsigned(bits, 11) / float(1 << 53)
