"""Join per-key results back to the source rows, handling high key cardinality and skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from flatwise.functions.columns import quoted
from flatwise.runtime.storage import materialize_summary

# Maximum lookup table size for a broadcast join.
BROADCAST_BYTES = 64 << 20

# Above that size, hot keys are salted to spread their rows across tasks.
MAX_HOT_KEYS = 2_000
ROWS_PER_SALT = 100_000
SKEW_SAMPLE_FRACTION = 0.01

_FIELD_OVERHEAD_BYTES = 16


def measure_size_bytes(df: DataFrame) -> int:
    """Return the size of a flat DataFrame in bytes, from its data rather than plan estimates."""
    varlen_columns = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    length_exprs = [
        f"coalesce(octet_length({quoted(name)}), 0)" for name in varlen_columns
    ]
    row_bytes = " + ".join(
        [f"{_FIELD_OVERHEAD_BYTES * len(df.columns)}L", *length_exprs]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null join keys as equal."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join with salted hot keys. Sampling affects performance, never the result."""
    sample_by_key = df.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(*map(quoted, on))
    salts = ceil(count("*") / (SKEW_SAMPLE_FRACTION * ROWS_PER_SALT)).alias("_salts")
    top_keys = (
        sample_by_key.agg(salts)
        .filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize_summary(top_keys))

    # The partition id spreads out exact duplicates. Unlike a random salt, it is stable on retries.
    hashable_columns = (
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    n_salts = coalesce("_salts", lit(1))
    salted = _null_safe_join(df, hot_keys, on, "left").withColumn(
        "_salt", pmod(row_hash, n_salts)
    )
    replicated = _null_safe_join(lookup, hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return _null_safe_join(
        salted.drop("_salts"), replicated.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one or a few rows per key onto `df`, using null-safe equality.

    The lookup table is broadcast only if it is small enough. It is read more than once, so it
    should be materialized first.
    """
    if not on:
        raise ValueError("Name at least one key column")
    if lookup.isLocal() or measure_size_bytes(lookup) <= BROADCAST_BYTES:
        return _null_safe_join(df, broadcast(lookup), on, how)
    if df.isStreaming:
        return _null_safe_join(df, lookup, on, how)
    return _salted_join(df, lookup, on, how)
