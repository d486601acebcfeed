"""Order-dependent operations that avoid a window over an entire table or group.

Rows are range-partitioned by sort key into blocks of bounded size. Windows run within each block,
and a summary table with one row per block supplies the state from preceding blocks.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from flatwise.functions.columns import (
    column,
    literal_array,
    quoted,
    deterministic_uniform,
)
from flatwise.operators.table import nonfinite_to_null

# Target block size. Blocks get larger if the boundaries would exceed the count or byte limit.
ROWS_PER_BLOCK = 5_000
MAX_BLOCKS = 1 << 16
BOUNDARY_BYTES = 4 << 20


def _sample_boundaries(keys: DataFrame) -> str:
    """Sample about one `key` per block (fewer for long keys) into a sorted JSON array."""
    has_strings = "string" in keys.dtypes[0][1]
    key_bytes_expr = (
        "avg(octet_length(to_json(struct(key))))" if has_strings else "NULL"
    )
    n_rows, mean_bytes = keys.selectExpr(
        "count(*)", f"coalesce({key_bytes_expr}, 1d)"
    ).first()
    n_bounds = min(
        n_rows // ROWS_PER_BLOCK, MAX_BLOCKS, int(BOUNDARY_BYTES / mean_bytes)
    )
    if not n_bounds:
        return "[]"
    sample = keys.filter(
        deterministic_uniform("key", "block", 0) < n_bounds / n_rows
    ).limit(2 * n_bounds)
    return sample.select(to_json(sort_array(collect_set("key")))).first()[0]


def assign_range_block(df: DataFrame, sort_key: str | Column) -> Column:
    """Return a block id that is non-decreasing in `sort_key`, giving blocks of similar size.

    Boundaries are hash-sampled from the data, so gaps and clusters in the sort key do not
    matter. They are inlined as literals, so every scan assigns a row to the same block.
    """
    sort_key = column(sort_key)
    keys = df.select(sort_key.alias("key"))
    bounds_json = _sample_boundaries(keys)
    bounds = from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType))

    def bisect(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    depth = max(len(json.loads(bounds_json)).bit_length(), 1)
    steps = literal_array(1 << power for power in reversed(range(depth)))
    return coalesce(aggregate(steps, lit(0), bisect), lit(0))


def add_row_number(
    df: DataFrame, sort_key: str | Column, by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add a 1-based row number per group by ascending `sort_key` (a struct for multiple keys).

    Groups can be any size. `df` is read more than once, so it should be materialized first.
    """
    sort_key = column(sort_key)
    keyed_df = df.withColumn("_group", struct(lit(0), *map(quoted, by)))
    if df.isLocal():
        row_number = F.row_number().over(Window.partitionBy("_group").orderBy(sort_key))
        return (
            keyed_df.coalesce(1)
            .withColumn(name, row_number.cast("long"))
            .drop("_group")
        )

    block_df = keyed_df.withColumn("_block", assign_range_block(df, sort_key))
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_block"))
    offsets_df = (
        block_df.groupBy("_group", "_block")
        .count()
        .select("_group", "_block", (running_count - col("count")).alias("_before"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_group", "_block").orderBy(sort_key)
    )
    return (
        block_df.withColumn(name, block_row_number)
        .join(offsets_df, ["_group", "_block"])
        .select(*map(quoted, df.columns), (col("_before") + column(name)).alias(name))
    )


def forward_fill(df: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Fill missing values with the column's last valid value, with no lookback limit.

    `order_by` must be unique and non-null. Leading missing values remain null.
    """
    sort_key = column(order_by)
    block_df = nonfinite_to_null(df, columns).withColumn(
        "_block", assign_range_block(df, sort_key)
    )
    aliases = {name: f"_carried_{i}" for i, name in enumerate(columns)}

    last_values_df = block_df.groupBy("_block").agg(
        *(
            max_by(column(name), when(column(name).isNotNull(), sort_key)).alias(alias)
            for name, alias in aliases.items()
        )
    )
    # This unpartitioned window has one row per block, so `MAX_BLOCKS` bounds its size.
    prior_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior_values_df = last_values_df.withColumns(
        {
            alias: last(alias, ignorenulls=True).over(prior_blocks)
            for alias in aliases.values()
        }
    )

    window = (
        Window.partitionBy("_block")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_filled_df = block_df.withColumns(
        {name: last(column(name), ignorenulls=True).over(window) for name in columns}
    )
    return (
        block_filled_df.join(prior_values_df, "_block", "left")
        .withColumns(
            {name: coalesce(column(name), alias) for name, alias in aliases.items()}
        )
        .select(*map(quoted, df.columns))
    )
