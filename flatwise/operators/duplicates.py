"""Deduplicate reposts (rows that differ only by id). Nulls match nulls but not empty strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, min_by, row_number

from flatwise.functions.columns import column, row_hash, quoted
from flatwise.operators.ordering import assign_range_block


def _get_dedup_columns(
    df: DataFrame, id_column: str, subset: Sequence[str] | None
) -> list[str]:
    return (
        list(subset) if subset else [name for name in df.columns if name != id_column]
    )


def drop_duplicates(
    df: DataFrame, id_column: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on `subset` (default: all non-id columns), keeping the row with the lowest id.

    Uses a single aggregation, so any number of duplicates are combined map-side before the shuffle.
    """
    keys = _get_dedup_columns(df, id_column, subset)
    row_id = column(id_column)
    value_columns = [
        name for name in df.columns if name != id_column and name not in keys
    ]
    first_values = [min_by(column(name), row_id).alias(name) for name in value_columns]
    deduped_df = df.groupBy(*map(quoted, keys)).agg(
        F.min(row_id).alias(id_column), *first_values
    )
    return deduped_df.select(*map(quoted, df.columns))


def build_duplicate_report(
    df: DataFrame, id_column: str, subset: Sequence[str] | None = None
) -> DataFrame:
    """Report the rows `drop_duplicates` removes: id, `first_<id>`, `copy_no` and `group_size`.

    Only ids and row hashes are shuffled. Duplicates are numbered within id range blocks to spread
    skewed groups across tasks. One row per block then gives that block's offset in its group.
    """
    keyed_df = df.select(
        column(id_column).alias("id"),
        row_hash(_get_dedup_columns(df, id_column, subset)).alias("content"),
        assign_range_block(df, id_column).alias("block"),
    )
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    block_window = Window.partitionBy("content", "block").orderBy("id")
    numbered_df = keyed_df.withColumns(
        {
            "place": row_number().over(block_window),
            "size": count("*").over(block_window.rowsBetween(*unbounded_frame)),
        }
    )
    group_window = Window.partitionBy("content").orderBy("block")
    offsets_df = numbered_df.filter("place = 1").select(
        "content",
        "block",
        first("id").over(group_window).alias("first_id"),
        (F.sum("size").over(group_window) - col("size")).alias("before"),
        F.sum("size")
        .over(group_window.rowsBetween(*unbounded_frame))
        .alias("group_size"),
    )
    return (
        numbered_df.join(offsets_df.filter("group_size > 1"), ["content", "block"])
        .select(
            col("id").alias(id_column),
            col("first_id").alias(f"first_{id_column}"),
            expr("before + place AS copy_no"),
            "group_size",
        )
        .filter("copy_no > 1")
    )
