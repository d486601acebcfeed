"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def exclusive_running_sum(
    amount: Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    """Sum `amount` over a group's preceding rows. Each group must be sortable by a single task."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window) - amount


def with_offsets(
    df: DataFrame,
    amount: Column,
    group_column: str,
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add `offset`, the exclusive running sum of `amount` within each `group_column` group.

    Rows are ordered by `bucket`, then by `order_by`. One window runs within each bucket and another
    over the bucket totals, so about sqrt(n) buckets keep both small for a group of n rows.
    `group_column` and `bucket` must be non-null. `df` is scanned twice.
    """
    bucketed = df.withColumn("_stretch", bucket)
    keys = [group_column, "_stretch"]
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys,
            exclusive_running_sum(col("_total"), [group_column], ["_stretch"]).alias(
                "_start"
            )
        )
    )
    return (
        bucketed.withColumn("offset", exclusive_running_sum(amount, keys, order_by))
        .join(bucket_offsets, keys)
        .withColumn("offset", col("_start") + col("offset"))
        .drop("_stretch", "_start")
    )
