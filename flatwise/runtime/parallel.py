"""Concurrency and partitioning helpers that improve cluster utilization."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions, `max_workers` at a time, and return their results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    After a failure, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Spark reads a Parquet row group in one task, so a small table would be parsed by one core.
    Rows are hash-partitioned by the first column, which should be an ID. A scan that already uses
    most cores is returned unchanged, so large tables are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_cores // 2 < num_splits <= 2 * num_cores:
        # Input splits are byte ranges, so a large row group can leave some of them empty.
        num_splits = df.select(spark_partition_id()).distinct().count()
    return df if num_splits > num_cores // 2 else df.repartition(num_cores, df[0])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count for a shuffle that precedes expensive work.

    Without one, Spark would coalesce the partitions based on data size alone.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
