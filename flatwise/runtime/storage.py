"""Checkpointing and staging for intermediate results that must survive executor loss.

Data is stored in the shared directory configured by `spark.checkpoint.dir`.
Each application has its own subdirectory, which is needed only until the application ends.
"""

import functools
import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flatwise.runtime.filesystem import qualify_path, delete_owned_path
from flatwise.runtime.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A summary within both limits may be held in driver memory.
LOCAL_ROWS = 10_000
MAX_LOCAL_BYTES = 16 << 20

_staging_dir_lock = threading.Lock()
_staged_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="flatwise-", ignore_cleanup_errors=True)


def shared_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on storage shared by all executors.

    Configuring one is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _staging_dir_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir:
            if current_dir is None or not current_dir.startswith(
                qualify_path(spark, configured_dir) + "/"
            ):
                context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            context.setCheckpointDir(_get_local_temp_dir().name)
        return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitions and their row order."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet so that later scans benefit from column pruning."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def extend(staged_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append `new_df` to a table created by `stage` and reload it. Missing columns become null."""
    path = _staged_paths[staged_df]
    staged_df.limit(0).unionByName(new_df, allowMissingColumns=True).write.parquet(
        path, mode="append"
    )
    extended_df = staged_df.sparkSession.read.schema(staged_df.schema).parquet(path)
    _staged_paths[extended_df] = path
    return extended_df


def delete_staged(*dfs: DataFrame) -> None:
    """Delete tables created by `stage`. Call only after all downstream results are materialized.

    Other DataFrames are ignored, so this never deletes a caller's own data.
    """
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            delete_owned_path(df.sparkSession, path)


def collect_if_small(df: DataFrame) -> DataFrame | None:
    """Return a local copy of `df`, or None if it exceeds `LOCAL_ROWS` or `MAX_LOCAL_BYTES`."""
    head = df.limit(LOCAL_ROWS + 1).toArrow()
    if head.num_rows > LOCAL_ROWS or head.nbytes > MAX_LOCAL_BYTES:
        return None
    return df.sparkSession.createDataFrame(head, df.schema)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary so that it can be reused without recomputation.

    A small summary becomes a local relation (`isLocal()` is true); a large one is checkpointed.
    """
    local_df = collect_if_small(summary_df)
    return checkpoint(summary_df) if local_df is None else local_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors for an iterative job and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
