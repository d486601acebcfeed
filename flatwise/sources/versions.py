"""Versioned tables stored as an append-only sequence of immutable Parquet directories.

A version is committed once Spark writes its `_SUCCESS` marker, so readers never see a partial
write. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from flatwise.runtime.filesystem import list_dir, exists

FULL = "full"
CHANGES = "changes"

_VERSION_PATTERN = re.compile(rf"([0-9]{{12}})-({FULL}|{CHANGES})")


def _list_versions_desc(spark: SparkSession, table_dir: str) -> list[str]:
    return sorted(
        filter(_VERSION_PATTERN.fullmatch, list_dir(spark, table_dir)), reverse=True
    )


def add_version(df: DataFrame, table_dir: str, kind: str = FULL) -> None:
    """Write the next version: a `FULL` snapshot, or the `CHANGES` since the previous version."""
    versions = _list_versions_desc(df.sparkSession, table_dir)
    next_version = (
        int(_VERSION_PATTERN.fullmatch(versions[0])[1]) + 1 if versions else 0
    )
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{table_dir}/{next_version:012d}-{kind}")


def list_live_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Return the paths of the latest committed snapshot and the changes committed after it."""
    live_paths: list[str] = []
    for name in _list_versions_desc(spark, table_dir):
        if exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            live_paths.insert(0, f"{table_dir}/{name}")
            if name.endswith(FULL):
                return live_paths
    return []


def list_superseded_versions(spark: SparkSession, table_dir: str) -> Iterator[str]:
    """Return the paths that new readers no longer need, for a retention policy to expire."""
    live_paths = list_live_versions(spark, table_dir)
    paths = (f"{table_dir}/{name}" for name in _list_versions_desc(spark, table_dir))
    return (path for path in paths if live_paths and path < live_paths[0])
