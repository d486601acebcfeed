"""Path and small-file utilities for any file system that Spark can access."""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate
from pathlib import Path

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names of a directory in arbitrary order.

    A file yields its own name, and a missing path yields nothing.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def list_files_recursive(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Recursively yield file URIs for a glob pattern, including hidden files that Spark skips."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or ())
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        else:
            yield status.getPath().toUri().toString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file without running a Spark job. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The file must not already exist."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path, then rename it to `path` once complete."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, content)
    rename(spark, temp_path, path)


def _mounted(spark: SparkSession, path: str) -> Path | None:
    """Return the local path if `path` is on a mounted file system, otherwise None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def concat_files(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate `parts` in order into a file on shared storage that must not already exist.

    On a mounted file system, one task per part copies it to its byte offset. Other file systems
    allow only one writer per file, so the parts are streamed sequentially through a small buffer.
    """
    target, *sources = (_mounted(spark, name) for name in (path, *parts))
    if not (target and all(sources)):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path, False)) as sink:
            for part_fs, part_path in (
                _resolve_hadoop_path(spark, name) for name in parts
            ):
                with closing(part_fs.open(part_path)) as source:
                    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        source, sink, _COPY_BUFFER_BYTES
                    )
        return

    def copy_part(path_and_offset: tuple[Path, int]) -> None:
        with path_and_offset[0].open("rb") as source, target.open("r+b") as sink:
            sink.seek(path_and_offset[1])
            shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)

    target.parent.mkdir(parents=True, exist_ok=True)
    target.touch(exist_ok=False)
    offsets = accumulate((source.stat().st_size for source in sources), initial=0)
    spark.sparkContext.parallelize(zip(sources, offsets), len(sources) or 1).foreach(
        copy_part
    )


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Use only on paths that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
