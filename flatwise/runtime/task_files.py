"""Direct file I/O for Python tasks in the application's shared directory."""

import uuid
import warnings
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import scratch_path

register_pickle_by_value(__name__)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve `path` to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def create_task_dir(spark: SparkSession, label: str) -> str | None:
    """Create a directory for task files and return its path.

    Warn and return None if Arrow cannot access the storage.
    """
    path = scratch_path(spark, label)
    try:
        fs, fs_path = resolve_arrow_path(path)
        fs.create_dir(fs_path)
    except (OSError, pa.ArrowException) as error:
        warnings.warn(
            f"The {label} stays in memory, as Arrow cannot write to {path}: {error}"
        )
        return None
    return path


def write_file(directory: str, content: bytes | pa.Buffer) -> str:
    """Write a uniquely named file and return its path. Each task attempt writes a separate file."""
    path = f"{directory}/{uuid.uuid4().hex}"
    fs, fs_path = resolve_arrow_path(path)
    with fs.open_output_stream(fs_path) as stream:
        stream.write(content)
    return path


def read_file(path: str) -> pa.Buffer:
    """Read a file as a buffer. Files on a mounted disk are memory-mapped and loaded on demand."""
    fs, fs_path = resolve_arrow_path(path)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(fs_path) as stream:
        return stream.read_buffer()
