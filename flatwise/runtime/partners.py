"""All-reduce for summing small arrays across concurrent peer tasks.

Jobs use Spark's barrier mode, which launches all tasks together and retries all if one fails. The
built-in `allGather` takes a second per call, so arrays are exchanged through shared storage instead.
"""

import time
import uuid
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import RDD, BarrierTaskContext
from pyspark.sql import SparkSession

from flatwise.runtime.filesystem import delete_owned_path
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import scratch_path, shared_dir
from flatwise.runtime.task_files import resolve_arrow_path

register_pickle_by_value(__name__)

Result = TypeVar("Result")
# Returns the element-wise sum of the arrays that all peers pass in the same step.
AllReduce = Callable[[np.ndarray], np.ndarray]

# Cap the number of peers, since each one reads every other peer's array.
MOST_PARTNERS = 64

# Initial and maximum file polling intervals, and the timeout when waiting for a peer, in seconds.
_FIRST_PAUSE, _LONGEST_PAUSE = 1e-4, 0.05
_TIMEOUT_SECONDS = 600


def get_peer_slots(spark: SparkSession) -> int:
    """Return the maximum number of peer tasks in a barrier job.

    Return 0 if dynamic allocation is enabled or Arrow cannot access the shared directory.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    try:
        fs, directory = resolve_arrow_path(shared_dir(spark))
        if fs.get_file_info(directory).type != FileType.Directory:
            return 0
    except (OSError, pa.ArrowException):
        return 0
    context = spark.sparkContext._jsc.sc()
    profile = context.resourceProfileManager().defaultResourceProfile()
    return min(context.maxNumConcurrentTasks(profile), MOST_PARTNERS)


class _Peer:
    """A barrier task's endpoint in the file-based all-reduce."""

    def __init__(self, directory: str) -> None:
        context = BarrierTaskContext.get()
        self._store, self._folder = resolve_arrow_path(directory)
        self._store.create_dir(self._folder)
        # Use new peer IDs on each attempt to avoid reading stale files from a failed one.
        self._names = context.allGather(uuid.uuid4().hex)
        self._name = self._names[context.partitionId()]
        self._step = 0

    def _path(self, name: str, step: int) -> str:
        return f"{self._folder}/{name}-{step}"

    def _read(self, name: str) -> np.ndarray:
        path = self._path(name, self._step)
        poll_interval = _FIRST_PAUSE
        deadline = time.monotonic() + _TIMEOUT_SECONDS
        while not self._store.get_file_info(path).is_file:
            if time.monotonic() > deadline:
                raise TimeoutError(f"No task has written {path}; is the folder shared?")
            time.sleep(poll_interval)
            poll_interval = min(poll_interval * 1.1, _LONGEST_PAUSE)
            if poll_interval == _LONGEST_PAUSE:
                # A network file system may cache a negative lookup until the directory is listed.
                self._store.get_file_info(FileSelector(self._folder))
        with self._store.open_input_file(path) as stream:
            return np.frombuffer(stream.read_buffer())

    def add_up(self, local_array: np.ndarray) -> np.ndarray:
        """Sum float64 arrays element-wise across all peers. Every peer sums in the same order."""
        path = self._path(self._name, self._step)
        with self._store.open_output_stream(f"{path}-unfinished") as stream:
            stream.write(local_array.tobytes())
        self._store.move(f"{path}-unfinished", path)
        total = sum(
            local_array.ravel() if name == self._name else self._read(name)
            for name in self._names
        )
        if self._step:
            # Safe to delete: every peer has written this step, so all have read the previous one.
            self._store.delete_file(self._path(self._name, self._step - 1))
        self._step += 1
        return total.reshape(local_array.shape)


def run_as_partners(rdd: RDD, task_fn: Callable[[Any, AllReduce], Result]) -> Result:
    """Run `task_fn` on each partition's only item in barrier mode and return partition 0's result.

    `rdd` must have at most `get_peer_slots` partitions and no `coalesce` since its last shuffle.
    """
    spark = SparkSession.active()
    exchange_dir = scratch_path(spark, "sums")

    def run_partition(
        partition_id: int, items: Iterator
    ) -> Iterator[tuple[int, Result]]:
        (item,) = items
        result = task_fn(item, _Peer(exchange_dir).add_up)
        if partition_id == 0:
            yield partition_id, result

    try:
        # Spark retries a failed barrier stage only if a shuffle follows it.
        return (
            rdd.barrier()
            .mapPartitionsWithIndex(run_partition)
            .partitionBy(1, int)
            .collect()[0][1]
        )
    finally:
        delete_owned_path(spark, exchange_dir)
