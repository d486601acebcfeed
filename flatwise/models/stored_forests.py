"""Forests kept on shared storage because their node count scales with the training data.

The driver holds only the top levels of each tree. Each training task writes the subtrees it grows
to part files, and prediction tasks read those files one at a time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from flatwise.models.trees import TreeEnsemble, Trees, as_matrix, pick
from flatwise.runtime.filesystem import delete_owned_path
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.task_files import read_file, create_task_dir, write_file

register_pickle_by_value(__name__)

# Score rows in batches of about this many feature values to amortise reading the part files.
CELLS_PER_READING = 1 << 21
_PARTS_PER_TASK = 4

# Subtrees serialised in Arrow IPC format, or the path of the file that contains them.
Part = bytes | str


def _store_part(folder: str | None, content: bytes | pa.Buffer) -> Part:
    return write_file(folder, content) if folder else bytes(content)


def _read_part_bytes(part: Part) -> bytes | pa.Buffer:
    return read_file(part) if isinstance(part, str) else part


def write_part(folder: str | None, subtrees: Trees) -> Part:
    """Serialise subtrees to a new file in `folder`, or to in-memory bytes if it is None."""
    nodes = pa.record_batch(subtrees._asdict())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, nodes.schema) as writer:
        writer.write(nodes)
    return _store_part(folder, sink.getvalue())


def read_part(limits: tuple[float, int] | None, part: Part) -> Trees:
    """Read subtrees written by `write_part`, pruning them to `limits` if given."""
    nodes = pa.ipc.open_stream(_read_part_bytes(part)).read_next_batch()
    subtrees = Trees(*(values.to_numpy() for values in nodes.columns))
    return subtrees.cut_back(*limits) if limits else subtrees


class Grove(NamedTuple):
    """Trees split into in-memory top levels (`top`) and serialised subtrees (`parts`).

    Each part is paired with the leaves of `top` that its first nodes replace. If `limits` is set
    to (maximum depth, minimum split size), parts are pruned on read.
    """

    top: Trees
    parts: list[tuple[np.ndarray, Part]]
    limits: tuple[float, int] | None = None

    @classmethod
    def joined(cls, groves: Sequence["Grove"]) -> "Grove":
        """Concatenate the trees of several `Grove` instances."""
        parts, offset = [], 0
        for grove in groves:
            parts += [(leaves + offset, part) for leaves, part in grove.parts]
            offset += len(grove.top.left)
        return cls(Trees.joined([grove.top for grove in groves]), parts)

    def cut_back(self, depth: float, min_split: int) -> "Grove":
        """Return the trees pruned to these limits, sharing the same underlying parts."""
        return Grove(
            self.top.cut_back(depth, min_split), self.parts, (depth, min_split)
        )

    def fetched(self) -> Trees:
        """Load all parts into memory and return the complete trees."""
        loaded_parts = [
            (leaves, read_part(self.limits, part)) for leaves, part in self.parts
        ]
        return self.top.grafted(loaded_parts).reachable()

    def reached(self, x: np.ndarray, field: str) -> Iterator[np.ndarray]:
        """For each tree, yield the `field` value of the leaf reached by each row of matrix `x`."""
        node_to_part, node_to_root = np.full((2, len(self.top.left)), -1)
        for part_id, (leaves, _) in enumerate(self.parts):
            node_to_part[leaves], node_to_root[leaves] = part_id, np.arange(len(leaves))
        columns = np.ascontiguousarray(x.T)
        read_cached = lru_cache(1)(partial(read_part, self.limits))
        for nodes in self.top.routes.leaves_by_tree(columns.T, self.top.roots):
            values = pick(getattr(self.top, field), nodes)
            part_ids = pick(node_to_part, nodes)
            order = part_ids.argsort(kind="stable")
            for row_idx in np.split(
                order, np.flatnonzero(np.diff(part_ids[order])) + 1
            ):
                if part_ids[row_idx[0]] >= 0:
                    subtrees = read_cached(self.parts[part_ids[row_idx[0]]][1])
                    leaves = subtrees.routes.follow(
                        columns, row_idx, node_to_root[nodes[row_idx]]
                    )
                    values[row_idx] = pick(getattr(subtrees, field), leaves)
            yield values


def _iter_matrices(
    batches: Iterator[pa.ListArray], min_cells: int
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(as_matrix(batch))
        if sum(x.size for x in buffer) >= min_cells:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _gains(n_features: int, trees: Trees) -> np.ndarray:
    return np.bincount(trees.feature, trees.gain, n_features)


class StoredForest(TreeEnsemble):
    """An ensemble that predicts, saves and loads without collecting its subtrees to the driver."""

    _grove: Grove | None = None
    _folder: str | None = None

    @classmethod
    def in_folder(cls, folder: str, grove: Grove, **settings) -> "StoredForest":
        """Create a model from newly trained trees whose parts are in the dedicated `folder`."""
        model = cls(**settings)
        model._folder, model._grove = folder, grove
        return model

    @property
    def grove(self) -> Grove:
        """The top levels and parts. For a loaded model, tasks write the parts on first access."""
        if self._grove is None:
            parts_df = self.tables["parts"]
            store_part = partial(
                _store_part, create_task_dir(parts_df.sparkSession, "forest")
            )
            parts = sorted(
                parts_df.rdd.map(
                    lambda row: (row.leaves, store_part(row.content))
                ).collect()
            )
            self._grove = Grove(
                super().trees, [(np.array(leaves), part) for leaves, part in parts]
            )
        return self._grove

    @property
    def trees(self) -> Trees:
        """The complete trees. The caller must ensure that they fit in driver memory."""
        return self.grove.fetched()

    def _parts(self) -> RDD:
        n_tasks = max(math.ceil(len(self.grove.parts) / _PARTS_PER_TASK), 1)
        parts_rdd = SparkSession.active().sparkContext.parallelize(
            self.grove.parts, n_tasks
        )
        return parts_rdd.mapValues(partial(read_part, self.grove.limits))

    def _as_tables(self) -> dict[str, DataFrame]:
        parts = self._parts().map(
            lambda entry: (entry[0].tolist(), write_part(None, entry[1]))
        )
        parts = parts.toDF("leaves array<long>, content binary")
        return {"nodes": self._node_rows(self.grove.top), "parts": parts}

    def _combiner(self, field: str, combine: np.ufunc) -> Callable:
        grove_fields = tuple(self.grove.top), *self.grove[1:]
        broadcast_fields = SparkSession.active().sparkContext.broadcast(grove_fields)

        def combiner(x: np.ndarray) -> np.ndarray:
            top, *other_fields = broadcast_fields.value
            combined = np.zeros(len(x))
            for values in Grove(Trees(*top), *other_fields).reached(x, field):
                combine(combined, values, out=combined)
            return combined

        return combiner

    def _over_leaves(self, field: str, combine: np.ufunc) -> Column:
        combiner = self._combiner(field, combine)

        @arrow_udf("double")
        def aggregate_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(combiner(x))
                for x in _iter_matrices(batches, CELLS_PER_READING)
            )

        return aggregate_leaves(vector_to_array("features"))

    def _gains(self, n_features: int) -> np.ndarray:
        subtree_gains = self._parts().values().map(partial(_gains, n_features))
        return _gains(n_features, self.grove.top) + subtree_gains.sum()

    def discard(self) -> None:
        """Delete a newly trained model's part files, invalidating all models trained with it."""
        if self._folder:
            delete_owned_path(SparkSession.active(), self._folder)
