"""Executor-side state that an iterative job updates thousands of times.

Persisting an object costs several times as much as reading it, and a step usually modifies little
of it. Each step therefore persists only the modified attributes, as a layer zipped onto the rest.
"""

from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import Any, NamedTuple, TypeVar

from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import SparkSession

from flatwise.runtime.filesystem import delete_owned_path
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import shared_dir

register_pickle_by_value(__name__)

Result = TypeVar("Result")

# Recovering a lost partition recomputes at most this many steps.
STEPS_PER_CHECKPOINT = 30


class _Layer(NamedTuple):
    names: frozenset[str]
    values: RDD


def _persist_items(rdd: RDD) -> RDD:
    # Use a batch size of 1, or every zip first reserializes the items in Python.
    unbatched_rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    # A mapped RDD also holds Python references to all its ancestors; a union does not.
    return unbatched_rdd.context.union([unbatched_rdd]).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _get_attributes(item: Any, names: Collection[str]) -> dict[str, Any]:
    return {name: getattr(item, name) for name in names}


def _with_attributes(item: Any, values: dict[str, Any]) -> Any:
    vars(item).update(values)
    return item


class WorkingSet:
    """An RDD of objects that retains only its latest version and latest checkpoint."""

    def __init__(
        self, objects: RDD, changing: Collection[str], seldom_used: Collection[str] = ()
    ) -> None:
        """Attributes in `seldom_used` are available only to updates applied by `read`."""
        self._spark = SparkSession.active()
        shared_dir(self._spark)
        self.n_partitions = objects.getNumPartitions()
        # Cache the source until the first job has persisted its layers, so it is computed once.
        objects = self._source = _persist_items(objects)
        placeholders = dict.fromkeys([*changing, *seldom_used])
        self._fixed = _persist_items(
            objects.map(partial(_with_attributes, values=placeholders))
        )
        get_seldom_used = partial(_get_attributes, names=seldom_used)
        self._seldom = (
            [_persist_items(objects.map(get_seldom_used))] if seldom_used else []
        )
        initial_values = _persist_items(
            objects.map(partial(_get_attributes, names=changing))
        )
        self._layers = [_Layer(frozenset(changing), initial_values)]
        self._updates: list[Callable[[Any], None]] = []
        self._altered: frozenset[str] = frozenset()
        self._steps, self._checkpoint = 0, None

    def change(self, update: Callable[[Any], None], alters: Collection[str]) -> None:
        """Queue `update` to modify each object's `alters` attributes when the next job starts."""
        self._updates = [*self._updates, update]
        self._altered = self._altered.union(alters)

    @property
    def objects(self) -> RDD:
        """The objects with all updates applied, for a final job that need not persist them."""
        return self._assembled([])

    def _assembled(self, extra_layers: list[RDD]) -> RDD:
        layer_rdds = [*extra_layers, *(layer.values for layer in self._layers)]
        zipped_rdd = reduce(RDD.zip, layer_rdds, self._fixed)
        n_layers, updates = len(layer_rdds), self._updates

        def assemble_item(item: Any) -> Any:
            layers = []
            for _ in range(n_layers):
                item, values = item
                layers.append(values)
            for values in reversed(layers):
                _with_attributes(item, values)
            for update in updates:
                update(item)
            return item

        return zipped_rdd.map(assemble_item)

    def read(self, job: Callable[[RDD], Result]) -> Result:
        """Apply and persist pending updates, running `job` on dicts of the modified attributes."""
        self._steps += 1
        should_checkpoint = self._steps % STEPS_PER_CHECKPOINT == 0
        names = self._altered
        if should_checkpoint:
            names = names.union(*(layer.names for layer in self._layers))
        updated_rdd = self._assembled(self._seldom)
        latest = _Layer(
            names,
            _persist_items(updated_rdd.map(partial(_get_attributes, names=names))),
        )
        self._layers.append(latest)
        self._updates, self._altered = [], frozenset()
        if should_checkpoint:
            latest.values.checkpoint()
        result = job(latest.values)

        if self._steps == 1:
            self._source.unpersist()
        for layer in self._layers[:-1]:
            if layer.names <= names:
                self._layers.remove(layer)
                layer.values.unpersist()
        if should_checkpoint:
            self._replace_checkpoint(latest.values.getCheckpointFile())
        return result

    def _replace_checkpoint(self, path: str | None) -> None:
        if self._checkpoint is not None:
            delete_owned_path(self._spark, self._checkpoint)
        self._checkpoint = path

    def close(self) -> None:
        """Unpersist all RDDs and delete the checkpoint."""
        layers = (layer.values for layer in self._layers)
        for rdd in (self._source, self._fixed, *self._seldom, *layers):
            rdd.unpersist()
        self._replace_checkpoint(None)
