"""Persist fold scores and boosting checkpoints to shared storage so interrupted runs can resume."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import pyarrow as pa
from pyarrow import feather
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from flatwise.models.trees import Trees
from flatwise.runtime.filesystem import (
    exists,
    write_atomic,
    read_bytes,
    delete_owned_path,
)
from flatwise.settings import BOOSTED_TREES

# Bump this whenever a learner's output changes, to invalidate results saved by older versions.
LEARNERS_VERSION = 2


@dataclass(frozen=True)
class FoldScore:
    """A candidate's validation score on one held-out fold."""

    n_held_out: int
    rmse: float


def fingerprint_input(train_df: DataFrame, seed: int) -> dict[str, Any]:
    """Fingerprint all training inputs except hyperparameters, independently of storage layout."""
    fold_columns = ["fold"] if "fold" in train_df.columns else []
    row_hash = xxhash64(vector_to_array("features"), "label", "row_key", *fold_columns)
    checksum = F.sum(row_hash.cast("decimal(38, 0)")).cast("string")
    n_rows, checksum = train_df.select(count("*"), checksum).first()
    return {
        "n_rows": n_rows,
        "checksum": checksum,
        "seed": seed,
        "version": LEARNERS_VERSION,
    }


class BoostingCheckpoint:
    """Stores the trees of partially trained boosters as numbered files of a few rounds each."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str) -> None:
        self._spark, self._folder = spark, checkpoint_dir
        self._n_files = 0
        self._written: list[str] = []

    def _next_path(self) -> str:
        return f"{self._folder}/{self._n_files:05}.arrow"

    def read(self) -> list[Trees]:
        """Load the rounds saved by earlier runs, in order. Call this before `append`."""
        parts = []
        while exists(self._spark, self._next_path()):
            nodes = feather.read_table(
                pa.BufferReader(read_bytes(self._spark, self._next_path()))
            )
            parts.append(Trees(*(nodes[name].to_numpy() for name in Trees._fields)))
            self._n_files += 1
        return parts

    def append(self, trees: Trees) -> None:
        """Write new boosting rounds to the next checkpoint file."""
        sink = pa.BufferOutputStream()
        feather.write_feather(pa.table(trees._asdict()), sink, compression="zstd")
        write_atomic(self._spark, self._next_path(), sink.getvalue().to_pybytes())
        self._written.append(self._next_path())
        self._n_files += 1

    def discard(self) -> None:
        """Delete the files this instance wrote, newest first so the remaining ones stay usable."""
        while self._written:
            delete_owned_path(self._spark, self._written.pop())


class FitLog:
    """Tracks training progress for one table. Concurrent runs are not supported.

    Each entry is keyed by the model family and a hash of the training rows, their folds, the seed
    and the hyperparameters, so results for other data or hyperparameters are never reused.
    """

    def __init__(self, progress_dir: str, train_df: DataFrame, seed: int) -> None:
        self._spark = train_df.sparkSession
        self._folder = progress_dir
        self._input = fingerprint_input(train_df, seed)
        self._rounds: list[tuple[Mapping, BoostingCheckpoint]] = []

    def _path(
        self, family: str, params: Mapping[str, Any], folds: Sequence[int]
    ) -> str:
        cache_key = json.dumps([self._input, dict(params), list(folds)], sort_keys=True)
        return (
            f"{self._folder}/{family}/{hashlib.sha256(cache_key.encode()).hexdigest()}"
        )

    def read_score(
        self, family: str, params: Mapping[str, Any], fold: int
    ) -> FoldScore | None:
        """Return the previously saved score, or None if there is none."""
        path = f"{self._path(family, params, [fold])}.json"
        if not exists(self._spark, path):
            return None
        return FoldScore(**json.loads(read_bytes(self._spark, path))["score"])

    def write_score(
        self, family: str, params: Mapping[str, Any], fold: int, score: FoldScore
    ) -> None:
        """Store a score as one small JSON file."""
        entry = json.dumps(
            {"params": dict(params), "fold": fold, "score": asdict(score)}
        )
        write_atomic(
            self._spark, f"{self._path(family, params, [fold])}.json", entry.encode()
        )

    def rounds(
        self, params: Mapping[str, Any], held_out: Sequence[int]
    ) -> BoostingCheckpoint:
        """Return the boosting checkpoint for these hyperparameters and held-out folds."""
        checkpoint = BoostingCheckpoint(
            self._spark, f"{self._path(BOOSTED_TREES, params, held_out)}.rounds"
        )
        self._rounds.append((params, checkpoint))
        return checkpoint

    def discard_rounds(self, params: Mapping[str, Any]) -> None:
        """Delete this run's checkpoints for `params`. Call this once the results are persisted."""
        for checkpoint_params, checkpoint in list(self._rounds):
            if checkpoint_params == params:
                checkpoint.discard()
