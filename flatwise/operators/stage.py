"""Base class and helpers for this library's Spark ML pipeline stages."""

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from flatwise.runtime.filesystem import list_dir
from flatwise.runtime.metadata import read_metadata, write_metadata


def declare_param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


def require_choice(label: str, value: str, choices) -> None:
    """Raise `ValueError` unless `value` is one of `choices`."""
    if value not in choices:
        raise ValueError(f"Unknown {label} {value!r}; choose from {list(choices)}")


class Stage(Params, MLReadable, MLWritable):
    """A stage configured by keyword arguments that can be saved alone or in a `PipelineModel`.

    State that grows with the data belongs in `tables`, which are saved as Parquet.
    """

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self.tables: dict[str, DataFrame] = {}
        self._setDefault(**self.defaults)
        self._set(**settings)

    def get(self, name: str) -> Any:
        """Return a parameter's value, or its default if unset."""
        return self.getOrDefault(name)

    def write(self) -> MLWriter:
        """Return the `MLWriter` used by `save`."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the `MLReader` used by `load`."""
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        for name, table in self.stage.tables.items():
            table.write.parquet(f"{path}/data/{name}")
        settings = {
            param.name: value for param, value in self.stage.extractParamMap().items()
        }
        write_metadata(self.sparkSession, path, self.stage, settings)


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        metadata = read_metadata(spark, path)
        stage = self.kind(**metadata["paramMap"])._resetUid(metadata["uid"])
        for name in list_dir(spark, f"{path}/data"):
            stage.tables[name] = spark.read.parquet(f"{path}/data/{name}")
        return stage
