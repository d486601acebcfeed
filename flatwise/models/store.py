"""Save and load fitted models by name, using Spark ML's persistence format."""

import json
import pkgutil
import re
from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, struct

from flatwise.functions.columns import quoted
from flatwise.models.features import TrainingData
from flatwise.models.fit_log import fingerprint_input
from flatwise.models.regressors import (
    PredictionAverager,
    ModelTrainer,
    Params,
    Regressor,
    predict,
)
from flatwise.runtime.filesystem import exists, write_atomic, read_bytes
from flatwise.runtime.metadata import read_metadata, write_metadata
from flatwise.runtime.parallel import run_concurrently
from flatwise.settings import BOOSTED_TREES, ENSEMBLE, RANDOM_FOREST
from flatwise.sources.sinks import require_replaceable

SCALER = "scaler"
BEST_OVERALL = "best_overall"
MANIFEST = "manifest.json"

_MODEL_DIR_ENTRIES = ("metadata", "stages", "data", MANIFEST, f".{MANIFEST}")


def _get_stage_paths(path: str, uids: list[str]) -> list[str]:
    get_stage_path = PipelineSharedReadWrite.getStagePath
    return [
        get_stage_path(uid, i, len(uids), f"{path}/stages")
        for i, uid in enumerate(uids)
    ]


class _PipelineWriter(MLWriter):
    """Saves stages concurrently and writes the metadata last, so a partial save cannot be loaded."""

    def __init__(self, pipeline: PipelineModel) -> None:
        super().__init__()
        self.pipeline = pipeline

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        stages = self.pipeline.stages
        uids = [stage.uid for stage in stages]
        save_jobs = (
            partial(_get_writer(stage).session(spark).save, stage_path)
            for stage, stage_path in zip(stages, _get_stage_paths(path, uids))
        )
        run_concurrently(spark, save_jobs)
        write_metadata(
            spark, path, self.pipeline, {"stageUids": uids, "language": "Python"}
        )


def _get_writer(model: Transformer) -> MLWriter:
    # Saving transfers a model's params to the JVM again, so copy the stage in case it is shared.
    return (
        _PipelineWriter(model)
        if isinstance(model, PipelineModel)
        else model.copy().write()
    )


def _load_model(spark: SparkSession, path: str) -> Transformer:
    metadata = read_metadata(spark, path)
    model_class = pkgutil.resolve_name(
        metadata["class"].replace("org.apache.spark.", "pyspark.")
    )
    if model_class is not PipelineModel:
        return model_class.read().session(spark).load(path)
    stage_paths = _get_stage_paths(path, metadata["paramMap"]["stageUids"])
    return PipelineModel(
        run_concurrently(spark, (partial(_load_model, spark, p) for p in stage_paths))
    )


def _get_model_path(models_dir: str, name: str) -> str:
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"A model name may hold only letters, digits, '_' and '-', not {name!r}"
        )
    return f"{models_dir}/{name}"


def save_model(
    spark: SparkSession, model: Transformer, models_dir: str, name: str
) -> None:
    """Save a fitted stage or pipeline, overwriting any existing model with the same name."""
    path = _get_model_path(models_dir, name)
    require_replaceable(spark, path, _MODEL_DIR_ENTRIES)
    _get_writer(model).session(spark).overwrite().save(path)


def load_model(spark: SparkSession, models_dir: str, name: str) -> Transformer:
    """Load a model saved by `save_model`, raising an error if it does not exist."""
    return _load_model(spark, _get_model_path(models_dir, name))


def build_pipeline_model(data: TrainingData, regressor: Regressor) -> PipelineModel:
    """Build a self-contained pipeline that adds `prediction` to unscaled model table rows."""
    output_stage = PredictionAverager(weights={regressor.name: 1}, output="prediction")
    return PipelineModel([data.scaler, data.assembler, *regressor.stages, output_stage])


class ModelStore:
    """A directory of models, each with a manifest of its training data and hyperparameters.

    The manifest is written last, inside the model's directory. It therefore acts as a commit
    marker and is deleted when the model is overwritten.
    """

    def __init__(self, data: TrainingData, models_dir: str, seed: int = 42) -> None:
        self._spark = data.rows.sparkSession
        self._data = data
        self._folder = models_dir
        self._input = fingerprint_input(data.train, seed)
        self._input |= {
            "features": data.features,
            "scaling": data.scaler.get("statistics"),
        }

    def _manifest(
        self, name: str, params_by_family: Mapping[str, Params]
    ) -> tuple[str, bytes]:
        manifest = {
            "input": self._input,
            "settings": {k: dict(v) for k, v in params_by_family.items()},
        }
        manifest_json = json.dumps(manifest, indent=2, sort_keys=True)
        return (
            f"{_get_model_path(self._folder, name)}/{MANIFEST}",
            manifest_json.encode(),
        )

    def _holds(self, name: str, params_by_family: Mapping[str, Params]) -> bool:
        path, expected = self._manifest(name, params_by_family)
        return exists(self._spark, path) and read_bytes(self._spark, path) == expected

    def _put(
        self, name: str, model: Transformer, params_by_family: Mapping[str, Params]
    ) -> None:
        if not self._holds(name, params_by_family):
            save_model(self._spark, model, self._folder, name)
            write_atomic(self._spark, *self._manifest(name, params_by_family))

    def regressor(
        self, trainer: ModelTrainer, family: str, params: Params
    ) -> Regressor:
        """Load the family's saved model if its manifest matches; otherwise fit and save one."""
        if self._holds(family, {family: params}):
            _, _, *stages, _ = load_model(self._spark, self._folder, family).stages
            return Regressor(family, stages)
        fitted = trainer.regressor(family, params)
        self._put(family, build_pipeline_model(self._data, fitted), {family: params})
        trainer.discard_progress(family, params)
        return fitted

    def put_all(
        self,
        regressors: Mapping[str, Regressor],
        params: Mapping[str, Params],
        best_name: str,
    ) -> None:
        """Save the scaler, each regressor under its name, and a copy of the best as 'best_overall'.

        Saved models that are already up to date are skipped.
        """

        def save_regressor(name: str, regressor: Regressor) -> None:
            families = (
                (RANDOM_FOREST, BOOSTED_TREES)
                if regressor.name == ENSEMBLE
                else (regressor.name,)
            )
            params_by_family = {family: params[family] for family in families}
            self._put(
                name, build_pipeline_model(self._data, regressor), params_by_family
            )

        by_name = {**regressors, BEST_OVERALL: regressors[best_name]}
        save_jobs = [partial(save_regressor, *entry) for entry in by_name.items()]
        run_concurrently(
            self._spark, [*save_jobs, partial(self._put, SCALER, self._data.scaler, {})]
        )


def compare_with_saved(
    data: TrainingData,
    regressors: Mapping[str, Regressor],
    models_dir: str,
    df: DataFrame,
) -> DataFrame:
    """Return `prediction` and `reloaded_prediction` for each row and `model_name`, in one scan.

    The unscaled row is preserved in a struct so that each saved model scores the original input.
    """
    spark = df.sparkSession
    load_jobs = (partial(load_model, spark, models_dir, name) for name in regressors)
    features_df = data.vectorize(df.withColumn("_unscaled", struct("*")))
    fitted_col = array(*(regressor.name for regressor in regressors.values())).alias(
        "_fitted"
    )
    predictions_df = predict(features_df, regressors.values()).select(
        "_unscaled", fitted_col
    )
    for i, model in enumerate(run_concurrently(spark, load_jobs)):
        scored_df = model.transform(predictions_df.select("*", "_unscaled.*"))
        predictions_df = scored_df.selectExpr(
            *predictions_df.columns, f"prediction AS _reloaded_{i}"
        )

    stack_args = (
        f"'{name}', _fitted[{i}], _reloaded_{i}" for i, name in enumerate(regressors)
    )
    stack_expr = f"stack({len(regressors)}, {', '.join(stack_args)})"
    return predictions_df.selectExpr(
        f"_unscaled.{quoted(data.id_column)}",
        f"{stack_expr} AS (model_name, prediction, reloaded_prediction)",
    )
