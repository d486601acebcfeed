"""The model families: random forest, boosted trees, linear SVR, and the mean of the first two."""

import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatwise.models.boosting import BoosterParams, fit_boosters
from flatwise.models.fit_log import FitLog
from flatwise.models.forests import Forest, grow_forests
from flatwise.models.svr import LinearSVRModel
from flatwise.models.svr_solver import SVRProblem, solve
from flatwise.models.tree_rows import NO_FOLD, BinnedRows, binned
from flatwise.models.trees import Scorer
from flatwise.operators.stage import Stage, require_choice, declare_param
from flatwise.runtime.parallel import run_concurrently
from flatwise.settings import BOOSTED_TREES, ENSEMBLE, RANDOM_FOREST, SVR

Params = Mapping[str, Any]
# A model's hyperparameters and its held-out fold.
Fit = tuple[Params, int]

# Defaults that train usable models in seconds, for jobs that skip hyperparameter search.
QUICK_PARAMS: Mapping[str, Params] = {
    RANDOM_FOREST: {"trees": 24, "depth": 8, "min_leaf": 4, "features": "onethird"},
    BOOSTED_TREES: {"rounds": 14, "depth": 4, "rate": 0.4, "min_leaf": 8},
    SVR: {"c": 0.01, "epsilon": 0.1},
}


class PredictionAverager(Stage, Transformer):
    """Adds the weighted mean of several prediction columns."""

    weights = declare_param("weights", "the weight of each input column")
    output = declare_param("output", "the name of the mean")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.get("weights")
        weighted_sum = " + ".join(
            f"{weight} * {name}" for name, weight in weights.items()
        )
        return dataset.withColumn(
            self.get("output"), expr(weighted_sum) / sum(weights.values())
        )

    def scorer(self) -> Scorer:
        """Return a function equivalent to `transform` that operates on NumPy arrays."""
        weights = self.get("weights")
        total_weight = sum(weights.values())
        return (
            lambda _, predictions: sum(
                weights[name] * predictions[name] for name in weights
            )
            / total_weight
        )


@dataclass(frozen=True)
class Regressor:
    """Fitted stages that read `features` and add a prediction column named after the model."""

    name: str
    stages: Sequence[Transformer]


def predict(df: DataFrame, regressors: Iterable[Regressor]) -> DataFrame:
    """Add every regressor's prediction in one pass, running shared stages only once."""
    stages = {
        stage.uid: stage for regressor in regressors for stage in regressor.stages
    }
    for stage in stages.values():
        df = stage.transform(df)
    return df


class ModelTrainer(ExitStack):
    """Context manager that fits models on one table. Tree models share one binned copy of it.

    If `progress_dir` is set, boosters checkpoint their rounds to `log` and resume from there.
    """

    def __init__(
        self, train_df: DataFrame, seed: int = 42, progress_dir: str | None = None
    ) -> None:
        super().__init__()
        self.train, self._seed = train_df, seed
        self.log = FitLog(progress_dir, train_df, seed) if progress_dir else None
        self._binned: BinnedRows | None = None
        self._binning = threading.Lock()

    def _rows(self) -> BinnedRows:
        with self._binning:
            self._binned = self._binned or self.enter_context(binned(self.train))
            return self._binned

    def _forests(self, fits: Sequence[Fit]) -> list[Transformer]:
        forest_fits = [(Forest(**params), fold) for params, fold in fits]
        forest_groups, models = defaultdict(list), {}
        for forest, fold in forest_fits:
            forest_groups[forest.kin, fold].append(forest)
        for (_, fold), group in forest_groups.items():
            fitted = grow_forests(self._rows(), group, self._seed, fold)
            models |= {(forest, fold): model for forest, model in zip(group, fitted)}
        return [models[fit] for fit in forest_fits]

    def _boosters(self, fits: Sequence[Fit]) -> list[Transformer]:
        models = []
        for params, group in groupby(fits, itemgetter(0)):
            booster_params = BoosterParams(**params)
            folds = [fold for _, fold in group]
            models += fit_boosters(
                self._rows(), booster_params, self._seed, folds, self.log
            )
        return models

    def _support_vectors(self, fits: Sequence[Fit]) -> list[Transformer]:
        solutions = solve(
            self.train, [SVRProblem(**params, held_out=fold) for params, fold in fits]
        )
        return [
            LinearSVRModel(**asdict(solution), output=SVR) for solution in solutions
        ]

    def models(self, family: str, fits: Sequence[Fit]) -> list[Transformer]:
        """Fit one model per (hyperparameters, held-out fold) pair.

        Linear models share passes over the data, as do boosters with equal hyperparameters.
        Forests that differ only in their stopping criteria share nodes. Valid hyperparameters are
        the fields of `Forest` or `BoosterParams`, or `c` and `epsilon`; others raise an error.
        """
        learners = {
            RANDOM_FOREST: self._forests,
            BOOSTED_TREES: self._boosters,
            SVR: self._support_vectors,
        }
        require_choice("model family", family, learners)
        return learners[family](fits)

    def regressor(self, family: str, params: Params) -> Regressor:
        """Fit a regressor on the full training set."""
        return Regressor(family, self.models(family, [(params, NO_FOLD)]))

    def discard_progress(self, family: str, params: Params) -> None:
        """Delete this run's checkpoints for `params`. Call this once the results are persisted."""
        if self.log and family == BOOSTED_TREES:
            self.log.discard_rounds(asdict(BoosterParams(**params)))


def fit_family(
    train_df: DataFrame, family: str, params: Params, seed: int = 42
) -> Regressor:
    """Fit a model of the given family. Unknown hyperparameters raise an error."""
    with ModelTrainer(train_df, seed) as trainer:
        return trainer.regressor(family, params)


def add_ensemble(regressors: Iterable[Regressor]) -> dict[str, Regressor]:
    """Index the regressors by name, adding an averaging ensemble if both tree models are present."""
    by_name = {regressor.name: regressor for regressor in regressors}
    if RANDOM_FOREST in by_name and BOOSTED_TREES in by_name:
        averager = PredictionAverager(
            weights={RANDOM_FOREST: 1, BOOSTED_TREES: 1}, output=ENSEMBLE
        )
        stages = [
            *by_name[RANDOM_FOREST].stages,
            *by_name[BOOSTED_TREES].stages,
            averager,
        ]
        by_name[ENSEMBLE] = Regressor(ENSEMBLE, stages)
    return by_name


def fit_families(
    train_df: DataFrame, params: Mapping[str, Params], seed: int = 42
) -> dict[str, Regressor]:
    """Fit several model families concurrently with fixed hyperparameters and add their ensemble."""
    with ModelTrainer(train_df, seed) as trainer:
        fit_jobs = (partial(trainer.regressor, *entry) for entry in params.items())
        return add_ensemble(run_concurrently(train_df.sparkSession, fit_jobs))
