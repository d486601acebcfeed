"""Linear support vector regression (SVR) solver. MLlib does not provide this loss.

It minimises ½‖w‖² + C Σ max(0, |y − w·x − b| − ε) by Newton's method on a smoothed loss
(Chapelle, Neural Computation 2007). Each iteration computes the gradient and Hessian in one Spark
aggregation, and multiple problems over the same rows share each pass.

The loss equals (|r − ε| + |r + ε|) / 2 − ε for the residual r. Both hinge points are smoothed
quadratically over a band that shrinks until its effect on the objective is negligible.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flatwise.models.trees import as_matrix
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.runtime.storage import cached

register_pickle_by_value(__name__)

# Relative tolerance on the gap between the objective and its minimum.
TOLERANCE = 5e-4
MAX_PASSES = 600

# Maximum number of partial sums collected to the driver per pass.
FINAL_SUMS = 32

_SUMS_SCHEMA = "sums array<double>"
_BAND_SHRINK_FACTOR = 0.25
_MIN_DAMPING = 0.1

# A few outlier labels can dominate the objective and mask a poor fit on all other rows, so each
# row's loss is capped at this many band widths when computing the tolerance.
_COUNTED_BANDS = 100
_MIN_COUNTED_FRACTION = 1e-7


@dataclass(frozen=True)
class SVRProblem:
    """Parameters for a single fit. Rows whose `fold` equals `held_out` are excluded."""

    c: float = 1.0
    epsilon: float = 0.1
    held_out: int = -1


@dataclass(frozen=True)
class SVRSolution:
    """Fitted coefficients and their exact (unsmoothed) objective value."""

    weights: list[float]
    intercept: float
    objective: float


@dataclass(frozen=True)
class _TrialPoint:
    """A point to evaluate: the weights followed by the intercept.

    Rows outside the smoothing band contribute their reweighted least squares curvature to the
    Hessian, scaled by `damping`. At 1 a step cannot overshoot; near 0 it is a Newton step.
    """

    problem: SVRProblem
    point: np.ndarray
    band: float
    damping: float

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return a batch's `_LocalApproximation` sums for this band, then the next narrower one."""
        residual = y - x @ self.point
        losses = np.maximum(np.abs(residual) - self.problem.epsilon, 0)
        loss = losses.sum()
        capped_loss = np.minimum(losses, _COUNTED_BANDS * self.band).sum()
        hinge_offsets = np.stack(
            [residual - self.problem.epsilon, residual + self.problem.epsilon]
        )
        distance = np.abs(hinge_offsets)
        parts = []
        for band in (self.band, self.band * _BAND_SHRINK_FACTOR):
            slope = np.clip(hinge_offsets / band, -1, 1)
            curvature = np.where(distance <= band, 1.0, self.damping) / np.maximum(
                distance, band
            )
            smoothing_term = (np.maximum(band - distance, 0) ** 2).sum() / (4 * band)
            duality_gap = (distance - slope * hinge_offsets).sum() / 2
            hessian = (x * curvature.mean(axis=0)[:, None]).T @ x
            parts += [
                [loss, loss + smoothing_term, capped_loss, duality_gap],
                -slope.mean(axis=0) @ x,
                hessian.ravel(),
            ]
        return self.problem.c * np.concatenate(parts)


class _LocalApproximation:
    """Quadratic approximation of the objective at a point, from the global sums for one band.

    `slack` is the duality gap due to smoothing, and `progress` is the predicted decrease in the
    objective from taking `step`.
    """

    def __init__(self, point: np.ndarray, sums: np.ndarray) -> None:
        n_params = len(point)
        is_penalised = np.arange(n_params) < n_params - 1
        weights = point * is_penalised
        self.point = point
        self.exact, self.smoothed, self.counted = weights @ weights / 2 + sums[:3]
        self.slack = sums[3]
        gradient = weights + sums[4 : 4 + n_params]
        hessian = np.diag(is_penalised) + sums[4 + n_params :].reshape(
            n_params, n_params
        )
        self.step = -np.linalg.solve(hessian, gradient)
        self.progress = -gradient @ self.step


class _SolverState:
    """Optimisation state for one problem. `trial` is None after convergence."""

    def __init__(
        self, problem: SVRProblem, n_features: int, centre: float, label_std: float
    ) -> None:
        initial_point = np.append(np.zeros(n_features), centre)
        self.trial: _TrialPoint | None = _TrialPoint(
            problem, initial_point, (label_std + problem.epsilon) or 1.0, 1.0
        )
        self.accepted: _LocalApproximation | None = None
        self.best: _LocalApproximation | None = None

    def advance(self, sums: np.ndarray) -> None:
        """Update the state from the current trial's sums and choose the next trial point."""
        trial = self.trial
        current, narrower = (
            _LocalApproximation(trial.point, band_sums)
            for band_sums in np.split(sums, 2)
        )
        if self.best is None or current.exact < self.best.exact:
            self.best = current
        abs_tolerance = TOLERANCE * max(
            current.counted, _MIN_COUNTED_FRACTION * current.exact
        )
        gap_converged = current.slack <= abs_tolerance

        if current.exact == 0 or (
            gap_converged and current.progress <= abs_tolerance / 20
        ):
            self.trial = None
        elif self.accepted is not None and current.smoothed > self.accepted.smoothed:
            backtracked = self.accepted.point + (trial.point - self.accepted.point) / 4
            self.trial = replace(
                trial, point=backtracked, damping=min(trial.damping * 4, 1.0)
            )
        else:
            shrink_band = not gap_converged and current.progress <= 4 * current.slack
            self.accepted = narrower if shrink_band else current
            self.trial = replace(
                trial,
                point=trial.point + self.accepted.step,
                band=trial.band * (_BAND_SHRINK_FACTOR if shrink_band else 1),
                damping=max(trial.damping / 4, _MIN_DAMPING),
            )

    def solution(self) -> SVRSolution:
        """Return the best solution evaluated so far."""
        *weights, intercept = self.best.point.tolist()
        return SVRSolution(weights, intercept, float(self.best.exact))


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield one row with the sum of a partition's vectors, or nothing if it is empty."""
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total]})


def _evaluate(
    df: DataFrame, n_partitions: int, trials: Sequence[_TrialPoint]
) -> np.ndarray:
    """Aggregate `_TrialPoint.sums` per partition, per group of partitions, then on the driver."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([as_matrix(batch["x"]), np.ones(len(batch))])
        y = batch["y"].to_numpy()
        fold = batch["fold"].to_numpy()
        held_out_folds = {trial.problem.held_out for trial in trials}
        subsets = {
            fold_id: (x[fold != fold_id], y[fold != fold_id])
            for fold_id in held_out_folds
        }
        return np.concatenate(
            [trial.sums(*subsets[trial.problem.held_out]) for trial in trials]
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_vectors(as_matrix(batch["sums"]).sum(axis=0) for batch in batches)

    partial_sums = df.mapInArrow(
        lambda batches: _sum_vectors(map(compute_batch_sums, batches)), _SUMS_SCHEMA
    )
    if n_partitions > FINAL_SUMS:
        partial_sums = partial_sums.repartition(FINAL_SUMS).mapInArrow(
            merge_sums, _SUMS_SCHEMA
        )
    collected_sums = as_matrix(partial_sums.toArrow()["sums"].combine_chunks())
    return collected_sums.sum(axis=0).reshape(len(trials), -1)


def solve(train_df: DataFrame, problems: Sequence[SVRProblem]) -> list[SVRSolution]:
    """Fit each problem on the `features` and `label` columns, using `fold` for held-out rows."""
    if any(problem.c <= 0 or problem.epsilon < 0 for problem in problems):
        raise ValueError("C must be positive and epsilon must not be negative")
    fold = col("fold") if "fold" in train_df.columns else lit(0)
    arrays_df = train_df.select(
        vector_to_array("features").alias("x"),
        col("label").alias("y"),
        fold.alias("fold"),
    )
    with cached(arrays_df) as cached_df:
        stats = cached_df.selectExpr("max(size(x))", "avg(y)", "stddev_pop(y)").first()
        if stats[0] is None:
            raise ValueError("There are no rows to fit")
        n_partitions = cached_df.rdd.getNumPartitions()
        states = [_SolverState(problem, *stats) for problem in problems]
        for _ in range(MAX_PASSES):
            active_states = [state for state in states if state.trial is not None]
            if not active_states:
                break
            trials = [state.trial for state in active_states]
            for state, sums in zip(
                active_states, _evaluate(cached_df, n_partitions, trials)
            ):
                state.advance(sums)
    if any(state.trial is not None for state in states):
        raise RuntimeError(
            f"Support-vector regression did not converge in {MAX_PASSES} passes"
        )
    return [state.solution() for state in states]
