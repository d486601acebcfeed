"""Linear support-vector regression as a Spark ML estimator over `features` and `label`."""

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, zip_with

from flatwise.functions.columns import literal_array
from flatwise.models.svr_solver import SVRProblem, solve
from flatwise.models.trees import Scorer
from flatwise.operators.stage import Stage, declare_param


class LinearSVRModel(Stage, Model):
    """Predicts `dot(weights, features) + intercept`."""

    weights = declare_param("weights", "one coefficient per feature")
    intercept = declare_param("intercept", "the prediction when all features are 0")
    objective = declare_param(
        "objective", "the exact training objective at these coefficients"
    )
    output = declare_param("output", "the name of the prediction column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = literal_array(self.get("weights"))
        terms = zip_with(
            vector_to_array("features"), weights, lambda x, weight: x * weight
        )
        prediction = aggregate(
            terms, lit(self.get("intercept")), lambda acc, term: acc + term
        )
        return dataset.withColumn(self.get("output"), prediction)

    def scorer(self) -> Scorer:
        """Return a function equivalent to `transform` that operates on NumPy arrays."""
        weights = self.get("weights")
        intercept = self.get("intercept")
        return lambda x, _: sum((x * weights).T, intercept)


class LinearSVR(Stage, Estimator):
    """Minimises `0.5 * ||w||^2 + C * sum(max(0, |error| - epsilon))` over all rows.

    The intercept is not regularised.
    """

    c = declare_param(
        "c", "the weight of the errors against the size of the coefficients"
    )
    epsilon = declare_param("epsilon", "the size up to which an error costs nothing")
    output = declare_param("output", "the name of the prediction column")
    defaults = {
        "c": SVRProblem.c,
        "epsilon": SVRProblem.epsilon,
        "output": "prediction",
    }

    def _fit(self, dataset: DataFrame) -> LinearSVRModel:
        (solution,) = solve(dataset, [SVRProblem(self.get("c"), self.get("epsilon"))])
        return LinearSVRModel(**asdict(solution), output=self.get("output"))
