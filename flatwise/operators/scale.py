"""Scale numeric columns in place. Missing values are returned as null."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatwise.functions.columns import column, finite_or_null
from flatwise.operators.stage import Stage, require_choice, declare_param
from flatwise.operators.table import melt_numeric, numeric_columns

METHODS = ("standard", "minmax")

_STATISTICS = (
    "struct(min(value) min, max(value) max, avg(value) mean, stddev_pop(value) std)"
)


class ScalerModel(Stage, Model):
    """Applies or inverts a fitted scaling. Values outside the fitted range are not clipped."""

    method = declare_param("method", "standard or minmax")
    statistics = declare_param(
        "statistics", "min, max, mean and population std of each column"
    )

    def _lines(self, dataset: DataFrame) -> dict[str, tuple[float, float]]:
        """Return the offset and divisor for each column. Constant columns are only shifted to 0."""
        scale_params = {}
        for name in numeric_columns(dataset, self.get("statistics")):
            stats = self.get("statistics")[name]
            if stats["min"] == stats["max"]:
                scale_params[name] = (stats["min"] or 0.0, 1.0)
            elif self.get("method") == "minmax":
                scale_params[name] = (stats["min"], stats["max"] - stats["min"])
            else:
                scale_params[name] = (stats["mean"], stats["std"] or 1.0)
        return scale_params

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {
            name: (finite_or_null(column(name).cast("double")) - offset) / divisor
            for name, (offset, divisor) in self._lines(dataset).items()
        }
        return dataset.withColumns(scaled)

    def inverse_transform(self, dataset: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        scale_params = self._lines(dataset).items()
        return dataset.withColumns(
            {
                name: column(name) * divisor + offset
                for name, (offset, divisor) in scale_params
            }
        )


class Scaler(Stage, Estimator):
    """Fits standard scaling (mean 0, population standard deviation 1) or min-max scaling (0 to 1).

    Statistics are computed in a single scan. Absent and non-numeric columns are skipped.
    """

    columns = declare_param("columns", "the columns to scale")
    method = declare_param("method", "standard or minmax")
    defaults = {"method": "standard"}

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        require_choice("scaling method", self.get("method"), METHODS)
        names = numeric_columns(dataset, self.get("columns"))
        statistics = {}
        if names:
            stats_df = (
                melt_numeric(dataset, names)
                .groupBy("column_name")
                .agg(expr(_STATISTICS))
            )
            statistics = {name: stats.asDict() for name, stats in stats_df.collect()}
        return ScalerModel(method=self.get("method"), statistics=statistics)
