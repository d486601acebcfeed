"""Sparse one-hot encoding for categorical columns of any cardinality.

The vocabulary is a DataFrame that is indexed, saved and joined on the cluster, so neither the
query plan nor driver memory grows with it.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from flatwise.functions.columns import column, finite_or_null, literal_array
from flatwise.operators.joins import join_lookup
from flatwise.operators.ordering import add_row_number
from flatwise.operators.stage import Stage, declare_param
from flatwise.operators.table import melt, require_columns
from flatwise.runtime.storage import delete_staged, stage

ACTIVE_INDICES_COLUMN = "hot_positions"

# Spark ML vector indices are 32-bit integers.
MAX_VECTOR_SIZE = (1 << 31) - 1


def _cast_level(name: str) -> Column:
    return column(name).cast("string")


def build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from ascending indices and their values, without a Python UDF.

    Spark cannot cast to `VectorUDT`, but `from_json` can parse it from its serialized form.
    """
    if size > MAX_VECTOR_SIZE:
        raise ValueError(f"A vector cannot have {size} places")
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return from_json(
        to_json(struct(vector_struct)), StructType().add("vector", VectorUDT())
    ).vector


class SparseEncoderModel(Stage, Model):
    """Adds `hot_positions`, the ascending indices of a row's levels. Unseen levels are ignored.

    The 'levels' table holds the `position`, `column_name` and `level` of every one-hot feature.
    """

    numbers = declare_param(
        "numbers", "the numeric columns, which take the first positions"
    )
    columns = declare_param(
        "columns", "the category columns, in the order of their positions"
    )
    n_features = declare_param("n_features", "the number of all positions")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.get("columns"))
        index_cols = [f"_position_{i}" for i in range(len(self.get("columns")))]
        for name, index_col in zip(self.get("columns"), index_cols):
            lookup = self.tables["levels"].filter(col("column_name") == name)
            lookup = lookup.selectExpr("level AS _level", f"position AS {index_col}")
            dataset = join_lookup(
                dataset.withColumn("_level", _cast_level(name)),
                lookup,
                ["_level"],
                "left",
            )
        active_indices = array_compact(array(*index_cols))
        return dataset.withColumn(ACTIVE_INDICES_COLUMN, active_indices).drop(
            "_level", *index_cols
        )

    def features(self) -> Column:
        """Return the feature vector expression for transformed rows.

        Missing numeric values are filled with 0, which is the mean after standardization.
        """
        numeric_values = [
            coalesce(finite_or_null(name), lit(0.0)) for name in self.get("numbers")
        ]
        indices = concat(
            array(*map(lit, range(len(numeric_values)))), ACTIVE_INDICES_COLUMN
        )
        values = concat(
            array(*numeric_values),
            array_repeat(lit(1.0), F.size(ACTIVE_INDICES_COLUMN)),
        )
        return build_sparse_vector(self.get("n_features"), indices, values)


class SparseEncoder(Stage, Estimator):
    """Assigns an index to every level, ordered by column, then by code point with nulls last.

    Levels are never dropped or merged, and the empty string is treated as a regular level.
    """

    numbers = declare_param(
        "numbers", "the numeric columns, which take the first positions"
    )
    columns = declare_param(
        "columns", "the category columns, in the order of their positions"
    )
    defaults = {"numbers": []}

    def _fit(self, dataset: DataFrame) -> SparseEncoderModel:
        numeric_cols = self.get("numbers")
        category_cols = self.get("columns")
        require_columns(dataset, [*numeric_cols, *category_cols])
        distinct = stage(
            melt(
                dataset, {name: _cast_level(name) for name in category_cols}
            ).distinct(),
            "levels",
        )
        column_no = array_position(
            literal_array(category_cols), col("column_name")
        ).alias("column_no")
        sort_key = struct(column_no, isnull("value").alias("is_missing"), "value")
        indexed = add_row_number(distinct, sort_key).selectExpr(
            f"place + {len(numeric_cols) - 1} AS position",
            "column_name",
            "value AS level",
        )
        levels = stage(indexed, "positions")
        delete_staged(distinct)
        model = SparseEncoderModel(
            numbers=numeric_cols,
            columns=category_cols,
            n_features=len(numeric_cols) + levels.count(),
        )
        model.tables["levels"] = levels
        return model
