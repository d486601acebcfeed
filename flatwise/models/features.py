"""Build labelled feature vectors from a model table and split them into train and test sets."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from flatwise.functions.columns import column, quoted, deterministic_uniform
from flatwise.operators.scale import Scaler, ScalerModel
from flatwise.operators.stage import Stage, declare_param
from flatwise.operators.table import drop_missing, require_columns
from flatwise.runtime.parallel import run_concurrently
from flatwise.runtime.storage import checkpoint

TRAIN = "train"
TEST = "test"

# Training makes hundreds of passes, so partitions should be neither tiny nor too large to cache.
# Small tables use up to `_SMALL_TASK_COUNT` partitions regardless of cluster size, which keeps
# floating-point sums reproducible.
_MIN_ROWS_PER_TASK = 10_000
_SMALL_TASK_COUNT = 32
_MAX_CELLS_PER_TASK = 16_000_000


def get_feature_names(df: DataFrame, id_column: str, label: str) -> list[str]:
    """Return all column names in order, excluding the required id and label columns."""
    require_columns(df, [id_column, label])
    return [name for name in df.columns if name not in (id_column, label)]


def build_feature_array(features: Iterable[str]) -> Column:
    """Combine the feature columns into an array of doubles, casting booleans to 0 and 1."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in features)})")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null, NaN or infinite value."""
    return drop_missing(df, df.columns)


def add_split(
    df: DataFrame, id_column: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a `split` column ('train' or 'test'), derived deterministically from the id and seed."""
    is_test = deterministic_uniform(id_column, "split", seed) < test_share
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


class FeatureAssembler(Stage, Transformer):
    """Adds a dense `features` vector. Unlike `VectorAssembler`, it accepts any column name."""

    columns = declare_param("columns", "the feature columns, in vector order")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.get("columns"))
        return dataset.withColumn(
            "features", array_to_vector(build_feature_array(self.get("columns")))
        )


@dataclass(frozen=True)
class TrainingData:
    """A model table prepared for training.

    `rows` holds the valid, unscaled rows with their `split`. `train` holds only training rows,
    with `features`, `label` and two pseudorandom columns: `fold_draw`, used to assign folds, and
    `row_key`, used for row sampling in tree models.
    """

    rows: DataFrame
    train: DataFrame
    id_column: str
    label: str
    scaler: ScalerModel
    assembler: FeatureAssembler
    n_train: int
    n_test: int

    @property
    def features(self) -> list[str]:
        """The feature names in vector order."""
        return self.assembler.get("columns")

    @property
    def test_rows(self) -> DataFrame:
        """The unscaled test rows."""
        return self.rows.filter(col("split") == TEST)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Scale the raw rows and add the `features` vector."""
        return self.assembler.transform(self.scaler.transform(df))


def prepare_training_data(
    df: DataFrame,
    id_column: str,
    label: str,
    scaled_columns: Sequence[str] = (),
    test_share: float = 0.2,
    seed: int = 42,
) -> TrainingData:
    """Split the data, fit a min-max scaler on the training rows only, and vectorise those rows.

    The vectors are partitioned and sorted by id, then checkpointed. This makes models independent
    of the storage layout, the number of cores and task retries.
    """
    spark = df.sparkSession
    assembler = FeatureAssembler(columns=get_feature_names(df, id_column, label))
    split_df = add_split(filter_valid_rows(df), id_column, test_share, seed)
    raw_train_df = split_df.filter(col("split") == TRAIN)
    scaler, split_counts = run_concurrently(
        spark,
        [
            lambda: Scaler(columns=list(scaled_columns), method="minmax").fit(
                raw_train_df
            ),
            lambda: dict(split_df.groupBy("split").count().collect()),
        ],
    )
    if TRAIN not in split_counts:
        raise ValueError("The model table has no usable training rows")

    n_train = split_counts[TRAIN]
    n_partitions = max(
        min(_SMALL_TASK_COUNT, math.ceil(n_train / _MIN_ROWS_PER_TASK)),
        math.ceil(n_train * len(df.columns) / _MAX_CELLS_PER_TASK),
    )
    sorted_df = raw_train_df.repartition(
        n_partitions, column(id_column)
    ).sortWithinPartitions(column(id_column))
    train_df = assembler.transform(scaler.transform(sorted_df)).select(
        "features",
        column(label).cast("double").alias("label"),
        deterministic_uniform(id_column, "fold", seed).alias("fold_draw"),
        xxhash64(column(id_column)).alias("row_key"),
    )
    return TrainingData(
        split_df,
        checkpoint(train_df),
        id_column,
        label,
        scaler,
        assembler,
        n_train,
        split_counts.get(TEST, 0),
    )
