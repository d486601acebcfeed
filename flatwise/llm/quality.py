"""Document quality scoring with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length

from flatwise.functions.columns import column, deterministic_uniform
from flatwise.llm.byte_network import ByteNetwork, Texts, train
from flatwise.llm.documents import limit_text_batches, text_or_empty
from flatwise.llm.offsets import exclusive_running_sum


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Size limits for the random sample of labelled documents, plus training steps and seed.

    Training runs in a single task. Sampled texts are never truncated.
    """

    sample_rows: int = 10_000
    sample_bytes: int = 32 << 20
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained network, or a constant score if the training data did not contain both classes."""

    network: ByteNetwork | None
    constant_score: float = 1.0

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a document is high quality, based only on its full text.

        Null is scored as an empty string. Identical texts get the same score to six decimal places.
        """
        network = self.network
        if network is None:
            return lit(self.constant_score)
        limit_text_batches(SparkSession.active())

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(Texts.of(texts.to_pylist())).round(6))

        return predict_quality(text_or_empty(text_column).cast("binary"))


def _sample_examples(
    texts: DataFrame, labels: DataFrame, config: QualityTrainingConfig
) -> DataFrame:
    """Sample labelled texts in ascending `draw` order, up to the row and byte limits.

    Only the texts of sampled ids are shuffled.
    """
    consistent_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = (
        consistent_labels.join(texts.select("id").distinct(), "id")
        .select(
            "id",
            "label",
            deterministic_uniform("id", "quality", config.seed).alias("draw"),
        )
        .orderBy("draw", "id")
        .limit(config.sample_rows)
    )
    text_bytes = octet_length("text")
    return (
        texts.filter(text_bytes <= config.sample_bytes)
        .join(broadcast(sampled_labels), "id")
        .groupBy("draw", "id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "bytes_so_far",
            exclusive_running_sum(text_bytes, [], ["draw", "id"]) + text_bytes,
        )
        .filter(col("bytes_so_far") <= config.sample_bytes)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train a binary classifier on documents labelled 1 (high quality) or 0 (low quality).

    Null ids, null labels, conflicting labels and labels with no matching document are ignored.
    Duplicate rows count once. If an id has several texts, the lexicographically largest is used.
    Null text is treated as empty. If all examples are negative, every text scores 0. If there are
    no negative examples, as with empty inputs, every text scores 1. Other columns are ignored.
    """
    join_key = column(id_column).alias("id")
    examples = _sample_examples(
        docs.select(join_key, text_or_empty(text_column).cast("binary").alias("text")),
        labels.select(join_key, column(label_column).cast("int").alias("label")),
        config,
    )
    steps, seed = config.steps, config.seed

    def fit(sample: pa.Table) -> pa.Table:
        """Return the trained network's weights, or just the label if the sample has one class."""
        sample = sample.sort_by([("draw", "ascending"), ("id", "ascending")])
        targets = sample["label"].to_numpy()
        arrays = [targets[:1].astype(np.float32)]
        if targets.min() < targets.max():
            arrays = train(Texts.of(sample["text"].to_pylist()), targets, steps, seed)
        return pa.table(
            {"shape": [a.shape for a in arrays], "values": [a.ravel() for a in arrays]}
        )

    fitted = examples.groupBy().applyInArrow(
        fit, "shape array<long>, values array<float>"
    )
    arrays = [
        np.array(values, np.float32).reshape(shape)
        for shape, values in fitted.collect()
    ]
    if len(arrays) <= 1:
        return QualityModel(None, arrays[0].item() if arrays else 1.0)
    return QualityModel(ByteNetwork(*arrays))
