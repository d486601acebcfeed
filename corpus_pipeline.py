"""Turn a raw corpus into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage evaluates texts without truncation, passes other
columns through regardless of their names, and returns an empty DataFrame for empty input.

This file belongs to `flatwise.llm`.
"""

from pyspark.sql import DataFrame, SparkSession

from flatwise.llm.decontamination import drop_contaminated
from flatwise.llm.near_duplicates import drop_near_duplicates
from flatwise.llm.queries import (
    MIN_QUALITY,
    N_SHARDS,
    train_quality_model,
    plan_training_mix,
)
from flatwise.llm.sharding import shard_in_order
from flatwise.queries.tables import read
from flatwise.runtime.parallel import repartition_small_scan
from flatwise.runtime.storage import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled ones.

    Only the text is scored, so null ids and duplicate rows do not matter. Null text is scored as an
    empty string, and the threshold is inclusive.
    """
    model = train_quality_model(docs, read(spark, sf_dir, "labels"))
    return repartition_small_scan(docs).filter(model.score() >= MIN_QUALITY)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort first, and ties are broken by text. Null and empty texts never match other
    documents and are kept. Rows with the same id and text are deduplicated to one row.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Only the text is checked, so null ids and duplicate rows do not matter. Null and empty texts
    are kept.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target and sort the rows by the interleaving schedule.

    Documents are dropped or repeated as needed. Null is a valid source and id. Null and empty texts
    contribute nothing and are dropped. Rows with the same id, text and source count as one document.
    """
    return plan_training_mix(docs).whole_documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, preserving the order of the mix.

    All rows are kept, including nulls and duplicates. Existing columns with either name are
    overwritten.
    """
    return shard_in_order(docs, N_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
