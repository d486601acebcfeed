"""Streaming source and deduplication for the crawl feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flatwise.runtime.filesystem import is_file
from flatwise.runtime.parallel import register_pickle_by_value
from flatwise.schema import FEED_SCHEMA

register_pickle_by_value(__name__)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or the single file at `path`."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file stream source needs a directory or a glob, so turn the file name into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each `key`, no matter how late its duplicates arrive.

    There is no watermark, so nothing is dropped for being late; the state holds only the keys.
    Spark's streaming deduplication shuffles every row, so each task first deduplicates its Arrow
    batches locally. This prevents a hot key from overloading one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
