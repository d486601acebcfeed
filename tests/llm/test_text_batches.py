"""Tests for the size limit on Arrow text batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, rpad

from flatwise.llm.documents import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_text_batches,
)
from flatwise.runtime.session import session_settings

TEXT_BYTES = 100_000


def test_batch_exceeds_limit_by_less_than_two_texts(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    limit_text_batches(spark)
    text = rpad(col("id").cast("string"), TEXT_BYTES, "x")
    sizes = spark.range(200, numPartitions=1).select(batch_bytes(text)).collect()
    assert len(sizes) == 200
    assert max(size for (size,) in sizes) < BATCH_BYTES + 2 * TEXT_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    with session_settings(spark, {BATCH_BYTES_CONFIG_KEY: "32m"}):
        limit_text_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
