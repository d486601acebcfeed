"""Document keys and text helpers shared by the corpus operators.

A document is identified by its id and text. Rows that match on both are one document, while rows
that share only the id are distinct documents. A null id is a valid id and sorts first.
"""

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

from flatwise.functions.columns import column
from flatwise.llm.sieve import BitmapFilter
from flatwise.runtime.storage import stage

# A run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# A run of digits, ASCII letters and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# TERM as a UTF-8 byte translation table: maps non-term bytes to spaces and lowercases ASCII.
TERM_BYTES = bytes(
    byte if re.match(TERM, chr(byte)) else 32 for byte in range(256)
).lower()

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_text_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless a limit is already configured.

    Each batch is copied several times off-heap, and the allocators retain that memory for later
    tasks. The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_or_empty(column_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column(column_name), lit(""))


def word_count(column_name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(column_name), lit(WORD)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null `document` key that identifies a document and sorts by id."""
    text_hash = xxhash64(column(text_column))
    return struct(column(id_column).alias("id"), text_hash.alias("text_hash")).alias(
        "document"
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, key: Column
) -> DataFrame:
    """Return one row of `docs` for each `document` that `keep_flags` marks as `kept`.

    Only the texts of dropped or duplicated documents are shuffled, plus any false positives from
    the bitmap filter.
    """
    counts = keep_flags.groupBy("document").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected = stage(counts.filter("NOT kept OR n > 1"), "verdicts")
    key_filter = BitmapFilter(affected.select("document"))
    df = docs.select(row_struct(), key)
    retained = key_filter.passing(df).join(
        affected.filter("NOT kept"), "document", "left_anti"
    )
    return (
        key_filter.rest(df)
        .unionByName(retained.dropDuplicates(["document"]))
        .select("row.*")
    )
