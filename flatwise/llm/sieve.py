"""Approximate pre-filtering of rows during a scan, to reduce the amount of data shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from flatwise.runtime.storage import stage

# The bitmap is stored as one row per 64-bit word, so it has at most 2**20 rows of two numbers.
SIEVE_BITS = 1 << 26


class BitmapFilter:
    """A single-hash Bloom filter that can be broadcast regardless of the number of keys.

    There are no false negatives, but the false positive rate grows as the bitmap fills. The filter
    only reduces work, and must be followed by an exact join or aggregation.
    """

    def __init__(self, keys: DataFrame) -> None:
        """Build the filter. Rows to filter must have all columns of `keys`, with the same types."""
        bit = pmod(xxhash64(*keys.columns), lit(SIEVE_BITS))
        word = shiftright(bit, 6)
        mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
        bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_flags"))
        self._words = broadcast(stage(bitmap.repartition(1), "sieve"))
        self._is_set: Column = (word == col("_word")) & (
            col("_flags").bitwiseAND(mask) != 0
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return df.join(self._words, self._is_set, "left_semi")

    def rest(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set."""
        return df.join(self._words, self._is_set, "left_anti")

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether each row passes the filter."""
        joined = df.join(self._words, self._is_set, "left")
        return joined.withColumn(name, col("_word").isNotNull()).drop("_word", "_flags")
