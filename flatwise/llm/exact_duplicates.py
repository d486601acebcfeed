"""Find exact duplicate texts by comparing length, then prefix hash, then full hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from flatwise.functions.columns import column
from flatwise.llm.documents import (
    ascii_lower,
    document_key,
    filter_kept_documents,
    text_or_empty,
)
from flatwise.llm.sieve import BitmapFilter
from flatwise.runtime.storage import stage

PREFIX_CHARS = 128


def _duplicate_key_filter(df: DataFrame, *keys: str) -> BitmapFilter:
    """Build a bitmap filter of the values of `keys` that occur in more than one row."""
    return BitmapFilter(df.groupBy(*keys).count().filter("count > 1").select(*keys))


def _with_digests(texts: DataFrame, fold_case: bool) -> DataFrame:
    """Replace `text` with its SHA-256 `digest`, or null if length and prefix rule out duplicates."""

    def normalise(text: Column) -> Column:
        return ascii_lower(text) if fold_case else text

    prefix_hash = xxhash64(normalise(substring("text", 1, PREFIX_CHARS)))
    keyed = texts.withColumns({"length": octet_length("text"), "prefix": prefix_hash})
    blocking_keys = stage(keyed.select("length", "prefix"), "probes")
    same_length = _duplicate_key_filter(blocking_keys, "length").passing(blocking_keys)
    flagged = _duplicate_key_filter(same_length, "length", "prefix").mark(
        keyed, "survives"
    )
    digest = when(col("survives"), unhex(sha2(normalise(col("text")), 256)))
    return flagged.withColumn("digest", digest).drop(
        "text", "length", "prefix", "survives"
    )


def exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Group rows with identical texts and mark the row with the largest id in each group as kept.

    Returns every row without its text column, adding or overwriting `keep_id`, `group_size` and
    `kept`. `fold_case` makes the comparison ignore ASCII case. Only texts that share a length and
    prefix with another are fully normalised and hashed, and no text is shuffled.

    Null is treated as an empty string, and texts are compared in full regardless of length. A null
    id ranks lowest. Duplicate rows are all counted, and exactly one row per group is kept even if
    the largest id is tied. Empty input returns no rows.
    """
    other_columns = (column(name) for name in docs.columns if name != text_column)
    texts = docs.select(
        struct(*other_columns).alias("row"),
        column(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    rank = struct("id", monotonically_increasing_id().alias("row_no")).alias("rank")
    digests = stage(
        _with_digests(texts, fold_case).select("row", rank, "digest"), "digests"
    )

    candidates = digests.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("rank").alias("best"), count("*").alias("n")
    )
    # Stage the groups so that AQE can split the skewed join for a large group.
    grouped = candidates.join(stage(groups, "groups"), "digest")
    singletons = digests.filter("digest IS NULL").withColumns(
        {"best": col("rank"), "n": lit(1)}
    )
    annotated = (
        col("row")
        .withField("keep_id", col("best.id"))
        .withField("group_size", col("n"))
        .withField("kept", col("rank") == col("best"))
    )
    return (
        grouped.unionByName(singletons).select(annotated.alias("row")).select("row.*")
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Return the rows that `exact_duplicates` marks as kept, with all input columns."""
    key = document_key(id_column, text_column)
    texts = docs.select(key, column(text_column).alias("text"))
    keep_flags = exact_duplicates(texts, fold_case=fold_case, id_column="document")
    return filter_kept_documents(docs, keep_flags, key)
