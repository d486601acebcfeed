"""Word-level edit distance.

Spark's `levenshtein` compares strings, so each word is encoded as one character. Hash-based codes
are cheap and compact, but they can collide, so they can only rule a pair out. Pairs that pass this
prefilter are re-encoded with a collision-free alphabet built from the words of that pair.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    decode,
    explode,
    expr,
    floor,
    greatest,
    length,
    levenshtein,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from flatwise.functions.columns import let

# Code points used to encode words: four hexadecimal digits, below the surrogate range.
SYMBOL_RANGE = (0x1000, 0xD800)
CODE_BYTES = 2

# Start of the code points for words on both sides of a pair. About a million are available.
_FIRST_SHARED_CODE = 0x10000

# Edit distance takes quadratic time. Summing it over chunks of this length gives an upper bound in
# linear time, which is enough to decide most long lines.
_CHUNK_WORDS = 512
# Texts with more words than this get a bitmap, whose lower bound prunes most of their pairs.
SCREENED_WORDS = 200


def word_codes(words: Column) -> Column:
    """Encode each word as a two-byte hash code."""
    start, end = SYMBOL_RANGE
    codes = transform(
        words, lambda word: F.hex(start + pmod(xxhash64(word), end - start))
    )
    return unhex(array_join(codes, ""))


def allowed_edits(max_length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance of a similar pair, given the longer side's word count."""
    return floor(max_length * (1 - min_similarity) + 1e-9).cast("int")


def _within(
    max_length: Column,
    encode_pair: Callable[[Column, Column], Column],
    min_similarity: float,
) -> Column:
    """Check whether a pair is within the allowed edit distance.

    `encode_pair(start, count)` encodes that slice of each side's words as the fields `a` and `b`.
    """
    max_edits = allowed_edits(max_length, min_similarity)
    chunk_size = lit(_CHUNK_WORDS)

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + let(
            encode_pair(start, chunk_size), lambda pair: levenshtein(pair.a, pair.b)
        )

    def within_limit(pair: Column) -> Column:
        return call_function("levenshtein", pair.a, pair.b, max_edits) >= 0

    upper_bound = aggregate(
        sequence(lit(1), max_length, chunk_size), lit(0), add_chunk_distance
    )
    accept_early = (max_length > chunk_size) & (upper_bound <= max_edits)
    return when(accept_early, True).otherwise(
        let(encode_pair(lit(1), max_length), within_limit)
    )


def _pair(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def symbols(codes: Column) -> Column:
    """Decode word codes into a string with one character per word."""
    return decode(codes, "UTF-16BE")


def _bigram_hashes(codes: Column) -> Column:
    """Hash each word bigram."""
    starts = sequence(lit(1), length(codes) - 2 * CODE_BYTES + 1, lit(CODE_BYTES))
    return transform(starts, lambda pos: F.hash(codes.substr(pos, lit(2 * CODE_BYTES))))


def bigram_bitmaps(texts: DataFrame) -> DataFrame:
    """Build a `bitmap` for each long `form`, setting one bit per word bigram in its `codes`.

    Each occurrence of a repeated bigram is hashed separately. The bitmap size is a power of two,
    with 8 to 16 bits per word, so it never saturates.
    """
    n_parts = expr(
        f"shiftleft(1, int(ceil(log2(ceil(length(codes) / {8 * CODE_BYTES})))))"
    )
    long_texts = texts.filter(length("codes") > SCREENED_WORDS * CODE_BYTES)
    long_texts = long_texts.withColumn("n_parts", n_parts)
    bigram_bits = (
        long_texts.withColumn("pair", explode(let(col("codes"), _bigram_hashes)))
        .groupBy("form", "n_parts", "pair")
        .count()
        .withColumn("repeat", expr("explode(sequence(1, count))"))
        .withColumn("hash", F.hash("pair", "repeat"))
        .selectExpr(
            "form",
            "pmod(hash >> 6, n_parts) AS part",
            "shiftleft(1L, hash & 63) AS bits",
        )
    )
    zeros = long_texts.selectExpr("form", "explode(sequence(0, n_parts - 1))", "0L")
    parts = (
        bigram_bits.union(zeros)
        .groupBy("form", "part")
        .agg(bit_or("bits").alias("bits"))
    )
    sorted_parts = sort_array(collect_list(struct("part", "bits")))
    return parts.groupBy("form").agg(sorted_parts["bits"].alias("bitmap"))


def cannot_be_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether bitmaps rule out a pair of (`codes`, `bitmap`) structs.

    One edit breaks at most two bigrams. The smaller bitmap is tiled to match the larger one.
    The result is false if either bitmap is null.
    """

    def count_missing_bits(pair: Column) -> Column:
        missing = transform(
            pair.a, lambda bits, i: bits.bitwiseAND(complement_at(pair.b, i))
        )
        return aggregate(missing, lit(0), lambda acc, bits: acc + bit_count(bits))

    def complement_at(bitmap: Column, index: Column) -> Column:
        return bitwise_not(bitmap[index % size(bitmap)])

    a, b = left.bitmap, right.bitmap
    larger_first = when(size(a) >= size(b), _pair(a, b)).otherwise(_pair(b, a))
    max_length = (greatest(length(left.codes), length(right.codes)) / CODE_BYTES).cast(
        "int"
    )
    exceeds_limit = let(larger_first, count_missing_bits) > 2 * allowed_edits(
        max_length, min_similarity
    )
    return when(a.isNull() | b.isNull(), False).otherwise(exceeds_limit)


def may_be_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check similarity on hashed word codes. False positives are possible, false negatives not."""

    def encode_pair(start: Column, count: Column) -> Column:
        byte_span = (start - 1) * CODE_BYTES + 1, count * CODE_BYTES
        return _pair(
            symbols(left.substr(*byte_span)), symbols(right.substr(*byte_span))
        )

    max_length = (greatest(length(left), length(right)) / CODE_BYTES).cast("int")
    return _within(max_length, encode_pair, min_similarity)


def have_collision_free_codes(left: Column, right: Column) -> Column:
    """Check that distinct 64-bit word hashes in two arrays map to distinct, hence exact, codes."""
    start, end = SYMBOL_RANGE

    def has_distinct_codes(hashes: Column) -> Column:
        codes = transform(hashes, lambda word_hash: pmod(word_hash, end - start))
        return size(array_distinct(codes)) == size(hashes)

    return let(array_union(left, right), has_distinct_codes)


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether two arrays of words (or 64-bit hashes) are within the allowed edit distance."""

    def encode_words(words: Column, vocab: Column, oov_char: str) -> Column:
        def to_code_point(position: Column) -> Column:
            code = when(position > 0, _FIRST_SHARED_CODE + position).otherwise(
                ord(oov_char)
            )
            return lpad(F.hex(code), 8, "0")

        positions = transform(words, lambda word: array_position(vocab, word))
        return decode(
            unhex(array_join(transform(positions, to_code_point), "")), "UTF-32"
        )

    def encode_pair(start: Column, count: Column) -> Column:
        a = F.slice(left, start, count)
        b = F.slice(right, start, count)
        shared = array_intersect(a, b)
        return let(
            shared,
            lambda vocab: _pair(
                encode_words(a, vocab, "a"), encode_words(b, vocab, "b")
            ),
        )

    return _within(greatest(size(left), size(right)), encode_pair, min_similarity)
