"""Word shingle sets for documents, and compact signatures for comparing them."""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of hashed cells in the shingle frequency sketch, which is aggregated in slices.
SKETCH_CELLS = 1 << 22
_N_SLICES = 256

# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SIGNATURE_SCHEMA = pa.schema(
    {
        "set_key": pa.binary(),
        "n_shingles": pa.int64(),
        "bitmap": pa.binary(),
        "rarest": pa.list_(pa.int64()),
    }
)
_ROWS_AT_ONCE = 1000


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's `width`-word shingles.

    If there are fewer than `width` words, they form a single shingle. Words are split on ASCII
    whitespace, and ASCII letters are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    n_shingles = max(len(word_hashes) - width, 0) + 1
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(word_hashes))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles.view(np.int64))
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    return shingles[is_first]


def shingle_sets(text_column: str, width: int) -> Column:
    """Apply `shingle_set` to a binary column, which must not contain nulls."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), width) for text in texts], pa.list_(pa.int64())
        )

    return shingles(text_column)


def bitmap_words(band: int) -> int:
    """Return the bitmap size, in 64-bit words, for a set of fewer than 2**`band` shingles."""
    return max((2 << band) // 64, 1)


def _bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit, so shared shingles cancel under XOR."""
    n_bits = 64 * bitmap_words(len(shingles).bit_length())
    return np.packbits(
        np.bincount((shingles >> 24) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _shingle_frequency_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """Count the shingles of all texts in a sketch, and rank its cells from 0 (rare) to 255."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH_CELLS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                counts[shingle_set(text.as_py(), width) & (SKETCH_CELLS - 1)] += 1
        if max_count := counts.max():
            slices = counts.astype(np.min_scalar_type(max_count)).reshape(_N_SLICES, -1)
            yield pa.record_batch(
                {"slice": range(_N_SLICES), "counts": [*map(bytes, slices)]}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_size = SKETCH_CELLS // _N_SLICES
        totals = defaultdict(lambda: np.zeros(slice_size))
        for batch in batches:
            for slice_id, counts in zip(
                batch["slice"].to_pylist(), batch["counts"].to_pylist()
            ):
                totals[slice_id] += np.frombuffer(
                    counts, f"u{len(counts) // slice_size}"
                )
        for slice_id, total in totals.items():
            yield pa.record_batch(
                {"slice": [slice_id], "counts": [bytes(total.astype(np.float32))]}
            )

    schema = "slice bigint, counts binary"
    partial = texts.select("text").mapInArrow(count_shingles, schema)
    sketch = np.zeros((_N_SLICES, SKETCH_CELLS // _N_SLICES), np.float32)
    for slice_id, counts in (
        partial.repartition("slice").mapInArrow(merge_counts, schema).collect()
    ):
        sketch[slice_id] = np.frombuffer(counts, np.float32)
    quantiles = np.unique(np.sort(sketch, axis=None)[:: SKETCH_CELLS // 256][1:])
    return np.searchsorted(quantiles, sketch.ravel()).astype(np.uint8)


def compute_signatures(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute a shingle set signature for each `document` from its binary `text`.

    Only identical sets share a `set_key`. `rarest` is the set's prefix under a corpus-wide shingle
    order, long enough that two sets with similarity of at least `threshold` must have overlapping
    prefixes (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Rare shingles sort first, so
    the prefixes of dissimilar sets seldom overlap.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(
        _shingle_frequency_ranks(texts, width)
    )

    def build_signature(text: bytes) -> tuple:
        shingles = shingle_set(text, width)
        order = np.argsort(ranks.value[shingles & (SKETCH_CELLS - 1)], kind="stable")
        prefix = shingles[
            order[: len(shingles) - math.ceil(threshold * len(shingles)) + 1]
        ]
        return (
            xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            _bitmap(shingles),
            prefix,
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_AT_ONCE):
                chunk = batch.slice(offset, _ROWS_AT_ONCE)
                columns = zip(
                    *(build_signature(text.as_py()) for text in chunk["text"])
                )
                signatures = pa.record_batch(list(columns), schema=_SIGNATURE_SCHEMA)
                yield signatures.append_column("document", chunk["document"])

    schema = StructType(
        [*from_arrow_schema(_SIGNATURE_SCHEMA), texts.schema["document"]]
    )
    return texts.select("document", "text").mapInArrow(process_batches, schema)
