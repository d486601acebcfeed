"""Pairwise set comparison within one tile of the similarity join.

A tile holds either one strip of a size band (a self-join) or two strips (a cross join). Pairs in
which both sets were replicated from a larger band are skipped here and compared in that band.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from flatwise.llm.shingles import bitmap_words
from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def _candidates(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the indices of later rows that pass the bitmap filter.

    Each bit that differs between two bitmaps implies a shingle present in only one of the sets.
    """
    band = tile["band"][0].as_py()
    sizes = tile["n_shingles"].to_numpy()
    strips = tile["strip"].to_numpy()
    is_self_join = tile["low_strip"][0] == tile["high_strip"][0]
    in_band = sizes < 1 << band
    raw_bitmaps = (
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    )
    bitmaps = np.array(
        [np.bitwise_xor.reduce(b.reshape(-1, bitmap_words(band))) for b in raw_bitmaps]
    )
    for row in range(len(sizes) - 1):
        eligible = (in_band | in_band[row]) & (is_self_join | (strips != strips[row]))
        others = row + 1 + np.flatnonzero(eligible[row + 1 :])
        size_sums = sizes[others] + sizes[row]
        hamming = np.bitwise_count(bitmaps[others] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes[others], sizes[row])
        )
        others = others[_meets_jaccard_threshold(max_overlap, size_sums, threshold)]
        if len(others):
            yield row, others


def prefilter_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the rows that belong to at least one pair passing the bitmap filter."""
    is_candidate = np.zeros(len(tile), bool)
    for row, others in _candidates(tile, threshold):
        is_candidate[row] = is_candidate[others] = True
    return tile.filter(is_candidate)


def _intersection_sizes(
    arrays: pa.ListArray, row: int, others: np.ndarray
) -> np.ndarray:
    """Return the intersection size of one sorted array with each of several others."""
    query = arrays[row].values.to_numpy()
    candidates = arrays.take(others)
    if not len(query):
        return np.zeros(len(others), np.int64)
    values = candidates.values.to_numpy()
    matches = np.flatnonzero(
        query.take(query.searchsorted(values), mode="clip") == values
    )
    return np.diff(matches.searchsorted(candidates.offsets.to_numpy()))


def _diff_from_majority(sets: pa.ListArray) -> pa.ListArray:
    """Return each set's symmetric difference from the shingles found in a majority of the sets.

    This preserves pairwise symmetric differences while shrinking near-duplicates.
    """
    shingles, counts = np.unique(sets.flatten().to_numpy(), return_counts=True)
    majority = shingles[2 * counts > len(sets)]
    differences = [
        np.setxor1d(s.values.to_numpy(), majority, assume_unique=True) for s in sets
    ]
    return pa.array(differences, sets.type)


def verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and return one row per linked set.

    `n_links` counts linked documents, and `hub` identifies the connected component within the tile.
    Pairs that share one of their `earlier_blocks` are skipped, since that block handles them.
    """
    sizes = tile["n_shingles"].to_numpy()
    copies = tile["copies"].to_numpy()
    earlier_blocks = tile["earlier_blocks"].combine_chunks()
    diffs = _diff_from_majority(tile["shingles"].combine_chunks())
    diff_sizes = np.diff(diffs.offsets.to_numpy())
    n_links = np.zeros(len(tile), np.int64)
    components = np.arange(len(tile))
    for row, others in _candidates(tile, threshold):
        others = others[_intersection_sizes(earlier_blocks, row, others) == 0]
        hamming = (
            diff_sizes[row]
            + diff_sizes[others]
            - 2 * _intersection_sizes(diffs, row, others)
        )
        size_sums = sizes[row] + sizes[others]
        linked = others[
            _meets_jaccard_threshold((size_sums - hamming) // 2, size_sums, threshold)
        ]
        n_links[row] += copies[linked].sum()
        n_links[linked] += copies[row]
        merged = np.zeros(len(tile), bool)
        merged[components[row]] = merged[components[linked]] = True
        components[merged[components]] = merged.argmax()
    documents = tile["document"]
    summary = pa.table(
        {"document": documents, "hub": documents.take(components), "n_links": n_links}
    )
    return summary.filter(n_links > 0)
