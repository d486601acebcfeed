"""Voronoi partitioning and per-tile matching for the vector range join.

Unit vectors with cosine similarity of at least c are at most r = sqrt(2 - 2c) apart. A vector's
home cell is that of its nearest pivot. If two matching vectors have different home cells, the
boundary between those cells separates them, so by the triangle inequality one of the two is within
r/2 of it. That vector is replicated to the other's cell, so no match is missed.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Exceeds the floating-point error in a cosine or in a distance derived from one.
_TOLERANCE = 1e-7
_COSINE_BATCH_SIZE = 1 << 20


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows, as doubles, by exact powers of two to avoid over- or underflow when squaring."""
    vectors = vectors.astype(float)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _rescale_vectors(
        np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def select_spaced_pivots(vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Normalize `vectors` and greedily select pivots that are more than 2r apart.

    Closer pivots would only replicate all their vectors to each other's cells.
    """
    pivots = _l2_normalize(_rescale_vectors(vectors))
    n_selected = 0
    for pivot in pivots:
        if not (pivots[:n_selected] @ pivot >= 4 * min_cosine - 3 - _TOLERANCE).any():
            pivots[n_selected], n_selected = pivot, n_selected + 1
    return pivots[:n_selected]


def assign_cells(
    vectors: pa.Array, pivots: np.ndarray, min_cosine: float
) -> pa.StructArray:
    """Return each vector's `home` cell and the other cells it is replicated to (`visits`)."""
    half_radius = math.sqrt(2 - 2 * min_cosine) / 2
    batch_size = _COSINE_BATCH_SIZE // len(pivots) + 1
    batches = []
    for start in range(0, len(vectors), batch_size):
        cosines = (
            _l2_normalize(_to_matrix(vectors[start : start + batch_size])) @ pivots.T
        )
        home = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home] @ pivots.T, 0))
        # Distance to a boundary is the cosine difference divided by the distance between pivots.
        near_boundary = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= half_radius * pivot_distances + _TOLERANCE
        )
        near_boundary[np.arange(len(home)), home] = False
        rows, cells = near_boundary.nonzero()
        replica_cells = pa.ListArray.from_arrays(
            rows.searchsorted(np.arange(len(home) + 1)), cells
        )
        batches.append(
            pa.StructArray.from_arrays([home, replica_cells], ["home", "visits"])
        )
    return pa.concat_arrays(batches)


def link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Join a tile's two sides on cosine similarity and return one row per matched `point`.

    The left side (`is_host`) has points whose home is this cell; the right side (`is_guest`) can
    also have replicas. `n_links` counts matching rows, and points connected within the tile share
    a `hub`. To avoid double counting, a pair with the same home cell counts only with the lower
    `point_no` on the left, and a pair replicated to each other's cells only in the lower cell.
    """
    left_rows, right_rows = (
        np.flatnonzero(tile[flag]) for flag in ("is_host", "is_guest")
    )
    home, point_no, copies = (
        tile[name].to_numpy() for name in ("home", "point_no", "copies")
    )
    vectors = _to_matrix(tile["vector"])
    cell = tile["cell"][0].as_py()
    unit_vectors = _l2_normalize(vectors)
    squared_norms = np.square(vectors).sum(axis=1)
    cosines = unit_vectors[left_rows] @ unit_vectors[right_rows].T
    is_candidate = cosines >= min_cosine - _TOLERANCE
    is_candidate &= (home[right_rows] != cell) | (
        point_no[left_rows, None] < point_no[right_rows]
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        left = left_rows[row]
        candidates = right_rows[is_candidate[row]]
        replica_cells = np.asarray(tile["visits"][left].values)
        is_match = ~np.isin(home[candidates], replica_cells[replica_cells < cell])
        # Recheck borderline pairs with the direct formula, whose rounding is tile-independent.
        borderline = cosines[row, is_candidate[row]] < min_cosine + _TOLERANCE
        dot_products = (vectors[candidates[borderline]] * vectors[left]).sum(axis=1)
        is_match[borderline] &= (
            dot_products
            / np.sqrt(squared_norms[candidates[borderline]] * squared_norms[left])
            >= min_cosine
        )

        matches = candidates[is_match]
        n_links[left] += copies[matches].sum()
        n_links[matches] += copies[left]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[left]] = merge_mask[roots[matches]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    points = tile["point"]
    summary = pa.table({"point": points, "hub": points.take(roots), "n_links": n_links})
    return summary.filter(n_links > 0)
