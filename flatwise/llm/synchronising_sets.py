"""Detection of all periodic runs with four or more repeats, using string synchronising sets.

At each power-of-two scale tau, a position is selected if the first or last tau-word window in its
next 2*tau words has the minimum hash (Kempa and Kociumaka, STOC 2019). Positions with equal
contexts are selected consistently, and at least one of any tau consecutive positions is selected,
except deep inside regions with a period of at most tau/4, whose windows are excluded. A run with a
period from tau to 2*tau - 1 therefore contains two selected positions with equal contexts, one
period apart. These pairs give candidate periods, which are then verified against the actual words.
Periods below the first scale are found by a direct scan.
"""

import numpy as np

from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# With fewer repeats, a run is not guaranteed to contain two complete contexts.
MIN_REPEATS = 4
FIRST_SCALE = 4

_EXCLUDED_HASH = np.iinfo(np.uint32).max


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return deltas[:-1].cumsum(dtype=np.int32) > 0


def _double_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine the hashes of `width`-word windows into hashes of windows twice as wide."""
    mixed = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:]
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> 29)


def _find_periodic_ranges(
    words: np.ndarray, period: int, first: int, end: int
) -> np.ndarray:
    """Return (start, end, period) of maximal runs in a range with at least `MIN_REPEATS` repeats."""
    span = words[first:end]
    changes = np.flatnonzero(
        np.diff(span[period:] == span[:-period], prepend=False, append=False)
    )
    starts = first + changes[::2]
    ends = first + changes[1::2] + period
    runs = np.column_stack([starts, ends, np.full(len(starts), period)])
    return runs[ends - starts >= MIN_REPEATS * period]


def _find_short_period_runs(words: np.ndarray) -> np.ndarray:
    """Find runs with periods below `FIRST_SCALE`, keeping the smallest period for each range."""
    periods = range(1, FIRST_SCALE)
    runs = np.concatenate(
        [_find_periodic_ranges(words, period, 0, len(words)) for period in periods]
    )
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def synchronising_set(windows: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Return the selected positions, given hashed `windows` and the `runs` of smaller scales."""
    starts, ends, periods = runs.T
    excluded = (MIN_REPEATS * periods <= scale) & (ends - starts >= scale)
    ranks = (windows >> 33).astype(np.uint32)
    ranks[coverage_mask(starts[excluded], ends[excluded] - scale + 1, len(ranks))] = (
        _EXCLUDED_HASH
    )
    min_ranks = np.minimum(ranks[:-1], ranks[1:])
    for width in (1 << power for power in range(scale.bit_length() - 1)):
        min_ranks = np.minimum(min_ranks[:-width], min_ranks[width:])
    min_at_boundary = (ranks[:-scale] == min_ranks) | (ranks[scale:] == min_ranks)
    return np.flatnonzero(min_at_boundary & (min_ranks != _EXCLUDED_HASH))


def _candidate_runs(
    positions: np.ndarray, contexts: np.ndarray, scale: int
) -> np.ndarray:
    """Return (period, start, end) for each chain of equal contexts, covering the whole run."""
    order = contexts.argsort(kind="stable")
    pairs = np.flatnonzero(contexts[order[1:]] == contexts[order[:-1]])
    anchors = positions[order[pairs]]
    periods = positions[order[pairs + 1]] - anchors
    in_scale = np.flatnonzero((periods >= scale) & (periods < 2 * scale))
    order = in_scale[np.lexsort((anchors[in_scale], periods[in_scale]))]
    anchors, periods = anchors[order], periods[order]

    breaks = np.ones(len(anchors) + 1, bool)
    breaks[1:-1] = (np.diff(periods) != 0) | (np.diff(anchors) > scale)
    periods = periods[breaks[:-1]]
    first_pos = anchors[breaks[:-1]]
    last_pos = anchors[breaks[1:]]
    starts = np.maximum(first_pos - scale, 0)
    ends = last_pos + periods + 3 * scale
    return np.column_stack([periods, starts, ends])[
        ends - starts >= MIN_REPEATS * periods
    ]


def find_all_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return (start, end, smallest period) for every run, sorted by start and then period.

    `words` holds the non-negative word IDs of several concatenated texts. Their `lengths` must be
    non-increasing, so that each scale can skip the texts that are too short for it.
    """
    ends = lengths.cumsum()
    # A run cannot contain a word that occurs only once, so no run crosses these unique sentinels.
    tokens = np.insert(words.astype(np.int64), ends, -1 - np.arange(len(ends)))
    runs = _find_short_period_runs(tokens)
    windows = tokens.view(np.uint64)
    scale = 1
    while size := int((lengths[lengths >= MIN_REPEATS * scale] + 1).sum()):
        windows = windows[: size - scale + 1]
        contexts = _double_window_hashes(windows, scale)
        if scale >= FIRST_SCALE:
            positions = synchronising_set(windows, scale, runs[runs[:, 1] <= size])
            candidates = _candidate_runs(positions, contexts[positions], scale).tolist()
            runs = np.concatenate(
                [
                    runs,
                    *(
                        _find_periodic_ranges(tokens, *candidate)
                        for candidate in candidates
                    ),
                ]
            )
        windows, scale = contexts, 2 * scale

    runs[:, :2] -= np.flatnonzero(tokens < 0).searchsorted(runs[:, :1])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
