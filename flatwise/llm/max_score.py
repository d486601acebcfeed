"""Block-Max MaxScore for one shard (Turtle and Flood, 1995; Chakrabarti, Chaudhuri and Ganti, 2011).

Posting lists whose maximum scores sum to less than the top-k threshold are non-essential: a
document cannot qualify through them alone. Candidates therefore come only from the essential lists.
Block-max upper bounds from the non-essential lists prune most candidates, and only blocks that
contain a remaining candidate are decoded. Scoring is vectorized over windows of documents.
"""

import heapq
from collections.abc import Callable, Sequence
from operator import attrgetter

import numpy as np

from flatwise.llm.posting_lists import BLOCK_POSTINGS, decode_varints
from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# A small first window seeds the heap; later windows grow geometrically.
_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH = 4

# Maps (documents, term frequencies) to unweighted term scores.
Impact = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PostingList:
    """A term's scored postings in one shard. Blocks are decoded lazily."""

    def __init__(self, row: dict, impact: Impact) -> None:
        self._packed = np.frombuffer(row["postings"], np.uint8)
        self._weight, self._impact = row["weight"], impact
        self._last_docs, self._byte_ends = self._pairs(row["blocks"])
        docs, term_freqs = self._pairs(row["peaks"])
        # An empty sentinel block covers documents after the last posting.
        self._block_max = np.zeros(len(self._last_docs) + 1, np.int64)
        peak_scores = self._weight * impact(docs, term_freqs)
        np.maximum.at(self._block_max, self._last_docs.searchsorted(docs), peak_scores)
        self.highest = self._block_max.max()

        self.is_packed = np.arange(len(self._block_max)) < len(self._last_docs)
        # Fill each undecoded block with its last document to keep the array sorted.
        self._docs = self._last_docs.repeat(BLOCK_POSTINGS)[: row["n_docs"]].copy()
        self._scores = np.zeros(len(self._docs), np.int64)

    @staticmethod
    def _pairs(buffer: bytes) -> np.ndarray:
        return (
            np.frombuffer(buffer, np.int32).reshape(-1, 2).T.astype(np.int64, order="C")
        )

    def _unpack(self, blocks: np.ndarray) -> None:
        for block in set(blocks[self.is_packed[blocks]].tolist()):
            start = block and self._byte_ends[block - 1]
            base = block and self._last_docs[block - 1]
            decoded = decode_varints(self._packed[start : self._byte_ends[block]])
            block_slice = slice(block * BLOCK_POSTINGS, (block + 1) * BLOCK_POSTINGS)
            self._docs[block_slice] = docs = base + decoded[::2].cumsum()
            self._scores[block_slice] = self._weight * self._impact(docs, decoded[1::2])
            self.is_packed[block] = False

    def within(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents in [start, end) and their scores."""
        first_block, last_block = self._last_docs.searchsorted((start, end - 1))
        self._unpack(np.arange(first_block, last_block + 1))
        window_slice = slice(*self._docs.searchsorted((start, end)))
        return self._docs[window_slice], self._scores[window_slice]

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """Return an upper bound on each document's score without decoding any blocks."""
        return self._block_max[self._last_docs.searchsorted(docs)]

    def scores(self, docs: np.ndarray) -> np.ndarray:
        """Return each document's exact score, or 0 if it does not contain the term."""
        self._unpack(self._last_docs.searchsorted(docs))
        indices = self._docs[:-1].searchsorted(docs)
        return self._scores[indices] * (self._docs[indices] == docs)


def _score_window(
    essential: Sequence[PostingList],
    non_essential: Sequence[PostingList],
    window: range,
    min_score: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents in `window` that score at least `min_score`, and their scores."""
    partial_scores = np.zeros(len(window), np.int64)
    for postings in essential:
        docs, scores = postings.within(window.start, window.stop)
        partial_scores[docs - window.start] += scores
    docs = np.flatnonzero(
        partial_scores
        >= min_score - sum(postings.highest for postings in non_essential)
    )
    upper_bounds, docs = partial_scores[docs], docs + window.start

    block_bounds = [postings.bounds(docs) for postings in non_essential]
    upper_bounds += sum(block_bounds)
    candidates = np.flatnonzero(upper_bounds >= min_score)
    for postings, bound in zip(reversed(non_essential), reversed(block_bounds)):
        if not len(candidates):
            break
        upper_bounds[candidates] += (
            postings.scores(docs[candidates]) - bound[candidates]
        )
        candidates = candidates[upper_bounds[candidates] >= min_score]
    return docs[candidates], upper_bounds[candidates]


def top_k_documents(
    posting_lists: Sequence[PostingList],
    precedence: np.ndarray,
    k: int,
    min_score: int = 1,
) -> list[tuple[int, int, int]]:
    """Return a heap of the top `k` (score, precedence, document) entries that reach `min_score`.

    Ties go to the higher `precedence`. The longest documents are scored first because they tend to
    match the most terms, which raises the pruning threshold sooner.
    """
    posting_lists = sorted(posting_lists, key=attrgetter("highest"))
    cumulative_bounds = np.cumsum([postings.highest for postings in posting_lists])
    heap = []
    end = len(precedence)
    window_size = _INITIAL_WINDOW_SIZE
    while end and (split := cumulative_bounds.searchsorted(min_score)) < len(
        posting_lists
    ):
        window = range(max(end - window_size, 0), end)
        docs, scores = _score_window(
            posting_lists[split:], posting_lists[:split], window, min_score
        )
        for entry in zip(scores.tolist(), precedence[docs].tolist(), docs.tolist()):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, entry)
        if len(heap) == k:
            min_score = heap[0][0]
        end = window.start
        window_size = window_size * _WINDOW_GROWTH
    return heap
