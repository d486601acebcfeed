"""Per-task work in a tree training pass: route rows down one level and aggregate them by node."""

import math
from typing import NamedTuple

import numpy as np

from flatwise.models.trees import RoutingTable, pick
from flatwise.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# Batch sizes for (tree, row) pairs, chosen so that their cells fit in the CPU cache.
_PAIRS_PER_COUNT = 1 << 12
_PAIRS_PER_BYTE_COUNT = 1 << 14
_PAIRS_PER_MOVE = 1 << 15
# Batch sizes for histogram cells and keys, also chosen to fit in the CPU cache.
_CELLS_PER_COUNT = 1 << 14
_KEYS_PER_BATCH = 1 << 15

# Byte-level histograms are used only for narrow encoded rows and a small number of large nodes.
MAX_COUNTED_BYTES = 16
_MAX_NODES_BY_BYTE = 1 << 9
LEAST_PAIRS_BY_BYTE = 128


class SplitPass(NamedTuple):
    """Inputs to one split-finding pass for a batch of frontier nodes."""

    routes: RoutingTable
    # Nodes whose rows are scanned.
    counted: np.ndarray
    # Per frontier node: the index in `counted` of the node or its smaller sibling.
    source: np.ndarray
    # Per frontier node: its parent's index in the previous pass if its sibling is scanned, else -1.
    parent: np.ndarray
    # Per frontier node: the feature sampling key.
    draw: np.ndarray


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each key to a pseudorandom 64-bit integer with one SplitMix64 step."""
    hashes = keys.astype(np.uint64, order="C")
    for start in range(0, hashes.size, _KEYS_PER_BATCH):
        batch = hashes.ravel()[start : start + _KEYS_PER_BATCH]
        batch += np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            batch ^= batch >> shift
            batch *= np.uint64(factor)
        batch ^= batch >> 31
    return hashes


def enumerate_splits(n_bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold (highest bin that goes left) of every candidate split."""
    feature = np.arange(len(n_bins)).repeat(n_bins - 1)
    return feature, np.arange(len(feature)) - feature.searchsorted(feature)


class BinEncoding:
    """Bit-packed encoding of a row's bin indices into a few bytes, called codes."""

    def __init__(self, n_bins: np.ndarray) -> None:
        bit_widths = np.array([int(n - 1).bit_length() for n in n_bins])
        self.byte, self.shift, bits_used = np.zeros((3, len(bit_widths)), np.intp)
        for feature in np.argsort(-bit_widths, kind="stable"):
            byte = np.argmax(bits_used + bit_widths[feature] <= 8)
            self.byte[feature], self.shift[feature] = byte, bits_used[byte] % 8
            bits_used[byte] += bit_widths[feature]
        self.n_bytes = int(self.byte.max()) + 1
        self.mask = ((1 << bit_widths) - 1 << self.shift).astype(np.uint8)

        byte, mask, limit = self.tests(*enumerate_splits(n_bins))
        # Per byte: its features' candidate splits, and which byte values go left at each split.
        self.cuts = [np.flatnonzero(byte == i) for i in range(self.n_bytes)]
        self.goes_left = [
            np.arange(256)[:, None] & mask[splits] <= limit[splits]
            for splits in self.cuts
        ]

    def tests(
        self, feature: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each split's byte index, mask and limit. Rows go left if masked byte <= limit."""
        limit = np.minimum(threshold * (1 << self.shift[feature]), 255).astype(np.uint8)
        return self.byte[feature], self.mask[feature], limit

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Encode rows of bin indices as codes with shape (n_bytes, n_rows)."""
        codes = np.zeros((self.n_bytes, len(bins)), np.uint8)
        for column, byte, shift in zip(bins.T, self.byte, self.shift.tolist()):
            codes[byte] |= column << shift
        return codes

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        """Decode the output of `pack` back into rows of bin indices."""
        return (
            (codes[self.byte] & self.mask[:, None])
            >> self.shift.astype(np.uint8)[:, None]
        ).T


class Bundles(NamedTuple):
    """Feature bundles for building histograms, with `cuts` and `goes_left` as in `BinEncoding`."""

    codes: np.ndarray
    cuts: list[np.ndarray]
    goes_left: list[np.ndarray]

    @classmethod
    def of(
        cls, bins: np.ndarray, n_bins: np.ndarray, most: int, size: int = 256
    ) -> "Bundles | None":
        """Bundle features by dictionary-encoding their observed bin combinations.

        Correlated features, such as one-hot columns of one category, have few combinations. This
        is a lossless extension of exclusive feature bundling (Ke et al., NeurIPS 2017).
        `size` limits the combinations per bundle and can be at most 2,048; above 256, codes take
        two bytes. Returns None if more than `most` bundles are needed.
        """
        codes, cardinalities, feature_bundles, dtype = (
            [],
            [],
            [],
            np.min_scalar_type(size - 1),
        )
        for column, n in zip(bins.T, n_bins.tolist()):
            joint_codes = [
                bundle_codes.astype(np.uint16) * n + column for bundle_codes in codes
            ]
            observed = [np.bincount(joint) > 0 for joint in joint_codes]
            candidates = [
                bundle for bundle, mask in enumerate(observed) if mask.sum() <= size
            ]
            if candidates:
                bundle = min(
                    candidates, key=lambda i: observed[i].sum() / cardinalities[i]
                )
                codes[bundle] = pick(
                    (observed[bundle].cumsum() - 1).astype(dtype), joint_codes[bundle]
                )
                cardinalities[bundle] = observed[bundle].sum()
            elif len(codes) < most:
                bundle, codes, cardinalities = (
                    len(codes),
                    [*codes, column],
                    [*cardinalities, n],
                )
            else:
                return None
            feature_bundles.append(bundle)

        feature, threshold = enumerate_splits(n_bins)
        splits = [
            np.flatnonzero(np.array(feature_bundles)[feature] == bundle)
            for bundle in range(len(codes))
        ]
        goes_left = []
        for bundle_codes, bundle_splits in zip(codes, splits):
            row_by_code = np.zeros(size, np.intp)
            row_by_code[bundle_codes] = np.arange(len(bundle_codes))
            goes_left.append(
                bins[row_by_code][:, feature[bundle_splits]] <= threshold[bundle_splits]
            )
        return cls(np.array(codes), splits, goes_left)


def _lookup_mask(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Index a boolean lookup table like `pick`, but without upcasting uint8 indices."""
    if numbers.dtype != np.uint8 or len(table) > 256:
        return pick(table, numbers)
    return np.frombuffer(
        numbers.tobytes().translate(table.tobytes().ljust(256, b"\0")), bool
    )


def derive_sibling_sums(
    split_pass: SplitPass, counted_sums: np.ndarray, previous_sums: np.ndarray
) -> np.ndarray:
    """Return the frontier nodes' sums, deriving unscanned nodes as parent minus sibling."""
    sums = pick(counted_sums, split_pass.source, axis=1)
    is_derived = split_pass.parent >= 0
    if is_derived.any():
        parent_sums = pick(previous_sums, split_pass.parent, axis=1)
        np.subtract(parent_sums, sums, out=sums, where=is_derived[:, None])
    return sums


# Sample attributes that are mutated by a pass.
MUTABLE_SAMPLE_FIELDS = ("node", "sums")


class TreeSample:
    """A set of (tree, row) pairs, each tracking its `row` in `bins` and its current `node`.

    Each pair has a `target` and a sample weight, `times`. Zero-weight pairs are still routed but
    do not contribute to the sums.
    """

    def __init__(
        self,
        bins: np.ndarray,
        n_bins: np.ndarray,
        row: np.ndarray,
        node: np.ndarray,
        weights: np.ndarray,
        target: np.ndarray,
    ) -> None:
        self.packing = BinEncoding(n_bins)
        self.n_bins = n_bins
        self.codes = self.packing.pack(bins)
        self.pair(row, node, weights, target)
        self.cells = self.bundles = None
        if len(self.codes) > MAX_COUNTED_BYTES:
            self._lay_out_cells(bins)

    def pair(
        self, row: np.ndarray, node: np.ndarray, weights: np.ndarray, target: np.ndarray
    ) -> None:
        """Reset the sample with new (tree, row) pairs over the same rows."""
        self.row, self.node = row.astype(np.int32), node.astype(np.int32)
        self.times, self.target = weights.astype(np.uint8), target
        self.sums = np.empty((2, 0, 0))

    def bundle(self) -> None:
        """Bundle features into fewer bytes, if possible, to speed up repeated passes."""
        if len(self.codes) <= MAX_COUNTED_BYTES:
            bins = self.packing.unpack(self.codes)
            self.bundles = Bundles.of(bins, self.n_bins, most=len(self.codes) - 1)

    def _lay_out_cells(self, bins: np.ndarray) -> None:
        """Build a sparse list of histogram cells per row, omitting each feature's most common bin.

        The omitted bin is derived from the total, so an indicator costs nothing where it is
        false. The first few cells belong to no feature and pad the lists to equal length.
        """
        mode_bins = np.array(
            [np.bincount(column).argmax() for column in bins.T], np.uint8
        )
        is_stored = np.ascontiguousarray(bins != mode_bins)
        width = max(np.count_nonzero(is_stored, axis=1).max(), 1)
        ends = self.n_bins.cumsum() + width - 1
        offsets = ends - self.n_bins
        cells = np.add(bins, (offsets + 1).astype(np.int32), order="C")
        cells *= is_stored
        cells.sort(axis=1)
        cells = cells[:, -width:]
        self.cells = np.maximum(cells, np.arange(width)).astype(
            np.min_scalar_type(ends[-1]), "C"
        )

        feature, threshold = enumerate_splits(self.n_bins)
        mode_goes_left = threshold >= mode_bins[feature]
        # Append a dummy split that sends every row left to get the node totals.
        self._upto = np.append(offsets[feature] + threshold + 1, 0)
        self._from = np.append(
            np.where(mode_goes_left, ends[feature], offsets[feature]), 0
        )
        self._holds_usual = np.append(mode_goes_left, True).astype(float)

    def descend(self, routes: RoutingTable) -> None:
        """Route each pair to the matching child if its node was split since the last call."""
        byte, mask, limit = self.packing.tests(routes.feature, routes.threshold)
        offsets = byte * self.codes.shape[1]
        routed_batches = []
        left_child = routes.left.astype(np.min_scalar_type(len(routes.left)))
        for start in range(0, len(self.node) or 1, _PAIRS_PER_MOVE):
            pairs = slice(start, start + _PAIRS_PER_MOVE)
            node = self.node[pairs].astype(np.intp)
            codes = pick(self.codes, pick(offsets, node) + self.row[pairs])
            routed_batches.append(
                pick(left_child, node) + (codes & pick(mask, node) > pick(limit, node))
            )
        self.node = np.concatenate(routed_batches)

    def count(self, nodes: np.ndarray, n_nodes: int) -> np.ndarray:
        """Return the left row count and target sum for each of `nodes` and each candidate split."""
        node_index = np.full(n_nodes, -1)
        node_index[nodes] = np.arange(len(nodes))
        active_pairs = np.flatnonzero(
            _lookup_mask(node_index >= 0, self.node) & (self.times > 0)
        )
        max_nodes = min(len(self.node) // LEAST_PAIRS_BY_BYTE, _MAX_NODES_BY_BYTE)
        if len(self.codes) <= MAX_COUNTED_BYTES and len(nodes) <= max_nodes:
            return self._count_bytes(active_pairs, node_index, len(nodes))
        if self.cells is None:
            self._lay_out_cells(self.packing.unpack(self.codes))
        return self._count_cells(active_pairs, node_index, len(nodes))

    def _addends(self, pairs: np.ndarray) -> np.ndarray:
        """Pack weights and weighted targets into complex numbers so one addition sums both."""
        addends = np.empty(len(pairs), complex)
        addends.real = weights = pick(self.times, pairs).astype(float)
        addends.imag = weights * pick(self.target, pairs)
        return addends

    def _count_bytes(
        self, active_pairs: np.ndarray, place: np.ndarray, n_counted: int
    ) -> np.ndarray:
        """Aggregate pairs into one histogram per byte, covering all of its features at once."""
        bundles = self.bundles or Bundles(
            self.codes, self.packing.cuts, self.packing.goes_left
        )
        histograms = np.zeros((len(bundles.codes), n_counted, 256), complex)
        for start in range(0, len(active_pairs), _PAIRS_PER_BYTE_COUNT):
            pairs = active_pairs[start : start + _PAIRS_PER_BYTE_COUNT]
            offsets = (
                pick(place * 256, pick(self.node, pairs))
                if n_counted > 1
                else np.intp(0)
            )
            addends = self._addends(pairs)
            for histogram, codes in zip(
                histograms, pick(bundles.codes, pick(self.row, pairs), axis=1)
            ):
                np.add.at(histogram.ravel(), offsets + codes, addends)

        left_sums = np.empty((2, n_counted, (self.n_bins - 1).sum() + 1))
        components = np.stack([histograms.real, histograms.imag], axis=1)
        for histogram, splits, goes_left in zip(
            components, bundles.cuts, bundles.goes_left
        ):
            left_sums[:, :, splits] = histogram @ goes_left.astype(float)
        left_sums[:, :, -1] = components[0].sum(axis=2)
        return left_sums

    def _count_cells(
        self, active_pairs: np.ndarray, place: np.ndarray, n_counted: int
    ) -> np.ndarray:
        """Aggregate pairs using the sparse cell lists, which needs little memory per node."""
        width = self.cells.shape[1]
        n_cells = width + self.n_bins.sum()
        chunk_size = _CELLS_PER_COUNT // n_cells + 1
        node_indices = pick(place, pick(self.node, active_pairs))
        chunk_ids = (node_indices // chunk_size).astype(
            np.min_scalar_type(n_counted // chunk_size)
        )
        ends = np.bincount(
            chunk_ids, minlength=math.ceil(n_counted / chunk_size)
        ).cumsum()

        left_sums = np.empty((2, n_counted, len(self._upto)))
        for chunk_id, chunk in enumerate(
            np.split(chunk_ids.argsort(kind="stable"), ends[:-1])
        ):
            counts, target_sums = left_sums[
                :, chunk_id * chunk_size : (chunk_id + 1) * chunk_size
            ]
            histogram = np.zeros((len(counts), n_cells), complex)
            for start in range(0, len(chunk), _PAIRS_PER_COUNT):
                batch = chunk[start : start + _PAIRS_PER_COUNT]
                pairs = pick(active_pairs, batch)
                cells = (
                    (pick(node_indices, batch) - chunk_id * chunk_size) * n_cells
                ).repeat(width)
                cells += pick(self.cells, pick(self.row, pairs), axis=0).ravel()
                np.add.at(histogram.ravel(), cells, self._addends(pairs).repeat(width))
            histogram.cumsum(axis=1, out=histogram)
            range_sums = pick(histogram, self._upto, axis=1) - pick(
                histogram, self._from, axis=1
            )
            counts[:] = (
                range_sums.real + histogram.real[:, -1:] / width * self._holds_usual
            )
            target_sums[:] = (
                range_sums.imag + histogram.imag[:, -1:] / width * self._holds_usual
            )
        return left_sums

    def measure(self, split_pass: SplitPass) -> None:
        """Update `sums` for the frontier nodes, scanning only the smaller of each sibling pair."""
        self.descend(split_pass.routes)
        self.sums = derive_sibling_sums(
            split_pass,
            self.count(split_pass.counted, len(split_pass.routes.left)),
            self.sums,
        )
