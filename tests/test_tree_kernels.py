"""Test the per-task tree kernels against naive reference implementations."""

from functools import partial

import numpy as np
import pytest

from flatwise.models import tree_samples
from flatwise.models.tree_growth import (
    FrontierNodes,
    TreeParams,
    grow_trees,
    splits_in_task,
    generate_tree_keys,
)
from flatwise.models.tree_samples import TreeSample, enumerate_splits
from flatwise.models.trees import RoutingTable


def make_correlated_bins(n_rows):
    """Generate bins for a one-hot category plus two correlated and two independent features."""
    rng = np.random.default_rng(6)
    level, area, *independent = rng.integers([[20], [31], [9], [32]], size=(4, n_rows))
    columns = [
        *(level == k for k in range(20)),
        area,
        area + rng.integers(2, size=n_rows),
        *independent,
    ]
    return np.column_stack(columns).astype(np.uint8), np.array(
        [*[2] * 20, 31, 32, 9, 32]
    )


@pytest.mark.parametrize("n_nodes", [1, 3, 400])
def test_bundling_packs_correlated_features_and_preserves_sums(monkeypatch, n_nodes):
    monkeypatch.setattr(tree_samples, "_PAIRS_PER_COUNT", 100)
    (bins, n_bins), rng = make_correlated_bins(5000), np.random.default_rng(7)
    node, sample_weights, target = rng.integers(
        [[n_nodes + 1], [3], [999]], size=(3, len(bins))
    )
    sample = TreeSample(
        bins, n_bins, np.arange(len(bins)), node, sample_weights, target.astype(float)
    )
    sample.bundle()
    assert len(sample.bundles.codes) < len(sample.codes)

    feature, threshold_bin = enumerate_splits(n_bins)
    left_mask = np.column_stack([bins[:, feature] <= threshold_bin, np.ones(len(bins))])
    weights = (node == np.arange(n_nodes)[:, None]) * sample_weights
    expected = [weights @ left_mask, weights * target @ left_mask]
    assert np.array_equal(sample.count(np.arange(n_nodes), n_nodes + 1), expected)


@pytest.mark.parametrize("depth", [1, 6, 8, 14])
def test_vectorized_routing_matches_row_by_row_traversal(monkeypatch, depth):
    (bins, n_bins), tree_ids = make_correlated_bins(777), np.arange(4)
    # No rows are assigned to the last tree, so it remains a single leaf.
    node, target = np.random.default_rng(8).integers([[3], [999]], size=(2, len(bins)))
    sample = TreeSample(
        bins, n_bins, np.arange(len(bins)), node, np.ones(len(bins)), 1.0 * target
    )
    params = TreeParams(n_bins, depth, n_tried=5, draws_per_split=True)
    roots = FrontierNodes(tree_ids, 0 * tree_ids, generate_tree_keys(0, tree_ids))
    trees, _ = grow_trees(params, roots, partial(splits_in_task, params, sample))
    assert trees.depth.max() == depth

    def find_leaf(node, x):
        while np.isfinite(trees.threshold[node]):
            node = trees.left[node] + (x[trees.feature[node]] > trees.threshold[node])
        return node

    if depth <= 8:
        monkeypatch.delattr(RoutingTable, "follow")
    rows = np.vstack([bins, np.full((2, len(n_bins)), [[np.nan], [np.inf]])])
    expected = [[find_leaf(root, x) for x in rows] for root in trees.roots]
    assert np.array_equal([*trees.routes.leaves_by_tree(rows, trees.roots)], expected)
