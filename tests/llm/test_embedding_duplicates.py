"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flatwise.llm.embedding_duplicates import (
    CosineSimilarityRules,
    embedding_duplicates,
)
from flatwise.llm.pivot_cells import assign_cells, select_spaced_pivots
from tests.llm.corpora import reference_components, table
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_duplicates(vectors, labels, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [(n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in roots]


@pytest.mark.parametrize(
    "width, rules",
    [
        (3, CosineSimilarityRules(0.995, n_pivots=120, strip_points=40)),
        (16, CosineSimilarityRules()),
    ],
    ids=["many borders", "defaults"],
)
def test_degrees_and_components_match_brute_force(spark, width, rules):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(500, width))
    near_threshold = base_vectors[:300] + rng.normal(0, 0.2, (300, width))
    cluster = base_vectors[0] + rng.normal(0, 0.03, (300, width))
    vectors = rng.permutation(
        [*base_vectors, *near_threshold, *cluster, *[base_vectors[1]] * 400]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    df = table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = embedding_duplicates(df, rules, label_column="label")
    assert_rows_equal(actual, reference_duplicates(vectors, labels, rules.min_cosine))


def test_clustered_vectors_are_assigned_only_to_their_home_cell():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.15, (2000, 64)
    )
    pivots = select_spaced_pivots(vectors[::10], 0.98)
    cells = assign_cells(pa.array(vectors.tolist()), pivots, 0.98)
    assert len(pivots) == 40 and len(cells.field("visits").flatten()) == 0
    assert np.bincount(cells.field("home")).tolist() == [50] * 40


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    expected = [(100 + n, 0, 100 + n, True) for n in range(len(invalid_vectors))]
    cases = [
        # Cosine similarity exactly at the 49/50 threshold, and just below it.
        ((1, [7.0, 1.0, 0.0], 1), (1, 1, 1, True)),
        ((2, [7.0, 0.0, 1.0], 1), (2, 1, 1, False)),
        ((3, [7.0, 0.0, -1.000001], 1), (3, 0, 3, True)),
        # A different dimension, a different label, and null labels.
        ((4, [7.0, 1.0, 0.0, 0.0], 1), (4, 0, 4, True)),
        ((5, [7.0, 1.0, 0.0], 2), (5, 0, 5, True)),
        ((6, [7.0, 1.0, 0.0], None), (6, 0, 6, True)),
        ((7, [7.0, 1.0, 0.0], None), (7, 0, 7, True)),
        # Values that overflow or underflow when squared, a duplicate row, and a null id.
        ((8, [1e300, 1e300], 1), (8, 2, None, False)),
        ((8, [1e300, 1e300], 1), (8, 2, None, False)),
        ((None, [1e-300, 1e-300], 1), (None, 2, None, True)),
        ((9, [1.0] * 50_000, 1), (9, 1, 9, True)),
        ((10, [2.0] * 50_000, 1), (10, 1, 9, False)),
    ]
    df = table(spark, [*rows, *(row for row, _ in cases)], SCHEMA)
    actual = embedding_duplicates(
        df, CosineSimilarityRules(n_pivots=9), label_column="label"
    )
    assert_rows_equal(actual, [*expected, *(result for _, result in cases)])


def test_compares_all_rows_without_label_column_and_handles_empty_table(spark):
    df = table(spark, [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)], SCHEMA)
    assert_rows_equal(embedding_duplicates(df), [(1, 1, 1, True), (2, 1, 1, False)])
    assert embedding_duplicates(table(spark, [], SCHEMA)).collect() == []
