"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from flatwise.llm import near_duplicates as join
from flatwise.llm import shingles
from flatwise.llm.near_duplicates import (
    JaccardSimilarityRules,
    drop_near_duplicates,
    near_duplicates,
)
from flatwise.llm.tiles import prefilter_tile
from tests.llm.corpora import (
    ascii_lower,
    random_prose,
    reference_components,
    split_on_whitespace,
    table,
    random_words,
)
from tests.support import assert_rows_equal


def apply_random_edits(original, n_edits, seed):
    edited = list(original)
    for pos in random.Random(seed).sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{seed}"
    return " ".join(edited)


TEXTS = [
    # Variants above and below the threshold, and a chain of texts spanning several length bands.
    *(apply_random_edits(random_words(130, "family"), n % 5, n) for n in range(60)),
    *(
        random_prose(n, "chain")
        for n in (7, 8, 9, 10, 12, 14, 17, 20, 25, 32, 40, 52, 68, 100)
    ),
    *(f"{random_prose(60, 'boilerplate')} {random_prose(n, n)}" for n in range(1, 40)),
    *["An exact COPY"] * 30,
    "an\texact\n copy ",
    "an exact",
    "an\N{NO-BREAK SPACE}exact copy",
    "Été",
    "été",
    "la " * 5,
    "la " * 500,
    random_prose(60_000, "long"),
    apply_random_edits(random_words(60_000, "long"), 1000, 1),
    f"{random_prose(30_000, 'long')} {random_prose(30_000, 'another ending')}",
    *["", " \n", None] * 2,
]


def reference_near_duplicates(width, threshold_percent, texts=TEXTS):
    shingle_sets = []
    for text in texts:
        words = split_on_whitespace(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[n : n + width])
                for n in range(max(len(words) - width, 0) + 1)
                if words
            }
        )
    edges = []
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            edges.append((a, b))
    roots = reference_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, len(shingle_set), roots[n], degrees[n])
        for n, shingle_set in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(
    "rules",
    [
        JaccardSimilarityRules(),
        JaccardSimilarityRules(shingle_words=2, threshold=0.4, strip_sets=8),
    ],
)
def test_degrees_and_components_match_brute_force(spark, rules):
    actual = near_duplicates(table(spark, enumerate(TEXTS)), rules)
    assert_rows_equal(
        actual,
        reference_near_duplicates(rules.shingle_words, round(100 * rules.threshold)),
    )


def test_components_connected_by_bridge_edges_match_brute_force(spark):
    # Two dense clusters are joined by a chain of sliding windows where only adjacent windows match.
    prefix = random_words(150, "common")
    words = random_words(800, "line")
    chain = [prefix + words[start : start + 60] for start in range(0, 700, 20)]
    cluster_texts = [apply_random_edits(chain[n % 2 * 9], 1, n) for n in range(120)]
    texts = [*map(" ".join, chain), *cluster_texts, *TEXTS[:113], "", None]
    random.Random(1).shuffle(texts)
    docs = table(spark, enumerate(texts))
    actual = near_duplicates(
        docs, JaccardSimilarityRules(strip_sets=2), count_links=False
    )
    assert_rows_equal(
        actual, [row[:3] for row in reference_near_duplicates(5, 75, texts)]
    )


def test_pairs_per_set_stay_stable_when_cluster_size_doubles(spark, monkeypatch):
    original_links = join._links
    pair_counts = Counter()
    members = defaultdict(set)

    def links_spy(texts, tile_assignments, rules):
        rows = tile_assignments.select("row_no", *join._TILE_KEYS).collect()
        pair_counts[size] += sum(
            n * n for n in Counter(row[1:] for row in rows).values()
        )
        members[size] |= {(row.block, row.row_no) for row in rows}
        return original_links(texts, tile_assignments, rules)

    monkeypatch.setattr(join, "_links", links_spy)
    for size in (1000, 2000):
        docs = table(
            spark,
            [
                (n, apply_random_edits(random_words(200, "family"), 1, n))
                for n in range(size)
            ],
        )
        actual = near_duplicates(
            docs, JaccardSimilarityRules(strip_sets=32), count_links=False
        )
        assert [row.component_id for row in actual.collect()] == [0] * size
        # A cluster's block count depends on the edits in its first rows, not on its size.
        assert len(members[size]) <= 3 * size
    assert pair_counts[2000] / len(members[2000]) < 1.15 * pair_counts[1000] / len(
        members[1000]
    )


def test_bitmap_prefilter_prunes_texts_that_share_only_a_passage():
    texts = [
        f"{random_prose(100, 'passage')} {random_prose(100, n)}" for n in range(20)
    ]
    shingle_sets = [
        shingles.shingle_set(text.encode(), 5)
        for text in [*texts, texts[3] + " and more"]
    ]
    tile_assignment = {"band": 8, "low_strip": 0, "high_strip": 0, "strip": 0}
    tile = pa.Table.from_pylist(
        [
            {
                **tile_assignment,
                "row_no": n,
                "n_shingles": len(shingle_set),
                "bitmap": shingles._bitmap(shingle_set),
            }
            for n, shingle_set in enumerate(shingle_sets)
        ]
    )
    assert prefilter_tile(tile, Fraction(3, 4))["row_no"].to_pylist() == [3, 20]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    first, second, third = (random_prose(50, n) for n in range(3))
    expected = [(1, first), (2, second), (None, third), (7, ""), (8, None)]
    docs = table(
        spark, [*expected, (1, first), (2, first + " more"), (5, third), (7, "")]
    )
    actual = drop_near_duplicates(docs)
    assert actual.columns == docs.columns
    assert Counter(row[:2] for row in actual.collect()) == Counter(expected)


def test_empty_table_returns_no_rows(spark):
    assert near_duplicates(table(spark, [])).isEmpty()
