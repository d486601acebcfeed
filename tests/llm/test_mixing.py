"""Tests for source mixing against manually calculated targets."""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from flatwise.llm.mixing import (
    MixRules,
    mix_sources,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import random_prose, table
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"
RULES = MixRules(volume=1.5, max_passes=2, block_words=16)

ROWS = [
    *((n, random_prose(10, n), "Zeta") for n in range(10)),
    *((n, random_prose(20, n), "alpha") for n in range(10, 60)),
    *((n, random_prose(30, n), "é") for n in range(60, 110)),
    (110, random_prose(1000, "long"), None),
    (110, random_prose(200, "same id"), None),
    (None, random_prose(200, "no id"), None),
    (111, None, "alpha"),
    (112, " \t\n", "alpha"),
    (0, random_prose(10, 0), "Zeta"),
]
# The 6,000-word budget is split by weights 5, 2, 1, 5. Zeta is capped at 200. The null source would
# then get 3,625, so it is capped at 2,800. The remaining 3,000 words are split 2:1.
TARGETS = {"Zeta": 200, "alpha": 2000, "é": 1000, None: 2800}


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(table(spark, ROWS, SCHEMA), round_robin_weights(5, 2, 1), RULES)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.pieces.collect(), key=lambda piece: (piece.slot, piece.place))


def test_sources_meet_targets_with_at_most_two_passes_per_document(usage):
    assert {row.document.source: row.target for row in usage} == pytest.approx(TARGETS)
    words_by_source = Counter()
    for row in usage:
        words_by_source[row.document.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert words_by_source == TARGETS
    assert len(usage) == len(ROWS) - 1


def test_blocks_have_equal_size_except_last_of_each_source(pieces):
    block_sizes = Counter()
    sources_by_slot = defaultdict(set)
    for piece in pieces:
        assert piece.place == block_sizes[piece.slot]
        block_sizes[piece.slot] += piece.n_words
        sources_by_slot[piece.slot].add(piece.document.source)
    assert all(len(sources) == 1 for sources in sources_by_slot.values())
    assert sorted(size for size in block_sizes.values() if size != 16) == [
        200 % 16,
        1000 % 16,
    ]


def test_every_prefix_of_mix_approximates_target_proportions(pieces):
    words_by_source = Counter()
    for piece in pieces:
        words_by_source[piece.document.source] += piece.n_words
        for source, target in TARGETS.items():
            assert (
                abs(words_by_source[source] - words_by_source.total() * target / 6000)
                < 4 * RULES.block_words
            )


def test_slots_match_reference_van_der_corput_schedule(pieces, usage):
    block_counts = {
        source: -(-TARGETS[source] // 16) for source in (None, "Zeta", "alpha", "é")
    }
    # The 376 blocks are distributed over a grid of 512 slots.
    boundaries = [
        total + total * (512 - 376) // 376
        for total in accumulate(block_counts.values())
    ]
    schedule = [
        [*block_counts][bisect_right(boundaries, int(f"{slot:09b}"[::-1], 2))]
        for slot in range(512)
    ]
    for source, count in block_counts.items():
        expected = [slot for slot in range(512) if schedule[slot] == source][:count]
        assert (
            sorted({p.slot for p in pieces if p.document.source == source}) == expected
        )
    for row in usage:
        assert row.slots == [
            piece.slot for piece in pieces if piece.document == row.document
        ]


def test_each_pass_is_shuffled_differently(pieces):
    starts = [p for p in pieces if p.document.source == "alpha" and p.first_word == 0]
    first_pass, second_pass = (
        [p.document.id for p in starts if p.pass_no == n] for n in (0, 1)
    )
    assert sorted(first_pass) == sorted(second_pass) == list(range(10, 60))
    assert sorted(first_pass) != first_pass != second_pass


def test_mix_is_independent_of_input_row_order(spark, pieces):
    reversed_input_mix = mix_sources(
        table(spark, ROWS[::-1], SCHEMA), round_robin_weights(5, 2, 1), RULES
    )
    assert set(reversed_input_mix.pieces.collect()) == set(pieces)


def test_whole_documents_match_sampled_counts_and_order(mix, usage, pieces):
    whole_docs = mix.whole_documents()
    expected = Counter()
    for row in usage:
        expected[row.document.id] += int(row.taken / max(row.size, 1) + 0.5)
    assert whole_docs.columns == mix.docs.columns
    actual = [row.doc_id for row in whole_docs.collect()]
    assert Counter(actual) == +expected
    sampled_words = Counter()
    for piece in pieces:
        sampled_words[piece.document, piece.pass_no, piece.size] += piece.n_words
    assert actual == [
        document.id for (document, _, size), n in sampled_words.items() if 2 * n >= size
    ]


def test_skips_unweighted_and_empty_sources_and_caps_others_at_max_passes(spark):
    rows = [(1, "a b c", "wanted"), (2, "d e f g h", "other"), (3, "", "blank")]
    weights = weights_by_name({"wanted": 1, "blank": 9})
    actual = mix_sources(table(spark, rows, SCHEMA), weights, RULES).usage()
    assert_rows_equal(actual.select("document.id", "taken"), [(1, 6), (2, 0), (3, 0)])


def test_empty_table_returns_empty_mix(spark):
    assert (
        mix_sources(table(spark, [], SCHEMA), round_robin_weights(1)).usage().isEmpty()
    )
