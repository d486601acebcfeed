"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from flatwise.llm import synchronising_sets
from flatwise.llm.periodic_runs import RunRules, find_periodic_runs
from flatwise.llm.queries import run_digests
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    random_prose,
    split_on_whitespace,
    table,
    random_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def reference_runs(sequence, min_repeats=4, min_words=6):
    """Return the (start, length, period) of each run by trying every period."""
    periods = {}
    for period in range(1, len(sequence) // 4 + 1):
        start = 0
        for pos in range(len(sequence) - period + 1):
            if pos + period == len(sequence) or sequence[pos] != sequence[pos + period]:
                if pos + period - start >= max(min_repeats * period, min_words):
                    periods.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(((*span, q) for span, q in periods.items()), key=lambda run: run[::2])


def collapsed(sequence, runs):
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(sequence) if n not in dropped)


def reference_digests(sequence):
    runs = reference_runs(sequence)
    longest = max(runs, key=lambda run: run[1], default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapsed(sequence, runs)
    return (
        len(runs),
        *stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng, size):
    """Generate a small-vocabulary sequence of nested repeats, many near the four-repeat minimum."""
    if size < 4 or rng.random() < 0.1:
        return rng.choices(range(3), k=max(size, 1))
    if rng.random() < 0.4:
        split = rng.randrange(1, size)
        return generate_nested_repeats(rng, split) + generate_nested_repeats(
            rng, size - split
        )
    unit = generate_nested_repeats(rng, int(size / rng.choice([3.9, 4, 4.1, 6, 20])))
    return (unit * size)[:size]


def apply_substitutions(rule, n_iterations):
    sequence = [0]
    for _ in range(n_iterations):
        sequence = [new for old in sequence for new in rule[old]]
    return sequence


@pytest.mark.parametrize("seed", range(4))
def test_finds_each_run_once_in_highly_repetitive_texts(seed):
    rng = random.Random(seed)
    texts = [generate_nested_repeats(rng, rng.randrange(1, 500)) for _ in range(150)]
    texts += [
        apply_substitutions([[0, 1], [0]], 9) * 4,
        apply_substitutions([[0, 1], [1, 0]], 7) * 4,
    ]
    texts += [apply_substitutions([[0, 0, 0, 0, 1], [0]], 4), [0] * 300]
    texts += [([0] * (period - 1) + [1]) * 4 for period in range(2 + seed, 70, 4)]
    texts.sort(key=len, reverse=True)
    lengths = np.array([len(text) for text in texts])
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(lengths.cumsum() - lengths, texts)
        for start, length, period in reference_runs(text, min_words=0)
    ]
    word_ids = np.concatenate(texts) + 7 * seed
    assert synchronising_sets.find_all_runs(word_ids, lengths).tolist() == expected


def test_synchronising_set_is_sparse_and_skips_highly_periodic_regions(monkeypatch):
    original = synchronising_sets.synchronising_set
    positions = {}

    def record_positions(windows, scale, runs):
        positions[scale] = original(windows, scale, runs)
        return positions[scale]

    monkeypatch.setattr(synchronising_sets, "synchronising_set", record_positions)
    word_ids = np.concatenate([np.arange(1, 20_001), np.zeros(20_000, int)])
    actual = synchronising_sets.find_all_runs(word_ids, np.array([len(word_ids)]))
    assert actual.tolist() == [[20_000, 40_000, 1]]
    for scale in (4, 32, 256):
        # The last position's context extends past the end of the periodic region.
        *preceding, last = positions[scale]
        assert len(preceding) == pytest.approx(2 * 20_000 / (scale + 1), rel=0.25)
        assert np.diff(preceding).max() <= scale and preceding[-1] < 20_000
        assert last + 2 * scale == 40_001


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "no no no no no",
    "no no no no no no",
    " so\tSo so so\r\nso so\x0bso\x0cso ",
    "a a a a 日本 " * 4,
    "x x x x x x and y y y y y y",
    "go on, on, on, on, on, on, " * 5 + "go",
    "a b a b a b a b c a b c a b c a b c",
    random_prose(300, 1),
]


def test_runs_and_collapsed_texts_match_reference(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, EDGE_CASE_TEXTS[4]),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    docs = table(spark, rows).selectExpr("*", "'mine' AS runs", "-1 AS n_words")
    for rules in (RunRules(), RunRules(min_repeats=4.5, min_words=5)):
        actual = find_periodic_runs(docs, rules)
        assert actual.columns == [
            *docs.columns,
            "collapsed",
        ] and "Exchange" not in get_physical_plan(actual)
        assert len(actual := actual.collect()) == len(rows)
        for row in actual:
            sequence = split_on_whitespace(row.text)
            runs = reference_runs(sequence, rules.min_repeats, rules.min_words)
            assert (row.n_words, row.runs) == (len(sequence), runs)
            assert row.collapsed == collapsed(sequence, runs)
            assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"extra"}
    expected = [
        (doc_id, *reference_digests(split_on_whitespace(text))) for doc_id, text in rows
    ]
    assert_rows_equal(run_digests(docs), expected)


def test_finds_long_period_at_end_of_very_long_text(spark):
    prefix = random_words(300_000, 1)
    unit = random_words(50_001, 2)
    text = " ".join([*prefix, "then", *unit * 4])
    (row,) = find_periodic_runs(table(spark, [(1, text)])).collect()
    assert row.runs == [(300_001, 200_004, 50_001)]
    assert row.collapsed == " ".join([*prefix, "then", *unit])


def test_handles_empty_input_and_rejects_low_min_repeats(spark):
    assert run_digests(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="repeats"):
        RunRules(min_repeats=3)
