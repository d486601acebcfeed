"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from xxhash import xxh64_intdigest

from flatwise.llm import line_duplicates, shared_pieces, simhash, word_edits
from flatwise.llm.line_duplicates import (
    LineSimilarityRules,
    drop_repeated_lines,
    repeated_lines,
)
from tests.llm.corpora import random_prose, reference_components, table, random_words
from tests.support import assert_rows_equal

SPARK_HASH_SEED = 42

FOOTER = random_words(25, "footer")
REVERSED_FOOTER = " ".join(reversed(FOOTER))
LONG_LINE = random_prose(40_000, "long")
PASSAGE = [f"common{pos}" for pos in range(48)]
ROWS = [
    *(
        (n, f"{random_prose(8, n)}\n{' '.join(FOOTER)} page{n}\n\n-----")
        for n in range(10, 40)
    ),
    # Reordering words leaves the SimHash unchanged, so only edit distance separates these lines.
    (1, f"{' '.join(FOOTER)}\n{REVERSED_FOOTER}"),
    (2, f"{REVERSED_FOOTER} {FOOTER[3]}\r\nHome | About\r\nÉTÉ 😀"),
    (3, "home, about!\nkept\nété\nkept\n"),
    (3, "kept\nunder a used id"),
    (4, "twice\ntwice"),
    (4, "twice\ntwice"),
    (5, "again\n" * 20_000),
    (6, ""),
    (7, None),
    (None, "twice"),
]


def fingerprint(normal):
    hashes = {xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in normal}
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(63)
    )


def edit_distance(a, b):
    prev_costs = range(len(b) + 1)
    for row, x in enumerate(a, start=1):
        costs = [row]
        for col, y in enumerate(b):
            costs.append(
                min(costs[-1] + 1, prev_costs[col + 1] + 1, prev_costs[col] + (x != y))
            )
        prev_costs = costs
    return prev_costs[-1]


def normal_form(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def reference_line_dedup(documents):
    lines = {line for _, text in documents for line in (text or "").split("\n")}
    fingerprints = {form: fingerprint(form) for form in map(normal_form, lines) if form}
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if 5 * edit_distance(a, b) <= max(len(a), len(b))]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = reference_components(fingerprints, edges)
    seen = set()
    deduplicated = {}
    for doc_id, text in documents:
        retained, doc_lines = [], (text or "").split("\n")
        for line in doc_lines:
            root = roots.get(normal_form(line))
            if root is None or root not in seen:
                retained.append(line)
            seen.add(root)
        deduplicated[doc_id, text] = (
            doc_id,
            text and "\n".join(retained),
            len(doc_lines) - len(retained),
        )
    return deduplicated


def test_deduplicated_texts_match_brute_force(spark):
    docs = table(spark, ROWS).withColumn("n_lines_removed", lit("mine"))
    sorted_docs = docs.selectExpr("doc_id", "text", "xxhash64(text) AS hash").sort(
        "doc_id", "hash"
    )
    expected = reference_line_dedup(
        dict.fromkeys(row[:2] for row in sorted_docs.collect())
    )
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    actual = Counter(
        (row.doc_id, row.text, row.n_lines_removed) for row in deduplicated.collect()
    )
    assert actual == Counter(expected[row] for row in ROWS)


def test_single_word_substitution_matches_in_lines_of_five_or_more_words(spark):
    lengths = [4, 5, 6, 10, 15, 20, 40, 80]
    originals = [random_words(n, n) for n in lengths]
    edited = [[*line[:2], "changed", *line[3:]] for line in originals]
    rows = [
        (n, "\n".join(map(" ".join, lines)))
        for n, lines in enumerate([originals, edited])
    ]
    expected = [(1, line_no, 0, line_no) for line_no, n in enumerate(lengths) if n >= 5]
    assert_rows_equal(repeated_lines(table(spark, rows)), expected)


@pytest.mark.parametrize("percent, n_words", [(60, 7), (80, 5000), (90, 7)])
def test_components_match_brute_force_edit_distance(
    spark, monkeypatch, percent, n_words
):
    monkeypatch.setattr(shared_pieces, "STRIP_SEATS", 4)
    monkeypatch.setattr(shared_pieces, "CARRIED_WORDS", 16)
    # Shrink the symbol range to force frequent collisions between different words.
    monkeypatch.setattr(word_edits, "SYMBOL_RANGE", (0x1000, 0x1005))
    rng, vocabulary, lines = random.Random(percent), random_words(n_words, "few"), []
    for length in [*range(1, 27), 40]:
        variants = [rng.choices(vocabulary, k=length)]
        for _ in range(9):
            line = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length * (100 - percent) // 50)):
                pos = rng.randint(0, len(line))
                line[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocabulary, k=rng.randint(0, 1)
                )
            variants.append(line or variants[0])
        lines += variants
    rng.shuffle(lines)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if 100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
    ]
    roots = reference_components(range(len(lines)), edges)
    docs = table(spark, list(enumerate(map(" ".join, lines))))
    actual = repeated_lines(docs, LineSimilarityRules(min_similarity=percent / 100))
    assert_rows_equal(
        actual, [(n, 0, root, 0) for n, root in roots.items() if n != root]
    )


def test_dissimilar_templated_lines_are_retained_without_staging_all_pairs(
    spark, monkeypatch
):
    original_stage = line_duplicates.stage
    pair_counts = []

    def stage_spy(df, label):
        staged_df = original_stage(df, label)
        pair_counts.extend([staged_df.count()] if label == "pairs" else [])
        return staged_df

    monkeypatch.setattr(line_duplicates, "stage", stage_spy)
    template = "Posted in forum user{0} topic{0}\nThis page was last edited by a{0} b{0} on c{0}"
    rows = [(n, template.format(n)) for n in range(2000)]
    assert repeated_lines(table(spark, rows)).collect() == []
    assert len(pair_counts) == 2 and sum(pair_counts) < 3 * len(rows)


def test_common_phrase_in_long_lines_produces_no_candidate_pairs(spark, monkeypatch):
    original_stage = line_duplicates.stage
    pair_counts = []

    def stage_spy(df, label):
        staged_df = original_stage(df, label)
        pair_counts.extend([staged_df.count()] if label == "pairs" else [])
        return staged_df

    monkeypatch.setattr(line_duplicates, "stage", stage_spy)
    rows = [(n, f"on the other hand {random_prose(600, n)}") for n in range(60)]
    assert repeated_lines(table(spark, rows)).collect() == []
    assert sum(pair_counts) == 0


def collect_common_phrase_pairs(spark, lines):
    vocabulary = sorted({word for line in lines for word in line})
    codes = {word: (0x1000 + n).to_bytes(2) for n, word in enumerate(vocabulary)}
    rows = [(n, b"".join(map(codes.get, line))) for n, line in enumerate(lines)]
    lines_df = table(spark, rows, "form long, codes binary").select("form", "codes")
    block_assignments = shared_pieces.find_blocking_candidates(lines_df, 0.8).seats
    empty_roots = spark.createDataFrame([], "node long, root long")
    pairs = shared_pieces.pairs_between_groups(
        block_assignments, empty_roots, lines_df, 0.8
    )
    return sorted(tuple(sorted(pair)) for pair in pairs.collect())


def test_lines_sharing_a_passage_are_paired_once(spark):
    lines = [[*PASSAGE, f"own{n}"] for n in range(8)]
    assert collect_common_phrase_pairs(spark, lines) == list(combinations(range(8), 2))


def test_large_block_just_below_threshold_returns_only_the_similar_pair(spark):
    lines = [[*PASSAGE, *(f"own{n}x{pos}" for pos in range(13))] for n in range(600)]
    lines.append([*PASSAGE, lines[0][-13], *(f"last{pos}" for pos in range(12))])
    assert collect_common_phrase_pairs(spark, lines) == [(0, 600)]


@pytest.mark.parametrize("strip_seats", [3, 512])
def test_common_phrase_pairs_include_all_brute_force_matches(
    spark, monkeypatch, strip_seats
):
    monkeypatch.setattr(shared_pieces, "STRIP_SEATS", strip_seats)
    # Disable rare-phrase matching so every edge must come from the common-phrase blocks.
    monkeypatch.setattr(shared_pieces, "RARE_COUNT", 0)
    rng, vocabulary, lines = random.Random(0), random_words(40, "few"), []
    for passage in (
        PASSAGE[:5],
        PASSAGE[:12],
        PASSAGE[:27],
        PASSAGE[:4] * 6,
        PASSAGE[:3] * 9,
    ):
        for _ in range(40):
            line = list(passage)
            for _ in range(rng.randint(1, 1 + len(passage) // 3)):
                pos = rng.choice([0, len(line), rng.randint(0, len(line))])
                line[pos : pos + rng.randint(0, 1)] = [rng.choice(vocabulary)]
            lines.append(tuple(line))
    lines = list(map(list, dict.fromkeys(lines)))
    edges = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(lines), 2)
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    }
    assert len(edges) > len(lines)
    assert edges <= set(collect_common_phrase_pairs(spark, lines))


def test_lines_match_when_each_allowed_edit_is_in_a_different_segment(
    spark, monkeypatch
):
    monkeypatch.setattr(shared_pieces, "SINGLE_TURN_WORDS", 100)
    rows, expected = [], []
    for n in range(5, 140):
        for removed, added in ((1, 0), (1, 1), (0, 1)):
            line = [f"w{len(rows)}x{pos}" for pos in range(n)]
            edited = list(line)
            for segment in reversed(range(n // 5)):
                edited[4 * segment + 1 : 4 * segment + 1 + removed] = ["new"] * added
            expected.append((len(rows) + 1, 0, len(rows), 0))
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(edited))]
    assert_rows_equal(repeated_lines(table(spark, rows)), expected)


def test_dissimilar_long_lines_are_pruned_without_computing_edit_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(word_edits, "_within", lambda *_: lit(True))
    line, rows = [f"w{pos}" for pos in range(500)], []
    # The inserted words double the bitmap length.
    for removed, n_edits in ((1, 100), (1, 140), (0, 125), (0, 160)):
        edited = list(line)
        for pos in reversed(range(1, 3 * n_edits, 3)):
            edited[pos : pos + removed] = [f"new{pos}"]
        rows.append((n_edits, edited))
    rows.append((1, line[:10] * 60))
    lines_df = spark.createDataFrame(
        [(0, line), *rows], "form long, words array<string>"
    )
    lines_df = lines_df.select(
        "form", word_edits.word_codes(F.col("words")).alias("codes")
    )
    pairs = lines_df.selectExpr(
        "stack(2, 0L, form, form, 0L) AS (left, right)"
    ).distinct()
    candidates = line_duplicates._filter_candidate_pairs(pairs, lines_df, 0.8)
    assert_rows_equal(candidates, [(0, 0), (0, 100), (100, 0), (0, 125), (125, 0)])


def test_simhashes_match_majority_vote_reference(spark):
    lines = [random_words(n, n) for n in (1, 2, 7, 8, 300)]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, words array<string>")
    actual = simhash.simhashes(
        df, ["n"], expr("transform(words, word -> xxhash64(word))")
    )
    assert_rows_equal(actual, enumerate(map(fingerprint, lines)))


def test_very_long_lines_are_compared_in_full_and_mapped_to_first_occurrence(spark):
    partial_match = LONG_LINE[: len(LONG_LINE) // 2] + random_prose(20_000, "other")
    rows = [(1, f"title\n{LONG_LINE}"), (2, LONG_LINE + " the end"), (3, partial_match)]
    assert_rows_equal(repeated_lines(table(spark, rows)), [(2, 0, 1, 1)])


@pytest.mark.parametrize("n_fingerprints", [0, 10**8, 10**12])
def test_pigeonhole_masks_cover_hamming_distance_three_at_any_scale(n_fingerprints):
    masks = simhash.pigeonhole_masks(3, n_fingerprints)
    assert n_fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 1000
    for bits in combinations([1 << bit for bit in range(63)], 3):
        assert any(not mask & sum(bits) for mask in masks)


def test_skewed_buckets_are_tiled_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STRIP_FINGERPRINTS", 16)
    fingerprints = sorted(random.Random(0).sample(range(1 << 12), 150))
    actual = simhash.near_pairs(
        spark.createDataFrame([(n,) for n in fingerprints], "simhash long"), 3
    )
    assert_rows_equal(
        actual,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3],
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_repeated_lines(table(spark, [])).isEmpty()
