"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from flatwise.llm.decontamination import (
    OverlapRules,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import ascii_lower, random_prose, table, random_words
from tests.support import get_physical_plan

LONG_ITEM_WORDS = random_words(40, "item")
BENCHMARK_ITEMS = [
    (2, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join([*LONG_ITEM_WORDS[5:20], "and", "more"])),
    (3, "Été à Paris?"),
    (3, "Été à Paris?"),
    (4, "ha " * 14),
    (5, random_prose(7, "short item")),
    (6, "?!"),
    (7, None),
    (None, "nameless item"),
]
TEXTS = [
    *(
        f"{random_prose(9, n)} {' '.join(LONG_ITEM_WORDS[n : n + 13])} {random_prose(9, -n)}"
        for n in range(28)
    ),
    *(" ".join(LONG_ITEM_WORDS[n : n + 12]) for n in range(28)),
    " ".join(LONG_ITEM_WORDS[27:]),
    "😀 -- " + ",\n".join(LONG_ITEM_WORDS[:13]).upper() + "!",
    "ÉTé à PARIS, but not été à paris or Été à Parisien",
    "ha " * 12,
    "ha " * 30,
    f"{random_prose(7, 'short item')} nameless item",
    f"{random_prose(57, 'just enough')} Été à Paris",
    f"{random_prose(58, 'just too little')} Été à Paris",
    f"{random_prose(200_000, 'long')} {' '.join(LONG_ITEM_WORDS)}",
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]


def normalize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text):
    doc_words = normalize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = normalize_words(item_text)
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        }
        for n in range(len(doc_words) if width else 0):
            if tuple(doc_words[n : n + width]) in ngrams:
                hit_positions.update(range(n, n + width))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(doc_words),
        len(hit_positions),
        sorted(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("rules", [OverlapRules(), OverlapRules(automaton_bytes=150)])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, items, rules
):
    docs = table(spark, ROWS).selectExpr("*", "'mine' AS n_words")
    actual = find_contamination(docs, items, rules).collect()
    assert len(actual) == len(ROWS)
    for row in actual:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.contaminated,
        ) == reference_contamination(row.text)
        for span in row.spans:
            passage = row.text[span.start : span.end]
            assert (
                normalize_words(passage)
                == normalize_words(row.text)[span.first_word : span.end_word]
            )
            assert passage[0].isalnum() and passage[-1].isalnum()


def test_20_mb_benchmark_uses_single_scan(spark):
    word_expr = "conv(pmod(xxhash64(id, n), 1000000000), 10, 36)"
    text_expr = f"array_join(transform(sequence(1, 60), n -> {word_expr}), ' ') AS text"
    benchmark = spark.range(51_000).selectExpr("id AS item_id", text_expr)
    assert benchmark.selectExpr("sum(length(text))").first()[0] > 20 << 20
    item_text = benchmark.filter("item_id = 50000").first().text
    docs = spark.createDataFrame(
        [(1, f"So {item_text}."), (2, random_prose(5000, 2))], "id int, text string"
    )
    actual = find_contamination(docs.coalesce(1), benchmark).select(
        "id", "n_hit", "item_ids"
    )
    assert "parquet" not in get_physical_plan(actual) and actual.collect() == [
        (1, 60, ["50000"]),
        (2, 0, []),
    ]


def test_only_contaminated_rows_are_dropped(spark, items):
    docs = table(spark, ROWS)
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    retained_ids = sorted(row.doc_id for row in decontaminated.collect())
    assert retained_ids == [
        doc_id for doc_id, text in ROWS if not reference_contamination(text)[-1]
    ]


def test_question_and_answer_columns_are_matched_separately(spark):
    benchmark = table(
        spark, [(1, "why so", "because of it")], "item_id long, q string, a string"
    )
    docs = table(spark, [(1, "so because"), (2, "well because of that")])
    actual = find_contamination(
        docs, benchmark, OverlapRules(window=2, item_texts=("q", "a"))
    )
    assert dict(actual.select("doc_id", "n_hit").collect()) == {1: 0, 2: 2}


def test_empty_tables(spark, items):
    assert find_contamination(table(spark, []), items).isEmpty()
    assert drop_contaminated(table(spark, ROWS[:3]), items.limit(0)).count() == 3
