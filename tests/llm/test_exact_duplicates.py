"""Tests for exact deduplication against a reference that groups by the full text."""

from collections import Counter, defaultdict

from flatwise.llm import exact_duplicates as module
from flatwise.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import ascii_lower, random_prose, table

LONG_TEXT = random_prose(100_000, 1)
TEXTS = [
    "Same",
    "sAME",
    "same ",
    "sane",
    "Été",
    "été",
    "",
    None,
    *(LONG_TEXT + suffix for suffix in "abA"),
]
ROWS = [
    *enumerate(TEXTS),
    *((n, "a crowd") for n in range(100, 300)),
    (299, "a crowd"),
    (None, "same"),
    (None, "alone"),
    (3, "another text under a used id"),
]


def test_groups_match_brute_force_and_keep_one_row_each(spark):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[ascii_lower(text)].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )

    actual = exact_duplicates(table(spark, ROWS)).collect()
    assert (
        Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in actual) == expected
    )
    assert {row["a.b"] for row in actual} == {"extra"}


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    texts = spark.createDataFrame(
        list(enumerate(TEXTS)), "id long, text string"
    ).fillna("")
    hashed = module._with_digests(texts, fold_case=True).filter("digest IS NOT NULL")
    assert sorted(row.id for row in hashed.collect()) == [0, 1, 6, 7, 8, 9, 10]


def test_dedup_preserves_columns_and_supports_case_sensitive_matching(spark):
    docs = table(spark, [(1, "a"), (2, "a"), (2, "a"), (3, "A"), (4, None), (5, "")])
    deduplicated = drop_exact_duplicates(docs, fold_case=False)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated.collect()) == [
        (2, "a"),
        (3, "A"),
        (5, ""),
    ]


def test_empty_table_returns_no_rows(spark):
    assert exact_duplicates(table(spark, [])).isEmpty()
