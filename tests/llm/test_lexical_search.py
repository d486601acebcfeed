"""Tests for BM25 search against brute-force scoring of every document. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flatwise.llm import lexical_search
from flatwise.llm.lexical_search import Bm25, search
from flatwise.llm.max_score import PostingList, top_k_documents
from flatwise.llm.posting_lists import (
    LexicalIndex,
    build_index,
    decode_varints,
    encode_varints,
)
from flatwise.runtime.session import session_settings
from tests.llm.corpora import ascii_lower, table
from tests.support import assert_rows_equal

QUERY_SCHEMA = "query_id long, text string"


def extract_terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", ascii_lower(text))


def reference_search(docs, queries, k, k1=20, b=50):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(extract_terms(text))

    def score(counts, query_terms):
        length_norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in query_terms & counts.keys()
        )

    for query_id, query_terms in terms_by_query.items():
        scored = [
            (doc_id, score(counts, query_terms)) for doc_id, counts in doc_term_counts
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0]))
        yield from (
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        )


def generate_skewed_texts(count, max_terms, seed):
    """Generate texts with Zipf-distributed terms: a few very common and many rare."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 2001)]
    samples = (
        rng.choices(range(2000), weights, k=rng.randint(1, max_terms))
        for _ in range(count)
    )
    return [" ".join(f"t{term}" for term in sample) for sample in samples]


def test_varint_encoding_round_trips():
    numbers = np.array(
        [0, 1, 127, 128, 300, 16_383, 16_384, 2**21, 2**28 - 1, 2**31 - 1], np.int32
    )
    encoded, end_offsets = encode_varints(numbers)
    assert np.diff(end_offsets, prepend=0).tolist() == [1, 1, 1, 2, 2, 2, 3, 4, 4, 5]
    assert decode_varints(encoded).tolist() == numbers.tolist()


@pytest.mark.parametrize(
    "k, ranking, is_cut_small", [(10, Bm25(), False), (3, Bm25(9, 100), True)]
)
def test_top_k_documents_match_brute_force_ranking(
    spark, monkeypatch, k, ranking, is_cut_small
):
    texts = generate_skewed_texts(4000, 60, 1)
    # A third of the rows duplicate one text, so the top scores tie across blocks and shards.
    docs = list(
        zip(random.Random(2).sample(range(10**6), 6000), texts + [texts[7]] * 2000)
    )
    random.Random(3).shuffle(docs)
    queries = list(enumerate([texts[7], "t0", *generate_skewed_texts(25, 12, 4)]))
    if is_cut_small:
        monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 60)
        monkeypatch.setattr(lexical_search, "BROADCAST_BYTES", 0)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        index = build_index(
            table(spark, docs), shard_bytes=1 if is_cut_small else 1 << 30
        )
    assert index.n_shards >= 12 if is_cut_small else index.n_shards <= 3
    actual = search(index, table(spark, queries, QUERY_SCHEMA), k, ranking)
    assert_rows_equal(
        actual, reference_search(docs, queries, k, ranking.k1_tenths, ranking.b_percent)
    )


def test_common_term_blocks_without_candidates_stay_compressed(spark):
    texts = [
        "common " + "filler " * (n // 50) + "rare " * (n % 997 == 0)
        for n in range(10_000)
    ]
    rows = build_index(table(spark, enumerate(texts)).coalesce(1)).rows.collect()
    rows = {row.term: row.asDict() for row in rows}
    rare, common = (
        PostingList({**rows[term], "weight": weight}, lambda docs, counts: counts)
        for term, weight in (("rare", 100), ("common", 1))
    )
    heap = top_k_documents([rare, common], -np.array(rows[None]["doc_ids"]), k=1)
    assert [entry[:2] for entry in heap] == [(101, 0)]
    assert common.is_packed.mean() > 0.8 and not rare.is_packed.any()


def test_handles_edge_case_rows(spark, tmp_path):
    docs = [
        ("b", "Cats, CATS and_dogs"),
        ("b", "Cats, CATS and_dogs"),
        (None, "dogs and cats cats"),
        ("a", "ÉCOLE école 42 日本語"),
        ("c", None),
        ("d", ""),
        ("e", "?! --"),
        ("long", "filler " * 300_000 + "needle"),
    ]
    queries = [
        (1, "cats CATS"),
        (2, "École"),
        (None, "needle"),
        (3, None),
        (4, "unknown"),
    ]
    queries += [
        (5, "42"),
        (5, "dogs"),
        (5, "dogs"),
        (6, "hay " * 100_000 + "filler 日本語"),
    ]
    build_index(table(spark, docs, "doc_id string, text string"), f"{tmp_path}/index")
    index = LexicalIndex.of(spark.read.parquet(f"{tmp_path}/index"))
    assert (index.n_docs, index.n_terms) == (5, 300_017)
    actual = search(index, table(spark, queries, QUERY_SCHEMA)).collect()
    assert_rows_equal(map(tuple, actual), reference_search(docs, queries, 50))
    assert [row.doc_id for row in sorted(r for r in actual if r.query_id == 1)] == [
        None,
        "b",
        "b",
    ]


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "word")]), ([(1, "word"), (2, None)], [])]
)
def test_empty_tables_return_no_rows(spark, docs, queries):
    actual = search(
        build_index(table(spark, docs)), table(spark, queries, QUERY_SCHEMA)
    )
    assert (
        actual.columns == ["query_id", "rank", "doc_id", "score"]
        and not actual.collect()
    )
