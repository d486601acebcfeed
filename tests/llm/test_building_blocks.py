"""Tests for the bitmap filter, cumulative offsets and connected components."""

import random
from itertools import accumulate, pairwise

from pyspark.sql.functions import col, expr

from flatwise.llm import sieve
from flatwise.llm.components import connected_components
from flatwise.llm.offsets import with_offsets
from flatwise.runtime.filesystem import list_dir
from flatwise.runtime.storage import shared_dir
from tests.llm.corpora import reference_components
from tests.support import assert_rows_equal


def test_undersized_bitmap_filter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", 256)
    df = spark.range(1000)
    bitmap_filter = sieve.BitmapFilter(df.filter("id % 10 = 0"))
    matched_ids = {row.id for row in bitmap_filter.passing(df).collect()}
    assert set(range(0, 1000, 10)) < matched_ids < set(range(1000))
    assert {row.id for row in bitmap_filter.rest(df).collect()} == set(
        range(1000)
    ) - matched_ids
    assert_rows_equal(
        bitmap_filter.mark(df, "passes"), [(n, n in matched_ids) for n in range(1000)]
    )


def test_offsets_accumulate_across_buckets_and_reset_per_group(spark):
    df = spark.range(60).selectExpr("id", "id % 2 AS parity")
    actual = with_offsets(df, col("id"), "parity", expr("id div 7"), ["id"])
    expected = [
        (n, offset)
        for ids in (range(0, 60, 2), range(1, 60, 2))
        for n, offset in zip(ids, accumulate(ids, initial=0))
    ]
    assert_rows_equal(actual.select("id", "offset"), expected)


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 112), 12)
    star_edges = [(299, leaf) for leaf in range(200, 299)]
    edges = [
        *pairwise(range(9)),
        *pairwise(shuffled_nodes),
        *star_edges,
        *star_edges,
        (500, 500),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    entries_before = set(list_dir(spark, shared_dir(spark)))
    actual = connected_components(spark.createDataFrame(edges, "left long, right long"))
    assert len(set(list_dir(spark, shared_dir(spark))) - entries_before) == 1
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
