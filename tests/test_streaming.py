"""Test that stream and merge results are independent of batching, arrival order and restarts."""

import random
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from flatwise.queries import feed_sql
from flatwise.sources.versions import list_live_versions, list_superseded_versions
from flatwise.streaming import outputs, views
from flatwise.streaming.current_listings import CurrentListings, split_into_batches
from flatwise.streaming.feed import read_feed
from flatwise.streaming.outputs import AppendOnlyTable, SummaryTable, process_available
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.support import assert_matches_sql, assert_rows_equal, to_tuples

DailyPrices = partial(SummaryTable, keys=views.DAILY_PRICE_KEYS)


@pytest.fixture(scope="module")
def deliveries() -> list[list[dict]]:
    """Return three batches of shuffled synthetic crawls, followed by a replay of the first."""
    crawls = generate_edge_case_rows()["listing_feed"]
    random.Random(10).shuffle(crawls)
    return [crawls[0::3], crawls[1::3], crawls[2::3], crawls[0::3]]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize(
    ("view", "output", "sql"),
    [
        (views.parsed_crawls, AppendOnlyTable, feed_sql.PARSED_CRAWLS),
        (views.new_listing_texts, AppendOnlyTable, feed_sql.DISTINCT_TEXTS),
        (views.daily_district_prices, DailyPrices, feed_sql.DAILY_DISTRICT_PRICES),
    ],
    ids=["fields", "texts", "prices"],
)
def test_streams_resume_after_restart(
    spark, tmp_path, inbox, awkward_tables, deliveries, view, output, sql
):
    def run_stream():
        feed_df = read_feed(spark, str(inbox), files_per_batch=2)
        return process_available(output(view(feed_df), f"{tmp_path}/output"))

    write_table(inbox / "0.parquet", "listing_feed", deliveries[0])
    assert run_stream().count() > 0
    for index in (1, 2, 3):
        write_table(inbox / f"{index}.parquet", "listing_feed", deliveries[index])
    assert_matches_sql(run_stream(), awkward_tables, sql)


def test_batch_retry_is_idempotent_after_post_write_failure(
    spark, tmp_path, monkeypatch, awkward_tables
):
    feed_df = read_feed(spark, f"{awkward_tables}/listing_feed.parquet")
    summary = DailyPrices(views.daily_district_prices(feed_df), str(tmp_path))
    add_version = outputs.add_version

    def write_then_fail(*args) -> None:
        add_version(*args)
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(outputs, "add_version", write_then_fail)
        process_available(summary)
    assert_matches_sql(
        process_available(summary), awkward_tables, feed_sql.DAILY_DISTRICT_PRICES
    )


def test_batch_writes_only_changed_days(spark, tmp_path, inbox):
    def ingest_batch(name: str, day_by_crawl_id: dict[int, int]) -> SummaryTable:
        listing = {"listing_id": 1, "gia": "2 tỷ", "dientich": "50"}
        crawls = [
            {
                **listing,
                "crawl_id": crawl_id,
                "crawled_at": datetime(2024, 1, day, tzinfo=UTC),
            }
            for crawl_id, day in day_by_crawl_id.items()
        ]
        write_table(inbox / f"{name}.parquet", "listing_feed", crawls)
        prices_df = views.daily_district_prices(read_feed(spark, str(inbox)))
        process_available(
            summary := DailyPrices(prices_df, f"{tmp_path}/out", max_changes=1)
        )
        return summary

    ingest_batch("first", {1: 1, 2: 2, 3: 3})
    table_dir = ingest_batch("second", {4: 2}).table_dir
    assert [
        spark.read.parquet(path).count()
        for path in list_live_versions(spark, table_dir)
    ] == [3, 1]
    counts_df = (
        ingest_batch("third", {5: 2, 6: 9})
        .read()
        .selectExpr("day(crawl_day)", "n_crawls")
    )
    assert_rows_equal(counts_df, [(1, 1), (2, 3), (3, 1), (9, 1)])
    assert len(list(list_superseded_versions(spark, table_dir))) == 3


def test_stream_partially_deduplicates_before_shuffle(spark, tmp_path, inbox):
    duplicates = [
        {"crawl_id": n, "listing_id": n, "gia": "2 tỷ"} for n in range(30_000)
    ]
    write_table(inbox / "flood.parquet", "listing_feed", duplicates)
    table = AppendOnlyTable(
        views.new_listing_texts(read_feed(spark, str(inbox))), f"{tmp_path}/out"
    )
    query = table.start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert table.read().count() == state.numRowsTotal == 1
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


@pytest.mark.parametrize(
    ("view", "output"),
    [
        (views.parsed_crawls, AppendOnlyTable),
        (views.daily_district_prices, DailyPrices),
    ],
)
def test_empty_source_produces_empty_table(spark, tmp_path, inbox, view, output):
    assert (
        process_available(
            output(view(read_feed(spark, str(inbox))), f"{tmp_path}/out")
        ).count()
        == 0
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture
def current(spark, tmp_path, awkward_tables) -> CurrentListings:
    table = CurrentListings(spark, str(tmp_path), max_changes=2)
    table.start_from(spark.read.parquet(f"{awkward_tables}/raw_listings.parquet"))
    return table


def test_merge_is_order_independent_and_idempotent(spark, awkward_tables, current):
    feed_df = spark.read.parquet(f"{awkward_tables}/listing_feed.parquet")
    batches = list(split_into_batches(feed_df, 3))
    assert (
        len(batches) > 1 and sum(batch.count() for batch in batches) == feed_df.count()
    )
    for batch_df in (*reversed(batches), batches[-1]):
        current.merge(batch_df)
    current.start_from(spark.read.parquet(f"{awkward_tables}/raw_listings.parquet"))

    assert_matches_sql(current.read(), awkward_tables, feed_sql.CURRENT_LISTINGS)
    assert len(list_live_versions(spark, current.table_dir)) <= 1 + current.max_changes
    assert len(list(list_superseded_versions(spark, current.table_dir))) == 4


def test_interrupted_merge_leaves_table_readable(
    spark, tmp_path, awkward_tables, current
):
    original_rows = to_tuples(current.read())
    # Simulate an interrupted write with a dummy truncated part file and no _SUCCESS marker.
    uncommitted_dir = tmp_path / "000000000001-changes"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-00000.parquet").write_bytes(b"PAR1 cut off")
    assert_rows_equal(current.read(), original_rows)

    current.merge(spark.read.parquet(f"{awkward_tables}/listing_feed.parquet"))
    assert_matches_sql(current.read(), awkward_tables, feed_sql.CURRENT_LISTINGS)


def test_merge_requires_initial_snapshot(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CurrentListings(spark, str(tmp_path)).merge(spark.range(1).select(lit("2 tỷ")))
