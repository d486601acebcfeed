"""Test that the report shares scans and still matches independently computed statistics."""

from flatwise.plans import exploration
from flatwise.plans.exploration import GROUPINGS, OVERLAPPING_FEATURES
from flatwise.queries.tables import read
from flatwise.runtime.parallel import run_concurrently
from flatwise.runtime.storage import LOCAL_ROWS
from flatwise.stats import shape
from tests.support import RowCounter


def collect_tables(spark, tables):
    actions = (
        lambda compute=compute: compute().toArrow() for compute in tables.values()
    )
    return dict(zip(tables, run_concurrently(spark, actions)))


def test_cache_is_materialized_before_concurrent_jobs_start(
    spark, awkward_tables, tmp_path, monkeypatch
):
    source_df = read(spark, awkward_tables, "typed_listings")
    id_only_df = spark.range(1).toDF("row_id")
    listings = source_df.union(source_df).unionByName(
        id_only_df, allowMissingColumns=True
    )
    counter, rows_read_at_call = RowCounter(spark), []

    def run_concurrently_spy(*args):
        rows_read_at_call.append(counter.rows.value)
        return run_concurrently(*args)

    monkeypatch.setattr(exploration, "run_concurrently", run_concurrently_spy)
    exploration.write_report(counter.watch(listings), str(tmp_path))
    row_counts = dict(spark.read.csv(f"{tmp_path}/floors.csv", header=True).collect())
    assert (
        rows_read_at_call[0]
        == counter.rows.value
        == int(row_counts["read"])
        == listings.count()
    )
    assert (
        int(row_counts["kept"])
        == 2 * exploration.build_analysis_table(source_df).count()
    )


def test_report_includes_all_tables_for_empty_input(spark, small_tables):
    empty_df = read(spark, small_tables, "typed_listings").limit(0)
    report = collect_tables(spark, exploration.prepare_report_tables(empty_df))
    assert len(report) == 17 and set(report["floors"]["n_rows"].to_pylist()) == {0}
