"""A table of parsed current listings, maintained by upserting new crawls."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, percentile_approx, struct

from flatwise.functions.prices import TY
from flatwise.operators.extract import extract_listing_fields
from flatwise.schema import LISTING_ID
from flatwise.settings import CleaningRules
from flatwise.sources.versions import CHANGES, FULL, add_version, list_live_versions

_FIELD_TYPES = {
    "crawl_id": "long",
    "crawled_at": "timestamp",
    "gia_ty": "double",
    "dientich_m2": "double",
    "quan": "string",
}
_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in {LISTING_ID: "long", **_FIELD_TYPES}.items()
)


def get_latest_per_listing(df: DataFrame) -> DataFrame:
    """Return the latest row for each listing, breaking ties by the highest `crawl_id`.

    Nulls sort first, so any crawl takes precedence over a row that was never crawled.
    """
    latest_row = max_by(struct(*_FIELD_TYPES), struct("crawled_at", "crawl_id"))
    return (
        df.groupBy(LISTING_ID)
        .agg(latest_row.alias("winner"))
        .select(LISTING_ID, "winner.*")
    )


def split_into_batches(feed: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a crawl backlog into about `n_batches` similarly sized batches by `crawl_id` range."""
    percentiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        feed.select(percentile_approx("crawl_id", percentiles)).first()[0]
        if percentiles
        else None
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries or ())), None]):
        batch = feed if lower is None else feed.filter(col("crawl_id") > lower)
        yield batch if upper is None else batch.filter(col("crawl_id") <= upper)


@dataclass(frozen=True)
class CurrentListings:
    """A merge-on-read table in `table_dir`: a full snapshot plus subsequent change sets.

    A merge parses and writes only its own batch. Once there are more than `max_changes` change
    sets, they are compacted into a new snapshot. The latest crawl always takes precedence, so
    batches may arrive out of order or more than once, and an interrupted merge is safe to retry.
    """

    spark: SparkSession
    table_dir: str
    rules: CleaningRules = field(default_factory=CleaningRules)
    max_changes: int = 16

    def _parse(self, crawls: DataFrame) -> DataFrame:
        parsed = extract_listing_fields(crawls, TY, self.rules, price=("gia", "gia_ty"))
        cast_exprs = (
            f"cast({name} AS {dtype}) AS {name}" for name, dtype in _FIELD_TYPES.items()
        )
        return parsed.selectExpr(LISTING_ID, *cast_exprs)

    def _versions(self) -> list[str]:
        versions = list_live_versions(self.spark, self.table_dir)
        if not versions:
            raise FileNotFoundError(
                f"No table of listings was started in {self.table_dir}"
            )
        return versions

    def start_from(self, raw_listings: DataFrame) -> None:
        """Write the parsed raw listings as the initial snapshot, unless the table exists."""
        if not list_live_versions(self.spark, self.table_dir):
            initial_listings = raw_listings.withColumns(
                {"crawl_id": lit(None), "crawled_at": lit(None)}
            )
            add_version(self._parse(initial_listings), self.table_dir, FULL)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of crawls, updating existing listings and inserting new ones."""
        n_changes = len(self._versions())
        add_version(get_latest_per_listing(self._parse(batch)), self.table_dir, CHANGES)
        if n_changes > self.max_changes:
            self.compact()

    def compact(self) -> None:
        """Compact the changes into a new full snapshot, readable as plain Parquet."""
        add_version(self.read(), self.table_dir, FULL)

    def read(self) -> DataFrame:
        """Return the current row for each listing. Only listings with changes are aggregated."""
        snapshot_path, *change_paths = self._versions()
        snapshot = self.spark.read.schema(_SCHEMA).parquet(snapshot_path)
        if not change_paths:
            return snapshot
        changes = self.spark.read.schema(_SCHEMA).parquet(*change_paths)
        candidates = snapshot.join(changes, LISTING_ID, "left_semi").unionByName(
            changes
        )
        unchanged = snapshot.join(changes, LISTING_ID, "left_anti")
        return unchanged.unionByName(get_latest_per_listing(candidates))
