"""Streaming sinks. Each resumes from its checkpoint when restarted on the same directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flatwise.runtime.session import is_single_machine, session_settings
from flatwise.sources.versions import CHANGES, FULL, add_version, list_live_versions

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class _StreamingSink:
    stream: DataFrame
    folder: str

    @property
    def table_dir(self) -> str:
        return f"{self.folder}/table"

    def _start(self, writer: DataStreamWriter, interval: str | None) -> StreamingQuery:
        """Start the query. State never expires, so default to the on-disk RocksDB state store."""
        spark = self.stream.sparkSession
        default_conf = {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if is_single_machine(spark):
            # Each partition opens its own state store, and 200 is excessive on a single machine.
            default_conf["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        missing_conf = {
            key: default_conf[key]
            for key in default_conf
            if spark.conf.get(key, None) is None
        }
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        with session_settings(spark, missing_conf):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress"
            )


class AppendOnlyTable(_StreamingSink):
    """A Parquet sink that appends each row of a stream exactly once."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` (e.g. '1 minute'). If None, process available data and stop."""
        writer = self.stream.writeStream.format("parquet").option(
            "path", self.table_dir
        )
        return self._start(writer, interval)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            self.table_dir
        )


@dataclass(frozen=True)
class SummaryTable(_StreamingSink):
    """A sink for a streaming aggregate by `keys`. Each batch writes only the rows it updated.

    Once there are more than `max_changes` change sets, they are compacted into a new snapshot, and
    `list_superseded_versions` then returns the versions that can be expired. The counts are held in
    Spark's state store, so a replayed batch only writes the same rows again.
    """

    keys: Sequence[str]
    max_changes: int = 16

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` (e.g. '1 minute'). If None, process available data and stop."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._store)
        return self._start(writer, interval)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        n_versions = len(list_live_versions(batch.sparkSession, self.table_dir))
        with_batch_id = batch.withColumn("_batch", lit(batch_id).cast("long"))
        add_version(with_batch_id, self.table_dir, CHANGES if n_versions else FULL)
        if n_versions > self.max_changes:
            add_version(self._latest(), self.table_dir, FULL)

    def _latest(self) -> DataFrame:
        spark = self.stream.sparkSession
        versions = list_live_versions(spark, self.table_dir)
        schema = StructType([*self.stream.schema]).add("_batch", "long")
        df = spark.read.schema(schema).parquet(*versions)
        if len(versions) <= 1:
            return df
        latest_row = max_by(struct("*"), "_batch").alias("_row")
        return df.groupBy(*self.keys).agg(latest_row).select("_row.*")

    def read(self) -> DataFrame:
        """Return the summary as of the last completed batch."""
        return self._latest().drop("_batch")


def process_available(output: AppendOnlyTable | SummaryTable) -> DataFrame:
    """Process all available data, stop, and return the output table."""
    output.start().awaitTermination()
    return output.read()
