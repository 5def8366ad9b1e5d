"""Streaming file sources for exports, and helpers shared by all streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vetferry.runtime import files
from vetferry.runtime.session import clone_session
from vetferry.runtime.workspace import temporary_table
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import read_table
from vetferry.sources.layouts import EXPORT_SCHEMAS

BYTES_PER_BATCH = 256 * 2**30

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each shuffle partition has a state store that commits on every micro-batch, even when it is empty.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class LandingZone:
    """A landing directory for export files, with its trigger and rate limit settings.

    With an `interval`, such as '5 minutes', streams run until they are stopped. Without one they process the
    available files and terminate. Micro-batches are limited by `files_per_batch` if set, and otherwise by size.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"There is no landing folder at {self.folder}")

    def with_state_on_disk(self) -> LandingZone:
        """Return a copy with a cloned session that keeps state off-heap in RocksDB, unless configured otherwise."""
        defaults = {
            key: value
            for key, value in _ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        return replace(self, spark=clone_session(self.spark, defaults))

    def with_little_state(self) -> LandingZone:
        """Return a copy with a cloned session tuned for small state of only a few rows per clinic."""
        return replace(self, spark=clone_session(self.spark, _SMALL_STATE_CONF))

    def table(self, name: str) -> DataFrame:
        """Read the file or directory `<name>.parquet` as a stream with its declared schema."""
        reader = self.spark.readStream.schema(EXPORT_SCHEMAS[name])
        if self.files_per_batch is None:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        else:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Copied files may keep an old modification time, and by default Spark skips files a week older than the newest.
        reader = reader.option("maxFileAge", "36500d")
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def landed(self, name: str) -> DataFrame:
        """Read the currently available files as a static DataFrame."""
        return read_table(
            self.spark, f"{self.folder}/{name}.parquet", EXPORT_SCHEMAS[name]
        )

    def start(
        self, writer: DataStreamWriter, store: TargetStore, name: str
    ) -> StreamingQuery:
        """Start a stream, or resume it from its checkpoint in the store."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def with_materialized_batch(
    spark: SparkSession, handler: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap a handler to materialize each micro-batch first, so it can be read repeatedly and its size is known."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(spark, batch_df) as materialized_df:
            handler(materialized_df, batch_id)

    return process_batch
