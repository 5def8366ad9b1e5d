"""A Parquet table with partition-level updates. Concurrent writers are not supported."""

from __future__ import annotations

import json
import math
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from vetferry.model import union_all
from vetferry.operators.grouping import choose_partition_count
from vetferry.operators.joins import lookup_join
from vetferry.operators.skew import Sample
from vetferry.runtime import files
from vetferry.runtime.session import (
    estimate_size_in_bytes,
    is_broadcastable,
    local_frame,
    temporary_settings,
)
from vetferry.runtime.workspace import create_staging_dir

MAX_PARTITIONS = 10_000
BYTES_PER_WRITE_TASK = 32 * 2**20
_BUSY_TASKS_PER_CORE = 4

# There are at most 200 clinics, so listing partitions on the driver is faster than scheduling a listing job.
_DRIVER_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet.

    The explicit schema also prevents partition type inference from reading `clinic_id=0042` as the integer 42.
    """
    if not files.exists(spark, path):
        return local_frame(spark, [], schema)
    with temporary_settings(spark, _DRIVER_LISTING_CONF):
        return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def create_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that uses Zstandard, unless the session has a codec configured.

    Target rows are mostly hex digits, which Zstandard can compress but Snappy cannot.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def create_safe_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Create a writer unaffected by the session's overwrite mode or by files left over from a killed application."""
    return (
        create_compressed_writer(df).mode(mode)
        # Spark's default static overwrite mode would also delete all other partitions.
        .option("partitionOverwriteMode", "dynamic")
        # Without a unique ID, writes share a task output directory and an append would commit a killed job's files.
        .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    )


def collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Return the sorted distinct values of a partition column. Raise if there are more than `MAX_PARTITIONS`."""
    values = df.select(partition_col).distinct().take(MAX_PARTITIONS + 1)
    if len(values) > MAX_PARTITIONS:
        raise ValueError(f"{partition_col} has more than {MAX_PARTITIONS} values")
    return sorted(value for (value,) in values)


def _repartition_by_sample(
    df: DataFrame, partition_col: str, sample: Sample
) -> DataFrame:
    """Repartition into evenly sized tasks, using the sampled row count of each partition value.

    Each value gets a contiguous range proportional to its count, and the combined range is split evenly across tasks.
    A row's hash sets its offset within its value's range. A value too rare to appear in the sample goes to one task.
    """
    spark = df.sparkSession
    value_hash = xxhash64(partition_col)
    counts = sample.rows.groupBy(value_hash.alias("_value_hash")).count()
    sizes = dict(counts.orderBy(desc("count"), "_value_hash").take(MAX_PARTITIONS))
    *starts, total_size = accumulate(sizes.values(), initial=0)
    ranges = local_frame(
        spark,
        zip(sizes, starts, sizes.values()),
        "_value_hash BIGINT, _start BIGINT, _size BIGINT",
    )
    num_tasks = choose_partition_count(spark, round(total_size / sample.share))

    fraction = pmod(xxhash64(spark_partition_id(), *df.columns), 2**30) / 2**30
    position = (col("_start") + fraction * col("_size")) / max(total_size, 1)
    task_id = coalesce(floor(position * num_tasks), pmod(value_hash, num_tasks)).cast(
        "int"
    )
    joined_df = df.join(broadcast(ranges), value_hash == col("_value_hash"), "left")
    return (
        joined_df.select(*df.columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def cluster_for_writing(
    df: DataFrame,
    partition_col: str,
    no_larger_than: DataFrame | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Cluster rows by the partition column, so that tasks do not each write a file for every partition.

    Large inputs use a rebalance hint, which splits skewed partitions but sizes tasks by bytes alone. Inputs too
    small to keep all cores busy that way are range-partitioned instead, at the cost of a sampling pass. The writer
    sorts each range, so the number of ranges scales with the row count. Broadcastable inputs are hash-partitioned,
    since only file creation is worth parallelizing.

    A stream is treated as large unless `no_larger_than` gives an upper bound. That DataFrame is then sized and
    counted instead of `df`. Passing an existing `sample` avoids both the count and the sampling pass.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    sizing_df = df if no_larger_than is None else no_larger_than
    if is_broadcastable(sizing_df):
        return df.repartition(cores, partition_col)
    num_tasks = (
        math.inf
        if sizing_df.isStreaming
        else estimate_size_in_bytes(sizing_df) // BYTES_PER_WRITE_TASK
    )
    if num_tasks > _BUSY_TASKS_PER_CORE * cores:
        return df.hint("rebalance", partition_col)
    if sample is not None:
        return _repartition_by_sample(df, partition_col, sample)
    # Keep adjacent input rows together for better compression. The hash only assigns a range and is not shuffled.
    range_keys = (partition_col, "_split", xxhash64(*df.columns))
    num_ranges = max(
        num_tasks, choose_partition_count(df.sparkSession, sizing_df.count())
    )
    return (
        df.withColumn("_split", spark_partition_id())
        .repartitionByRange(num_ranges, *range_keys)
        .drop("_split")
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. Writes may omit columns of `schema`, which are then read back as null."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "clinic_id"

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)

    def is_streamed(self) -> bool:
        """Return whether the table has the metadata log of a streaming file sink."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def replace(
        self,
        df: DataFrame,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        no_larger_than: DataFrame | None = None,
        sample: Sample | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, leaving the files of all others untouched.

        `finish` is applied after the shuffle, where adding wide columns is cheaper. If `df` is expensive to count,
        pass an upper-bound DataFrame as `no_larger_than`, or pass a `sample`.
        """
        self._prepare()
        self._write(
            finish(cluster_for_writing(df, self.partition, no_larger_than, sample)),
            "overwrite",
        )

    def replace_partition(self, value: str | int, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of `df`, if there are any, without a shuffle."""
        self._prepare()
        self._write(df.filter(col(self.partition) == value), "overwrite")

    def append(self, df: DataFrame) -> None:
        self._prepare()
        self._write(cluster_for_writing(df, self.partition), "append")

    def clear_partition(self, value: str) -> None:
        """Truncate one partition."""
        self._prepare()
        self._write_nothing(value)

    def rewrite(
        self,
        values: Sequence,
        transform: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying `transform` to their rows, with crash recovery.

        Spark deletes a partition before moving the new files in, so the output is first fully staged outside the
        table and recorded in a manifest. The next writer completes any pending rewrite from the staged data.
        Retrying after a failure at any point is therefore safe as long as `transform` is idempotent.

        Set `clustered` if `transform` already clusters its output by partition, to avoid reshuffling the staged data.
        """
        self._prepare()
        if not values:
            return
        transformed_df = transform(
            self.read().filter(col(self.partition).isin(list(values)))
        )
        if not files.exists(self.spark, self.path):
            self.replace(transformed_df)
            return
        staging_dir = create_staging_dir(self.spark)
        create_compressed_writer(self._stored_columns(transformed_df)).parquet(
            staging_dir.path
        )
        manifest = {
            "folder": staging_dir.path,
            "partitions": list(values),
            "clustered": clustered,
        }
        files.write_text(self.spark, self._note_path, json.dumps(manifest) + "\n")
        self.recover()
        staging_dir.discard()

    def merge(self, updates_df: DataFrame, delete_keys: DataFrame) -> None:
        """Delete the existing rows that match `delete_keys`, then insert `updates_df`.

        The keys must be distinct, include the partition column and cover every row of `updates_df`.
        """

        def apply_merge(existing_df: DataFrame) -> DataFrame:
            return union_all(
                [
                    lookup_join(
                        existing_df, delete_keys, delete_keys.columns, "left_anti"
                    ),
                    updates_df,
                ]
            )

        self.rewrite(collect_partition_values(delete_keys, self.partition), apply_merge)

    def recover(self) -> None:
        """Complete the pending rewrite, if any. A partially written manifest is ignored."""
        manifest_json = files.read_text(self.spark, self._note_path)
        if not manifest_json.endswith("\n"):
            return
        manifest = json.loads(manifest_json)
        staged = self.spark.read.schema(self.schema).parquet(manifest["folder"])
        self._write(
            (
                staged
                if manifest.get("clustered")
                else cluster_for_writing(staged, self.partition)
            ),
            "overwrite",
        )
        for empty_partition in set(manifest["partitions"]) - set(
            collect_partition_values(staged, self.partition)
        ):
            self._write_nothing(empty_partition)
        files.write_text(self.spark, self._note_path, "")

    def _prepare(self) -> None:
        if self.is_streamed():
            raise ValueError(
                f"{self.path} belongs to a stream, whose readers would not see this change"
            )
        self.recover()

    @property
    def _note_path(self) -> str:
        return f"{self.path}/_pending_rewrite"

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(name for name in self.schema.names if name in df.columns)
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        create_safe_writer(self._stored_columns(df), mode).partitionBy(
            self.partition
        ).parquet(self.path)

    def _write_nothing(self, value: str | int) -> None:
        """Truncate a partition using a static partition spec, since dynamic overwrite skips empty partitions."""
        if self.read().filter(col(self.partition) == value).isEmpty():
            return
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name != self.partition
        )
        with temporary_settings(self.spark, _DRIVER_LISTING_CONF):
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION ({self.partition} = :value) SELECT {nulls} WHERE false",
                args={"value": value},
                table=self.spark.read.schema(self.schema).parquet(self.path),
            )
