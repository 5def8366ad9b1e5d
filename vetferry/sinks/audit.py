"""Write-once snapshots for auditors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from vetferry.operators.grouping import choose_partition_count
from vetferry.runtime.session import is_broadcastable
from vetferry.sinks.table import create_compressed_writer

# Produces files of about 128 MB for a 30 GB export. Scale it up proportionally for larger exports.
DEFAULT_FILE_COUNT = 240


def write_snapshot(
    df: DataFrame,
    path: str,
    file_count: int = DEFAULT_FILE_COUNT,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Write rows evenly across files in a new directory, regardless of clinic, and read them back.

    Fails without modifying the path if it already exists. `finish` runs after the shuffle, where wide columns are
    cheap to add. If `df` is expensive to count, pass a DataFrame at least as large as `no_larger_than`.
    """
    if file_count < 1:
        raise ValueError(f"A snapshot needs at least one file, not {file_count}")
    sizing_df = df if no_larger_than is None else no_larger_than
    if not is_broadcastable(sizing_df):
        # Spark sorts each partition before a round-robin repartition, so split the input into small partitions first.
        num_partitions = choose_partition_count(df.sparkSession, sizing_df.count())
        partition_id = pmod(
            F.hash(*df.columns, spark_partition_id()), lit(num_partitions)
        )
        df = (
            df.withColumn("_task", partition_id)
            .repartitionById(num_partitions, "_task")
            .drop("_task")
        )
    snapshot = finish(df.repartition(file_count))
    create_compressed_writer(snapshot).mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(snapshot.schema).parquet(path)
