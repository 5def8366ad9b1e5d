"""Materialize intermediate results so that they survive executor loss.

All files are stored under the shared directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from vetferry.runtime.files import ManagedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_LOCAL_ROWS = 10_000


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If none is set, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vetferry-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/vetferry-{spark.sparkContext.applicationId}"


def create_staging_dir(spark: SparkSession) -> ManagedDirectory:
    """Return a new staging directory that outlives the application, for data a later run may need for recovery."""
    return ManagedDirectory(
        spark, f"{_get_checkpoint_root(spark)}/staged-by-vetferry", "rewrite"
    )


def create_temp_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    return ManagedDirectory(spark, get_app_checkpoint_dir(spark), label)


def _write_and_read_back(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate lineage and get accurate size statistics."""
    spark = frame.sparkSession
    return _write_and_read_back(spark, frame, create_temp_dir(spark, "table").path)


@contextmanager
def temporary_table(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block and delete its files on exit."""
    temp_dir = create_temp_dir(spark, "table")
    try:
        yield _write_and_read_back(spark, frame, temp_dir.path)
    finally:
        temp_dir.discard()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that works like `materialize`, and delete all tables it created on exit."""
    with ExitStack() as stack:
        yield lambda frame: stack.enter_context(temporary_table(spark, frame))


def materialize_small_result(frame: DataFrame) -> DataFrame:
    """Eagerly compute a small result, such as one row per clinic, and truncate its lineage.

    Up to `MAX_LOCAL_ROWS` rows are collected to the driver. Larger results are written to shared storage instead.
    """
    arrow_table = frame.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_LOCAL_ROWS:
        return materialize(frame)
    return frame.sparkSession.createDataFrame(arrow_table, frame.schema)


@contextmanager
def shared(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block and unpersist it on exit, even if an action fails."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()
