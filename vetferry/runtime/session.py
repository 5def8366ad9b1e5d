"""Helpers for working with the caller's Spark session."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTINGS_LOCK = threading.RLock()
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Apply config values for the duration of a `with` block, without overriding keys already set in the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in values if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, values[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def clone_session(spark: SparkSession, values: Mapping[str, object]) -> SparkSession:
    """Create a session with the caller's config, overridden by `values`. The caller's session is unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    for key, value in values.items():
        session.conf.set(key, value)
    return session


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. It has size statistics and needs no Python worker to scan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without executing it.

    Spark assumes that any join may be a Cartesian product. No join in this library is, so the estimate is
    capped at the combined size of the inputs.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return min(input_bytes, int(plan.stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a frame is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * _BYTE_UNITS[unit]
    return (
        threshold_bytes >= 0
        and not df.isStreaming
        and estimate_size_in_bytes(df) <= threshold_bytes
    )
