"""Helpers shared by the tests."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from vetferry.expected import with_common_ctes
from vetferry.operators.skew import ROWS_PER_SLICE_SETTING


def start_session() -> SparkSession:
    spark = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_input_plans(spark: SparkSession, rows_per_slice: int = 3):
    """Force large-input query plans on small inputs by disabling auto-broadcast joins and splitting skewed keys."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            ROWS_PER_SLICE_SETTING: rows_per_slice,
        },
    )


def row_multiset(rows) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


def stable_id(*parts: str) -> str:
    text = "".join(f"{len(part.encode('utf-16-be')) // 2}:{part}" for part in parts)
    return str(uuid.UUID(bytes=hashlib.md5(text.encode()).digest(), version=3))


def get_parquet_mtimes(folder) -> dict[str, int]:
    """Return the modification time of each Parquet part file under a folder, keyed by relative path."""
    return {
        str(p.relative_to(folder)): p.stat().st_mtime_ns
        for p in Path(folder).rglob("part-*.parquet")
    }


def run_sql(folder: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet exports and any extra tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def query(folder: str, sql: str, **dataframes: DataFrame) -> list[tuple]:
    """Query the exports, shared CTEs and given DataFrames in DuckDB, returning rows as tuples."""
    tables = {name: df.toArrow() for name, df in dataframes.items()}
    return [
        tuple(row.values())
        for row in run_sql(folder, with_common_ctes(sql), **tables).to_pylist()
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    non_float_columns = [
        f.name for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = (
        t.sort_by([(name, "ascending") for name in non_float_columns])
        for t in (actual, expected)
    )
    if not all(actual[name].equals(expected[name]) for name in non_float_columns):
        actual_rows, expected_rows = (
            row_multiset(
                row.values() for row in t.select(non_float_columns).to_pylist()
            )
            for t in (actual, expected)
        )
        raise AssertionError(
            f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"
        )
    for name in set(actual.column_names) - set(non_float_columns):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-7
        )


def find_connected_groups(edges) -> list[list]:
    """Return the sorted connected components of an edge list."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        map(sorted, {frozenset(component) for component in component_by_node.values()})
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing mid-run."""


@contextmanager
def stopping(owner, method: str, call: int = 1, after: bool = False):
    """Patch a method to raise `SimulatedCrash` on its nth call, either before or just after the original runs."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, method, inject_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
