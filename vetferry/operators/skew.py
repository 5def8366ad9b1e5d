"""Detect hot keys, which have too many rows for a single task.

The estimates affect only partitioning, never query results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from vetferry.runtime.session import is_broadcastable, local_frame

ROWS_PER_SLICE_SETTING = "spark.vetferry.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
SAMPLED_ROWS_PER_SLICE = 100

# Planning evenly sized partitions needs a higher sampling rate than detecting hot keys.
PLANNING_SAMPLE_ROWS_PER_SLICE = 1_000

# Limits the broadcast size. Any key beyond the limit accounts for at most 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the number of rows a key may have before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def coalesce_for_row_count(df: DataFrame, rows: int) -> DataFrame:
    """Coalesce `df` to enough partitions for about `rows` narrow rows, or to one per core if that is more.

    The session's shuffle partition count is sized for its largest table. A small table would otherwise produce
    just as many tasks and files.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, rows // get_rows_per_slice(spark))
    )


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, PLANNING_SAMPLE_ROWS_PER_SLICE / get_rows_per_slice(spark))


def draw_sample(rows: DataFrame) -> DataFrame:
    """Return a random sample to wrap in a `Sample`, either directly or after row-wise transformations."""
    return rows.sample(_get_sample_fraction(rows.sparkSession), seed=1)


@dataclass(frozen=True)
class Sample:
    """Rows from `draw_sample`, used to plan partitioning without scanning the full table."""

    rows: DataFrame

    @property
    def share(self) -> float:
        return _get_sample_fraction(self.rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys, each with the number of slices to split it into."""

    keys: Sequence[str]
    table: DataFrame
    total_slices: int

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            broadcast(self.table), xxhash64(*self.keys) == col("_key_hash"), how
        )

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add each key's slice count as `_slices`, which is 1 for keys that are not hot."""
        return (
            self._join(rows, "left")
            .withColumn("_slices", expr("nvl(_slices, 1)"))
            .drop("_key_hash")
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with hot keys and all others."""
        return self._join(rows, "left_semi"), self._join(rows, "left_anti")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], known_hot: DataFrame | None = None
) -> HotKeys | None:
    """Detect hot keys with one scan of the key columns. Small inputs and streams are not scanned.

    `known_hot` lists keys that are hot or expected to become hot. Each gets one slice per shuffle partition.
    """
    return estimate_key_stats(rows, keys, known_hot)[0]


def estimate_key_stats(
    rows: DataFrame | Sample, keys: Sequence[str], known_hot: DataFrame | None = None
) -> tuple[HotKeys | None, int]:
    """Return the hot keys (see `find_hot_keys`) and an estimated row count (0 for small inputs) from one scan."""
    if isinstance(rows, Sample):
        spark = rows.rows.sparkSession
        slice_counts = _estimate_slice_counts(rows.rows, keys, rows.share)
    else:
        spark = rows.sparkSession
        slice_counts = (
            {}
            if rows.isStreaming or is_broadcastable(rows)
            else _estimate_slice_counts(rows, keys)
        )
    row_count = slice_counts.pop(None, 0) * get_rows_per_slice(spark)
    if known_hot is not None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        slice_counts |= {
            key_hash: num_partitions
            for (key_hash,) in known_hot.select(xxhash64(*keys)).take(MAX_HOT_KEYS)
        }
    if not slice_counts:
        return None, row_count
    hot_keys_df = local_frame(
        spark, slice_counts.items(), "_key_hash BIGINT, _slices BIGINT"
    )
    return HotKeys(keys, hot_keys_df, sum(slice_counts.values())), row_count


def _estimate_slice_counts(
    rows: DataFrame, keys: Sequence[str], sample_fraction: float = 1.0
) -> dict[int | None, int]:
    """Estimate the slice count for each hot key hash. The `None` entry holds the slice count for all rows.

    Counts are scaled to the full table, from which `rows` was sampled at `sample_fraction`.
    """
    rows_per_slice = get_rows_per_slice(rows.sparkSession)
    sampled_per_slice = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    return dict(
        rows.sample(sampled_per_slice / rows_per_slice / sample_fraction, seed=0)
        .select(xxhash64(*keys).alias("_key_hash"))
        .rollup("_key_hash")
        .agg(expr(f"ceil(count(*) / {sampled_per_slice}) AS _slices"))
        .filter("_slices > 1")
        .orderBy(desc("_slices"), "_key_hash")
        .take(MAX_HOT_KEYS + 1)
    )
