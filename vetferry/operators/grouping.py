"""Grouped operations with bounded partition sizes.

Spark sizes partitions by compressed bytes. An exported row takes about ten bytes compressed, but twenty times as much
in a hash table or a sort, and map-side aggregation does not help when most keys are rare. These operators shuffle
first, choosing the partition count from the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vetferry.operators.skew import Sample, estimate_key_stats
from vetferry.runtime.session import is_broadcastable

ROWS_PER_TASK_SETTING = "spark.vetferry.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
_MAX_TASK_SIZE_FACTOR = 8

# Salt column that numbers the slices of a hot key from 1. It is 0 for keys that are not split.
SLICE_COLUMN = "_slice"

Step = Callable[[DataFrame], DataFrame]


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of shuffle partitions to use for `row_count` rows.

    A shuffle with more partitions than Spark's bypass merge threshold buffers its input instead of streaming it to
    files. To avoid that, partitions may grow to `_MAX_TASK_SIZE_FACTOR` times their target row count.
    """
    sc = spark.sparkContext
    target_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        sc.defaultParallelism,
        min(target_partitions, bypass_threshold),
        math.ceil(target_partitions / _MAX_TASK_SIZE_FACTOR),
    )


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Step,
    for_hot: Step | None = None,
    skew_like: DataFrame | Sample | None = None,
    merge: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Apply `transform` to `df` with skew-aware partitioning. It must never combine rows with different `keys`.

    Rows with hot keys are not repartitioned. They are passed directly to `transform`, which suits an aggregation,
    or to `for_hot`, which must give the same result. Key statistics are estimated from `df`, or from `skew_like` if
    `df` is expensive to compute.

    Separating hot keys requires a second scan. Passing `merge` avoids it by salting them into slices and shuffling them
    with the other keys. `transform` must then also group by its input's `slice_columns`. If any key was salted, `merge`
    is called with the transformed DataFrame and the partition count.
    """
    if df.isStreaming or is_broadcastable(df):
        return transform(df)
    hot_keys, row_count = estimate_key_stats(
        df if skew_like is None else skew_like, keys
    )
    num_partitions = choose_partition_count(df.sparkSession, row_count)
    if hot_keys is None:
        return transform(df.repartition(num_partitions, *keys))
    if merge is None:
        hot_df, non_hot_df = hot_keys.separate(df)
        return transform(non_hot_df.repartition(num_partitions, *keys)).unionByName(
            (for_hot or transform)(hot_df)
        )
    # The salt column adds up to an eighth to each group's memory use, so scale the row count to match.
    num_partitions = choose_partition_count(df.sparkSession, row_count + row_count // 8)
    salted_df = hot_keys.with_slices(df).withColumn(
        SLICE_COLUMN, expr("if(_slices > 1, 1 + spark_partition_id() % _slices, 0)")
    )
    return merge(
        transform(
            salted_df.drop("_slices").repartition(num_partitions, *keys, SLICE_COLUMN)
        ),
        num_partitions,
    )


def find_rare_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Step,
    predicate: str,
    combine: Step | None = None,
    skew_like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Aggregate `df` in one scan and return the groups that satisfy a selective SQL `predicate`.

    `aggregate` must group by `keys` and `slice_columns`. If any key was salted, the matching groups and the partial
    results for hot keys are aggregated again, using `combine` if given and `aggregate` otherwise.
    """

    def find_candidates(input_df: DataFrame) -> DataFrame:
        return aggregate(input_df).filter(
            f"{SLICE_COLUMN} > 0 OR ({predicate})"
            if slice_columns(input_df)
            else predicate
        )

    def merge_partials(partials: DataFrame, num_partitions: int) -> DataFrame:
        return (combine or aggregate)(
            partials.drop(SLICE_COLUMN).repartition(num_partitions, *keys)
        ).filter(predicate)

    return apply_per_key(
        df, keys, find_candidates, skew_like=skew_like, merge=merge_partials
    )


def slice_columns(df: DataFrame) -> list[str]:
    """Return the extra grouping columns: the salt column if hot keys were salted, otherwise none."""
    return [SLICE_COLUMN] if SLICE_COLUMN in df.columns else []
