"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. Here, hot groups are range-partitioned into slices instead.
Each slice is processed independently and then combined with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from vetferry.operators.grouping import choose_partition_count
from vetferry.operators.skew import estimate_key_stats
from vetferry.runtime.workspace import materialize

# Range partitioning samples at most a million rows, which is too few to place more boundaries than this.
MAX_SLICES = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `column` from a group's first row to `last_row`: the current row (0) or the previous row (-1)."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int


def running_sum(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.sum, lambda a, b: coalesce(a + b, a, b), 0)


def preceding_max(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.max, greatest, -1)


def preceding_min(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.min, least, -1)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    measures: Mapping[str, RunningAggregate],
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Add one running aggregate column per measure. `order_cols` must be unique within each group.

    `condense` can pre-aggregate rows within their groups, reusing the window's shuffle. Hot groups
    are detected in `df`, or in `skew_like` if `df` is expensive to compute.
    """
    hot_keys, row_count = estimate_key_stats(
        df if skew_like is None else skew_like, group_cols
    )
    partition_args = (
        [choose_partition_count(df.sparkSession, row_count)] if row_count else []
    )
    if hot_keys is None:
        return _apply_window(
            condense(df.repartition(*partition_args, *group_cols)),
            group_cols,
            order_cols,
            measures,
        )
    hot_df, non_hot_df = hot_keys.separate(df)
    hot_result = _apply_sliced_window(
        condense(hot_df),
        group_cols,
        order_cols,
        measures,
        min(hot_keys.total_slices, MAX_SLICES),
    )
    return _apply_window(
        condense(non_hot_df.repartition(*partition_args, *group_cols)),
        group_cols,
        order_cols,
        measures,
    ).unionByName(hot_result)


def _apply_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumns(
        {
            name: m.aggregate(m.column).over(
                window.rowsBetween(Window.unboundedPreceding, m.last_row)
            )
            for name, m in measures.items()
        }
    )


def _apply_sliced_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    measures: Mapping[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both downstream plans the same slices.
    range_partitioned = df.repartitionByRange(num_slices, *group_cols, *order_cols)
    sliced_df = materialize(
        range_partitioned.withColumn("_range", spark_partition_id())
    )
    sliced_df = sliced_df.withColumn("_slice", struct(*group_cols, "_range")).drop(
        "_range"
    )

    preceding_slices = (
        Window.partitionBy(*(f"_slice.{key}" for key in group_cols))
        .orderBy("_slice._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced_df.groupBy("_slice")
        .agg(*(m.aggregate(m.column).alias(name) for name, m in measures.items()))
        .select(
            "_slice",
            *(
                m.aggregate(name).over(preceding_slices).alias(name)
                for name, m in measures.items()
            ),
        )
        .select("_slice", struct(*measures).alias("_carried"))
    )
    combined_cols = {
        name: m.combine(col(name), col(f"_carried.{name}"))
        for name, m in measures.items()
    }
    partials = _apply_window(sliced_df, ["_slice"], order_cols, measures)
    return (
        partials.join(prefix_aggregates, "_slice")
        .withColumns(combined_cols)
        .drop("_slice", "_carried")
    )
