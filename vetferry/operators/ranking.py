"""Top-N ranking. Each task keeps its local top rows, so no single task sorts a whole table or group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_n(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending order, nulls first, with a 1-based `position`."""
    fields = [*order_cols, *(name for name in df.columns if name not in order_cols)]
    sorted_rows = sort_array(collect_list(struct(*fields)))
    ranked = (
        df.orderBy(*order_cols)
        .limit(n)
        .select(posexplode(sorted_rows).alias("_index", "_row"))
    )
    return ranked.selectExpr(
        "_index + 1 AS position", *(f"_row.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark applies the limit before the shuffle only up to `windowGroupLimitThreshold`. A larger `n` is rejected,
    because it would send whole groups to single tasks.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n < 1 or 0 <= threshold < n:
        raise ValueError(f"Rows per group must be between 1 and {threshold}, not {n}")
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(col("position") <= n)
