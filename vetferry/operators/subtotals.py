"""Rollups that always include a grand total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from vetferry.model import union_all
from vetferry.runtime.session import local_frame


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up by `keys`, with a grand total row even for empty input. `aggregates` must ignore an all-null row."""
    placeholder_df = local_frame(df.sparkSession, [(True,)], "_filler BOOLEAN")
    is_output_row = expr(
        f"grouping({keys[0]}) = 1 OR count(_filler) < count(*) AS _wanted"
    )
    return (
        union_all([df, placeholder_df])
        .rollup(*keys)
        .agg(*aggregates, is_output_row)
        .filter("_wanted")
        .drop("_wanted")
    )
