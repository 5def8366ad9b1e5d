"""Deduplication and as-of joins for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from vetferry.model import union_all
from vetferry.operators.joins import lookup_join
from vetferry.operators.ordered import with_running_aggregates, preceding_max
from vetferry.runtime.workspace import materialize


def max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggregates: Column,
) -> DataFrame:
    """Return, per key, the `order_cols` of the row that sorts highest by those columns, with nulls lowest.

    This uses an aggregate rather than a window, so a key with many versions is reduced before the shuffle.
    `extra_aggregates` are computed over all of the key's rows in the same pass.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_winner"), *extra_aggregates
    )
    return aggregated.select(*keys, "_winner.*", *aggregated.columns[len(keys) + 1 :])


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each row to the value columns of the latest version of its key with `since` <= `at`.

    `versions` must be unique on `key` and `since`. Rows without a matching version get nulls. The distinct lookup
    times are merged into each key's timeline, which avoids comparing each row with every version.
    """
    value_cols = [name for name in versions.columns if name not in (key, since)]
    version_events = versions.filter(f"{since} IS NOT NULL").select(
        key,
        col(since).alias(at),
        lit(False).alias("_asked"),
        struct(since, *value_cols).alias("_version"),
    )
    lookup_events = (
        df.select(key, at).dropna().distinct().withColumn("_asked", lit(True))
    )
    events = materialize(union_all([version_events, lookup_events]))
    timeline = with_running_aggregates(
        events, [key], [at, "_asked"], {"_current": preceding_max("_version")}
    )
    matched_versions = timeline.filter("_asked AND _current IS NOT NULL")
    return lookup_join(
        df,
        matched_versions.select(key, at, *(f"_current.{name}" for name in value_cols)),
        [key, at],
    )
