"""Equi-joins that broadcast a side only after checking its size, and salt hot keys otherwise.

Adaptive query execution cannot be relied on for this: it splits a skewed partition only if both inputs come
directly from a shuffle, and the right side here is nearly always an aggregate on the join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from vetferry.operators.grouping import choose_partition_count
from vetferry.operators.skew import HotKeys, Sample, find_hot_keys, estimate_key_stats
from vetferry.runtime.session import is_broadcastable
from vetferry.runtime.workspace import materialize

LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `skewed_df` and replicate the matching rows of `other_df` for each salt value.

    The salt is derived from the input partition ID. Unlike a row hash it also spreads identical rows, and unlike a
    random number it is stable across task retries.
    """
    salted_df = hot_keys.with_slices(skewed_df).withColumn(
        salt_col, expr("spark_partition_id() % _slices")
    )
    replicated_df = hot_keys.with_slices(other_df).withColumn(
        salt_col, expr("explode(sequence(0L, _slices - 1))")
    )
    return salted_df.drop("_slices"), replicated_df.drop("_slices")


def _repartition_for_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides to fit `row_count` rows, since each join task sorts its entire partition.

    Partitioning is left to Spark for streams and when one partition per core is enough.
    """
    spark = df.sparkSession
    num_partitions = choose_partition_count(spark, row_count)
    if df.isStreaming or num_partitions <= spark.sparkContext.defaultParallelism:
        return df, lookup_df
    num_partitions = max(
        num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(num_partitions, *keys), lookup_df.repartition(
        num_partitions, *keys
    )


def _shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, row_count: int
) -> DataFrame:
    """Join with a shuffle sized for `row_count` rows.

    Semi- and anti-joins are rewritten as inner and left joins, because Spark would repeat them for each branch
    of a union.
    """
    df, lookup_df = _repartition_for_join(df, lookup_df, keys, row_count)
    if how == "left_semi":
        return df.join(lookup_df.select(*keys).distinct(), keys)
    if how == "left_anti":
        flagged_keys = lookup_df.selectExpr(*keys, "true AS _found")
        return (
            df.join(flagged_keys, keys, "left").filter("_found IS NULL").drop("_found")
        )
    return df.join(lookup_df, keys, how)


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise `TypeError` if the join key types differ between the two sides.

    Hot keys are identified by hash, and equal values of different types hash differently.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(f"Join keys differ in type: {', '.join(mismatched_keys)}")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skew_like: DataFrame | Sample | None = None,
    known_hot: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has one or very few rows per key.

    Hot keys are detected in `df`, or in `skew_like` if `df` is a stream or expensive to compute. The same scan
    determines the partition count for a large join. The few keys in `known_hot` are salted regardless of that scan.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"A lookup is one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    _require_same_key_types(df, lookup_df, keys)
    hot_keys, row_count = estimate_key_stats(
        df if skew_like is None else skew_like, keys, known_hot
    )
    if hot_keys is None:
        return _shuffle_join(df, lookup_df, list(keys), how, row_count)
    df, lookup_df = _salt_hot_keys(df, lookup_df, hot_keys, "_salt")
    return _shuffle_join(df, lookup_df, [*keys, "_salt"], how, row_count).drop("_salt")


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    skew_like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Run a left `lookup_join` optimized for a low match rate. `df` is read twice, so it should be cheap to compute.

    If `lookup_df` is too large to broadcast but its key hashes are not, only rows with a matching hash are shuffled.
    Those rows are materialized, so filtering the result to matched rows does not rescan `df`.
    """
    if is_broadcastable(lookup_df):
        return lookup_join(df, lookup_df, keys)
    _require_same_key_types(df, lookup_df, keys)
    key_hashes = materialize(lookup_df.select(F.hash(*keys).alias("_key_hash")))
    if not is_broadcastable(key_hashes):
        return lookup_join(df, lookup_df, keys, skew_like=skew_like)
    hash_matches = F.hash(*keys) == col("_key_hash")
    candidate_df, unmatched_df = (
        df.join(broadcast(key_hashes), hash_matches, how)
        for how in ("left_semi", "left_anti")
    )
    return lookup_join(materialize(candidate_df), lookup_df, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side."""
    _require_same_key_types(left, right, keys)
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    salt_cols = []
    if left_hot_keys:
        left, right = _salt_hot_keys(left, right, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_hot_keys(right, left, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)
