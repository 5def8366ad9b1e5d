"""Find frequent keys (heavy hitters) without shuffling the long tail."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from vetferry.runtime.workspace import materialize_small_result

MIN_SHARE = 0.0002


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_support: float
) -> DataFrame:
    """Return the keys found in at least a `min_support` fraction of rows, with exact `key_rows` and `all_rows` counts.

    A Misra-Gries summary with 2 / `min_support` counters finds candidates with no false negatives. A second
    scan counts each candidate exactly and counts all other rows as one group.
    """
    if not MIN_SHARE <= min_support <= 1:
        raise ValueError(
            f"The share must be between {MIN_SHARE} and 1, not {min_support}"
        )
    hashed = df.withColumn("_hash", xxhash64(*keys))
    candidate_hashes = (
        ", ".join(map(str, hashed.freqItems(["_hash"], min_support / 2).first()[0]))
        or "NULL"
    )
    flagged = hashed.withColumn("_candidate", expr(f"_hash IN ({candidate_hashes})"))
    grouped = flagged.groupBy(
        "_candidate", *(expr(f"if(_candidate, {key}, NULL) AS {key}") for key in keys)
    )
    counts = materialize_small_result(grouped.agg(expr("count(*) AS key_rows")))
    total_rows = counts.agg(F.sum("key_rows")).first()[0] or 0
    frequent_keys = counts.filter(
        f"_candidate AND key_rows >= {total_rows * Decimal(str(min_support)):f}"
    )
    return frequent_keys.selectExpr(*keys, "key_rows", f"{total_rows}L AS all_rows")
