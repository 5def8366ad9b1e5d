"""Content checksums for target tables, to detect errors that counts and totals miss: a wrong ID, name or date.

A row hash is the first 15 hex digits of the MD5 of its columns. Each is serialized as `<length in code points>:<value>`,
or `-` for null, so the encoding is unambiguous. A checksum is the sum of the row hashes. It is independent of
row order and can be reproduced in any database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.model import Batch, Entity

_CHECKSUM_KEY = ["entity", "clinic_id"]


def compute_checksums(batch: Batch) -> DataFrame:
    """Return `row_count` and `checksum` (a decimal string) per entity and clinic."""

    def hash_rows(entity: Entity, df: DataFrame) -> DataFrame:
        encoded_cols = ", ".join(
            f"nvl(length(string({c})) || ':' || string({c}), '-')"
            for c in entity.schema.names
        )
        hash_expr = f"conv(left(md5(concat({encoded_cols})), 15), 16, 10)"
        return df.selectExpr(
            "clinic_id", f"CAST({hash_expr} AS DECIMAL(28, 0)) AS row_hash"
        )

    agg_exprs = (
        expr("count(*) AS row_count"),
        expr("string(sum(row_hash)) AS checksum"),
    )
    return batch.stack(hash_rows).groupBy(*_CHECKSUM_KEY).agg(*agg_exprs)


def compare_checksums(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify the stored data per entity and clinic as 'current', 'different', 'unpublished' or 'surplus'."""
    status_expr = """CASE WHEN stored.checksum IS NULL THEN 'unpublished'
                     WHEN wanted.checksum IS NULL THEN 'surplus'
                     WHEN stored.checksum = wanted.checksum THEN 'current'
                     ELSE 'different' END AS status"""
    count_exprs = (
        "nvl(wanted.row_count, 0) AS exported_rows",
        "nvl(stored.row_count, 0) AS stored_rows",
    )
    return (
        expected.alias("wanted")
        .join(stored.alias("stored"), _CHECKSUM_KEY, "full")
        .selectExpr(*_CHECKSUM_KEY, *count_exprs, status_expr)
    )
