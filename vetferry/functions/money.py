"""Expressions for monetary amounts, which are signed 64-bit integer cents and never converted to floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def cents_sql(major_units: str) -> str:
    """Return SQL converting major units to cents. Rounds to two decimals first, so 19.99 never becomes 1998."""
    return f"CAST(CAST({major_units} AS DECIMAL(18, 2)) * 100 AS BIGINT)"


def total(column: str, where: str = "true") -> Column:
    """Sum a column over the rows matching `where`, returning 0 instead of null if there are none."""
    return expr(f"coalesce(sum({column}) FILTER (WHERE {where}), 0L)")


def require_amount(column: str) -> Column:
    """Return the amount, failing the job on nulls because sums would silently skip them."""
    return expr(
        f"coalesce({column}, raise_error('{column} is null, so the record cannot be migrated'))"
    )
