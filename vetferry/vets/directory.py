"""Resolve each vet's current name and status.

Vet IDs are global. The export is unordered and has one row per vet version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.operators.versions import max_per_key

# Date takes precedence over revision. Status and name break ties, so the result is independent of row order.
VERSION_ORDER = ("updated_at", "revision", "active", "name")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each vet's latest version, active or not. Also supports streaming DataFrames."""
    return max_per_key(versions, ["vet_id"], VERSION_ORDER)


def get_active_vets(versions: DataFrame) -> DataFrame:
    """Return `vet_id, vet_name` for vets whose latest version is active. Older versions are ignored."""
    return (
        get_latest_versions(versions)
        .filter("active")
        .selectExpr("vet_id", "name AS vet_name")
    )


def summarize_versions(versions: DataFrame) -> DataFrame:
    """Return each vet's latest version with `version_count` and a flag for conflicts at the same date and revision."""
    attributes_expr = "struct(active, name)"
    deduplicated = max_per_key(
        versions,
        ["vet_id", "updated_at", "revision"],
        ["active", "name"],
        expr("count(*) AS copies"),
        expr(f"min({attributes_expr}) <> max({attributes_expr}) AS contested"),
    )
    latest = max_per_key(
        deduplicated,
        ["vet_id"],
        [*VERSION_ORDER, "contested"],
        expr("sum(copies) AS version_count"),
    )
    return latest.select(
        "vet_id",
        "name",
        "active",
        "updated_at",
        "revision",
        "version_count",
        "contested",
    )
