"""Vet name history and point-in-time lookups. Dates are compared as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct

from vetferry.operators.ordered import (
    with_running_aggregates,
    preceding_max,
    preceding_min,
)
from vetferry.operators.versions import as_of_join, max_per_key


def _deduplicate_versions_by_date(versions: DataFrame) -> DataFrame:
    dated_versions = versions.filter("updated_at IS NOT NULL")
    return max_per_key(
        dated_versions, ["vet_id", "updated_at"], ["revision", "active", "name"]
    ).drop("revision")


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per period in which a vet's name and status were unchanged (SCD Type 2).

    `valid_to` is exclusive, and null for the current period.
    """
    daily_versions = _deduplicate_versions_by_date(versions).withColumn(
        "version", struct("updated_at", "name", "active")
    )
    lag_aggregates = {"previous": preceding_max("version")}
    lead_aggregates = {"valid_to": preceding_min("updated_at")}
    with_previous = with_running_aggregates(
        daily_versions, ["vet_id"], ["updated_at"], lag_aggregates, skew_like=versions
    )
    unchanged_condition = (
        "previous IS NOT NULL AND name <=> previous.name AND active <=> previous.active"
    )
    changes = with_previous.filter(f"NOT ({unchanged_condition})")
    periods = with_running_aggregates(
        changes, ["vet_id"], [desc("updated_at")], lead_aggregates, skew_like=versions
    )
    return periods.selectExpr(
        "vet_id", "updated_at AS valid_from", "valid_to", "name", "active"
    )


def with_vet_names_as_of_invoice(invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `vet_name` as of the invoice date. It is null unless the vet was active on that date."""
    name_history = _deduplicate_versions_by_date(versions).selectExpr(
        "vet_id", "updated_at", "if(active, name, NULL) AS vet_name"
    )
    return as_of_join(
        invoices, name_history, key="vet_id", at="invoice_date", since="updated_at"
    )
