"""Enrich invoices with vet and clinic names. The joins never drop or duplicate an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from vetferry.functions.dates import parse_iso_date
from vetferry.model import SOURCE_CLINIC_KEY
from vetferry.operators.joins import lookup_join
from vetferry.operators.skew import Sample
from vetferry.runtime.session import is_broadcastable
from vetferry.runtime.workspace import materialize
from vetferry.vets.directory import get_active_vets, get_latest_versions

# Placeholder that the billing systems record when no vet was entered. It is looked up like any other ID.
PLACEHOLDER_VET = "UNKNOWN"
HAS_VET_ID_CONDITION = f"upper(trim(vet_id)) NOT IN ('', '{PLACEHOLDER_VET}')"


def with_vet_names(
    invoices: DataFrame, versions: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Add the current `vet_name`, which is null for a missing, unlisted or inactive vet."""
    directory = get_active_vets(versions)
    # Spark estimates the directory at about the size of all versions. Its materialized size may allow a broadcast.
    return lookup_join(
        invoices,
        directory if is_broadcastable(directory) else materialize(directory),
        ["vet_id"],
        skew_like=sample,
    )


def with_clinic_names(invoices: DataFrame, clinics: DataFrame) -> DataFrame:
    """Add `clinic_name`, deduplicating clinics first to avoid join fan-out."""
    clinic_names = clinics.groupBy("clinic_id").agg(
        expr("min(clinic_name) AS clinic_name")
    )
    return lookup_join(invoices, clinic_names, ["clinic_id"])


def with_vet_and_clinic_names(
    invoices: DataFrame, versions: DataFrame, clinics: DataFrame
) -> DataFrame:
    enriched = with_vet_names(with_clinic_names(invoices, clinics), versions)
    return enriched.selectExpr(*invoices.columns, "vet_name", "clinic_name")


def summarize_vet_coverage_by_reason(
    invoices: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return invoice count and total amount by source, clinic and the reason a vet name is present or missing."""
    sums = (
        expr("sum(invoice_count) AS invoice_count"),
        expr("sum(amount_cents) AS amount_cents"),
    )
    vet_totals = (
        invoices.withColumn("invoice_count", lit(1))
        .groupBy(*SOURCE_CLINIC_KEY, "vet_id")
        .agg(*sums)
    )
    listed_vets = get_latest_versions(versions).withColumn("listed", lit(True))
    reason = expr(f"""CASE WHEN vet_id IS NULL THEN 'missing'
                 WHEN listed IS NULL THEN if(vet_id = '{PLACEHOLDER_VET}', 'unknown', 'unlisted')
                 WHEN active IS NOT TRUE THEN 'inactive'
                 WHEN name IS NULL THEN 'unnamed'
                 ELSE 'named' END AS reason""")
    return (
        vet_totals.join(listed_vets, "vet_id", "left")
        .groupBy(*SOURCE_CLINIC_KEY, reason)
        .agg(*sums)
    )


def find_unlisted_vets(invoices: DataFrame, versions: DataFrame) -> DataFrame:
    """Summarize invoices for each vet ID missing from the directory, excluding blanks and placeholders."""
    invoice_date = parse_iso_date("invoice_date")
    billing_stats = invoices.groupBy("vet_id").agg(
        expr("count(DISTINCT clinic_id) AS clinic_count"),
        expr("count(*) AS invoice_count"),
        expr("sum(amount_cents) AS amount_cents"),
        F.min(invoice_date).cast("string").alias("first_date"),
        F.max(invoice_date).cast("string").alias("last_date"),
    )
    return billing_stats.filter(HAS_VET_ID_CONDITION).join(
        versions.select("vet_id").distinct(), "vet_id", "left_anti"
    )
