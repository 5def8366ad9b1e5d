"""Vet directory and invoice enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetferry.sources.exports import Exports
from vetferry.sources.feeds import FEED_TABLES, load_invoices
from vetferry.vets.directory import get_active_vets, summarize_versions
from vetferry.vets.enrichment import (
    with_vet_and_clinic_names,
    summarize_vet_coverage_by_reason,
    find_unlisted_vets,
)
from vetferry.vets.history import build_validity_periods


def latest_vet_versions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Deduplicate the vet export to each vet's latest version and flag ties between conflicting versions."""
    return summarize_versions(
        Exports.in_folder(spark, export_dir).table("vet_versions")
    )


def active_vet_directory(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the directory of active vets used to look up vet names for invoices."""
    return get_active_vets(Exports.in_folder(spark, export_dir).table("vet_versions"))


def vet_history_periods(spark: SparkSession, export_dir: str) -> DataFrame:
    """Convert vet versions into validity periods for looking up vet names on historical invoices."""
    return build_validity_periods(
        Exports.in_folder(spark, export_dir).table("vet_versions")
    )


def enrich_invoices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Add the current vet name and the clinic name to every invoice."""
    exports = Exports.in_folder(spark, export_dir).open(
        *FEED_TABLES, "vet_versions", "clinics"
    )
    return with_vet_and_clinic_names(
        load_invoices(exports), exports.table("vet_versions"), exports.table("clinics")
    )


def vet_gap_reasons(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report why invoices have no vet name, with the invoice count and total amount for each reason."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, "vet_versions")
    return summarize_vet_coverage_by_reason(
        load_invoices(exports), exports.table("vet_versions")
    )


def unlisted_vets(spark: SparkSession, export_dir: str) -> DataFrame:
    """List vets, such as locums, who appear on invoices but not in the directory, so that they can be added."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, "vet_versions")
    return find_unlisted_vets(load_invoices(exports), exports.table("vet_versions"))
