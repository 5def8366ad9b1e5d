"""Reporting jobs. None of them modifies a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetferry.model import INVOICES, PAYMENTS, union_all
from vetferry.plans.mapping import LOOKUP_TABLES, map_invoices
from vetferry.plans.migration import Migration
from vetferry.reports import estimates, figures, previews, profiling
from vetferry.runtime.session import run_concurrently
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import (
    FEED_TABLES,
    FEEDS,
    SYSTEM_FIVE,
    SYSTEM_ONE,
    SYSTEMS,
    load_invoices,
)
from vetferry.sources.records import (
    STAGED,
    STAGED_TABLES,
    load_records,
    load_staged,
    staged_table,
    with_common_keys,
)
from vetferry.vets.directory import get_active_vets

# Within an entity and clinic, these columns determine the target ID and are much cheaper to shuffle.
_EXPORTED_IDENTITY = ("source", "source_id")


def source_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile each source's invoices: row count, total amount, missing vets, credit notes and date range."""
    return figures.source_profile(
        load_invoices(Exports.in_folder(spark, export_dir)), SYSTEMS
    )


def clinic_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute exact invoice counts and signed totals per clinic, per source and overall."""
    return figures.compute_reconciliation_totals(
        load_invoices(Exports.in_folder(spark, export_dir))
    )


def entity_inventory(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count rows and distinct target IDs per entity and clinic."""
    records = load_records(Exports.in_folder(spark, export_dir))
    return figures.inventory(records.stack(with_common_keys), _EXPORTED_IDENTITY)


def vet_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report vet name coverage and the invoice date range per source and clinic."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, "vet_versions")
    return figures.predict_coverage(
        load_invoices(exports), get_active_vets(exports.table("vet_versions"))
    )


def invoice_preview(
    spark: SparkSession,
    export_dir: str,
    rows: int = previews.DEFAULT_PREVIEW_ROWS,
    source: str = SYSTEM_ONE,
) -> DataFrame:
    """Return a source's first `rows` migrated invoices in a deterministic order."""
    previews.validate_preview_rows(rows)
    exports = Exports.in_folder(spark, export_dir)
    migration = Migration(exports).only(source)
    exports.open(*migration.source(source).tables, *LOOKUP_TABLES)
    candidates = previews.select_preview_candidates(migration.exported_invoices(), rows)
    return previews.preview(map_invoices(candidates, exports), rows)


def ordered_summary(
    spark: SparkSession, export_dir: str, source: str = SYSTEM_FIVE
) -> DataFrame:
    """Summarize a source with its first 20 inventory rows and first 20 coverage rows."""
    exports = Exports.in_folder(spark, export_dir)
    records = Migration(exports).only(source).exported()
    return previews.build_run_summary(
        figures.inventory(records.stack(with_common_keys), _EXPORTED_IDENTITY),
        figures.predict_coverage(
            records.invoices, get_active_vets(exports.table("vet_versions"))
        ),
    )


def audit_sample(
    spark: SparkSession, export_dir: str, per_clinic: int = 5
) -> DataFrame:
    """Return a deterministic sample of invoices from every source and clinic for manual review."""
    return previews.sample_invoices(
        load_invoices(Exports.in_folder(spark, export_dir)), per_clinic
    )


def column_profile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile the string columns of every export for nulls, blanks, cardinality and length."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, *STAGED_TABLES)
    tables = {feed.table: feed.load(exports) for feed in FEEDS}
    tables |= {staged_table(entity): load_staged(exports, entity) for entity in STAGED}
    return profiling.profile_text_columns(
        {name: df.drop("source") for name, df in tables.items()}
    )


def key_skew_profile(spark: SparkSession, export_dir: str, top: int = 5) -> DataFrame:
    """Measure key skew as the share of each source's invoices held by its most frequent clinic and vet IDs."""
    invoices = load_invoices(Exports.in_folder(spark, export_dir))
    return profiling.profile_key_skew(invoices, ["clinic_id", "vet_id"], top)


def approx_billed_clients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate how many distinct clients each clinic billed per year and overall."""
    return estimates.estimate_billed_clients(
        load_invoices(Exports.in_folder(spark, export_dir))
    )


def approx_amount_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compare amount distributions across sources and clinics to detect unit or sign errors."""
    return estimates.estimate_amount_quantiles(
        load_invoices(Exports.in_folder(spark, export_dir))
    )


def approx_hot_references(
    spark: SparkSession, export_dir: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys: catch-all clients and invoices referenced by a large share of invoices or payments."""
    exports = Exports.in_folder(spark, export_dir).open(
        *FEED_TABLES, staged_table(PAYMENTS)
    )
    hot_references = run_concurrently(
        spark,
        lambda: estimates.find_hot_references(INVOICES, load_invoices(exports), share),
        lambda: estimates.find_hot_references(
            PAYMENTS, load_staged(exports, PAYMENTS), share
        ),
    )
    return union_all(hot_references)
