"""Publishing jobs.

Jobs that populate a store take an `output_root`, which defaults to a new directory in the shared workspace. Jobs
that maintain an existing store take its `store_root`. Both kinds are safe to rerun after an interruption.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vetferry.model import INVOICES, PAYMENTS, Batch, union_all
from vetferry.plans.mapping import (
    LOOKUP_TABLES,
    resolve_vet_names,
    require_mappable,
    to_target,
)
from vetferry.plans.migration import Migration
from vetferry.publishing import cleanup, impact, merging, rollout, updates, vet_names
from vetferry.publishing.loading import publish_records, publish_standalone
from vetferry.reports.figures import (
    compare_totals,
    compute_reconciliation_totals,
    compute_table_metrics,
)
from vetferry.runtime.workspace import create_temp_dir
from vetferry.sinks.audit import DEFAULT_FILE_COUNT, write_snapshot
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import (
    ARCHIVE,
    CURRENT,
    FEED_TABLES,
    FEEDS,
    SYSTEM_ONE,
    load_invoices,
    load_marked_invoices,
)
from vetferry.sources.records import (
    STAGED_TABLES,
    for_clinics,
    load_records,
    load_staged,
    require_clinic,
    staged_table,
)
from vetferry.sources.reexports import REEXPORTS, load_reexports


def _load_all_sources(spark: SparkSession, export_dir: str) -> tuple[Batch, Exports]:
    """Return records from all sources with the origin columns a store needs, plus the schema-validated exports."""
    exports = Exports.in_folder(spark, export_dir).check(
        *FEED_TABLES, *STAGED_TABLES, *LOOKUP_TABLES
    )
    return load_records(exports, load_marked_invoices), exports


def publish_all_sources(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Consolidate all five sources into one store. They are written together so that none overwrites another."""
    store, (records, exports) = TargetStore(spark, output_root), _load_all_sources(
        spark, export_dir
    )
    require_mappable(records)
    publish_records(store, records, exports)
    return store.read_records()


def publish_merged_clients(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Consolidate all sources, merging clients within a clinic that match on both client name and a pet name."""
    store, (records, exports) = TargetStore(spark, output_root), _load_all_sources(
        spark, export_dir
    )
    require_mappable(records)
    merging.publish_merged(store, records, exports)
    parent_id_sql = "coalesce(client_id, invoice_id) AS parent_id"
    return store.read_records().selectExpr(
        "entity", "id", "clinic_id", parent_id_sql, "amount_cents"
    )


def migrate_standalone(
    spark: SparkSession, export_dir: str, source: str, output_root: str | None = None
) -> DataFrame:
    """Publish all clinics of one system from its standalone exports, which have no source column."""
    store = TargetStore(spark, output_root)
    publish_standalone(store, Exports.in_folder(spark, export_dir), source)
    return store.read_records()


def gated_rollout(
    spark: SparkSession,
    export_dir: str,
    output_root: str | None = None,
    max_error_rate: float = rollout.DEFAULT_MAX_ERROR_RATE,
    clinics_per_wave: int = rollout.DEFAULT_CLINICS_PER_WAVE,
) -> DataFrame:
    """Publish clinics within the error rate threshold, and return each clinic's status and published row count."""
    store = TargetStore(spark, output_root)
    rollout.roll_out(
        store,
        Migration(Exports.in_folder(spark, export_dir)),
        max_error_rate,
        clinics_per_wave,
    )
    status = rollout.read_rollout_status(store)
    published_counts = store.read_batch().stack().groupBy("clinic_id").count()
    return status.join(published_counts, "clinic_id", "left").selectExpr(
        *status.columns, "nvl(count, 0) AS published_rows"
    )


def audit_snapshot(
    spark: SparkSession,
    export_dir: str,
    path: str | None = None,
    file_count: int = DEFAULT_FILE_COUNT,
) -> DataFrame:
    """Write an immutable snapshot of all migrated invoices to a new directory, in evenly sized files."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, *LOOKUP_TABLES)
    snapshot_dir = create_temp_dir(spark, "audit").path if path is None else path
    invoices = load_invoices(exports)
    enriched_df = resolve_vet_names(invoices, exports)
    return write_snapshot(
        enriched_df,
        snapshot_dir,
        file_count,
        finish=partial(to_target, INVOICES),
        no_larger_than=invoices,
    )


def republish_in_store(
    spark: SparkSession, export_dir: str, store_root: str, clinic: str
) -> DataFrame:
    """Replace a clinic's current system one invoices with its latest valid export, and return its new totals."""
    store = TargetStore.existing(spark, store_root)
    updates.republish_from_latest_exports(
        store, Exports.in_folder(spark, export_dir), require_clinic(clinic)
    )
    return compute_reconciliation_totals(for_clinics(store.read(INVOICES), clinic))


def refresh_store(spark: SparkSession, export_dir: str, store_root: str) -> DataFrame:
    """Refresh system one invoices for every clinic with a valid re-export, and return the new totals."""
    store = TargetStore.existing(spark, store_root)
    updates.republish_from_latest_exports(store, Exports.in_folder(spark, export_dir))
    return compute_reconciliation_totals(store.read(INVOICES))


def rename_vets_in_store(
    spark: SparkSession, export_dir: str, store_root: str
) -> DataFrame:
    """Update vet names on published invoices from the current vet directory, and return the full change log."""
    store = TargetStore.existing(spark, store_root)
    vet_names.refresh_vet_names(
        store, Exports.in_folder(spark, export_dir).table("vet_versions")
    )
    return vet_names.read_name_changes(store)


def merge_into_store(
    spark: SparkSession, export_dir: str, store_root: str
) -> DataFrame:
    """Upsert corrected and new invoices into the published table, and return its new totals."""
    store = TargetStore.existing(spark, store_root)
    updates.merge_reexports(store, Exports.in_folder(spark, export_dir))
    return compute_reconciliation_totals(store.read(INVOICES))


def backfill_store(spark: SparkSession, export_dir: str, store_root: str) -> DataFrame:
    """Backfill system one's archived invoices into the published table, and return its new totals."""
    store = TargetStore.existing(spark, store_root)
    updates.add_archive(store, Exports.in_folder(spark, export_dir))
    return compute_reconciliation_totals(store.read(INVOICES))


def withdraw_from_store(spark: SparkSession, store_root: str, clinic: str) -> DataFrame:
    """Roll back one clinic's migration, and return table metrics for the remaining data."""
    store = TargetStore.existing(spark, store_root)
    store.withdraw(clinic)
    return compute_table_metrics(store.read_batch()).drop("min_id", "max_id")


def reconcile_store(spark: SparkSession, export_dir: str, store_root: str) -> DataFrame:
    """Reconcile invoice counts and amounts between the exports and the store."""
    published_invoices = TargetStore.existing(spark, store_root).read(INVOICES)
    return compare_totals(
        load_invoices(Exports.in_folder(spark, export_dir)), published_invoices
    )


def quarantine_unmappable_rows(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Quarantine and return re-exported rows with nulls in required columns, and publish the rest."""
    exports = Exports.in_folder(spark, export_dir).check(
        REEXPORTS.table, *LOOKUP_TABLES
    )
    return cleanup.map_or_quarantine_reexports(
        TargetStore(spark, output_root), exports
    ).drop("source")


def quarantine_orphans(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the records whose foreign keys resolve, and return the quarantined orphans."""
    return cleanup.publish_without_orphans(
        TargetStore(spark, output_root), *_load_all_sources(spark, export_dir)
    )


def deduplicate_invoices(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return one invoice per ID with the amount dropped as duplicates, and write discarded rows to a side table."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES)
    store = TargetStore(spark, output_root)
    invoices = union_all(
        feed.load(exports, f"{feed is not ARCHIVE} AS is_current") for feed in FEEDS
    )
    deduplicated_df, discarded_df = cleanup.deduplicate(invoices)
    store.write_side_table(cleanup.DISCARDED_TABLE, discarded_df)
    return deduplicated_df


def rerun_diff(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the invoices that a rerun from the latest exports would add, remove or change."""
    exports = Exports.in_folder(spark, export_dir).open(CURRENT.table, REEXPORTS.table)
    return impact.diff_latest_exports(CURRENT.load(exports), load_reexports(exports))


def rerun_payment_impact(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the payments that would be orphaned or resolved by a rerun from re-exports."""
    exports = Exports.in_folder(spark, export_dir)
    exports.open(CURRENT.table, ARCHIVE.table, REEXPORTS.table, staged_table(PAYMENTS))
    return impact.find_payments_affected_by_rerun(
        CURRENT.load(exports),
        ARCHIVE.load(exports),
        load_reexports(exports),
        load_staged(exports, PAYMENTS, [SYSTEM_ONE]),
    )
