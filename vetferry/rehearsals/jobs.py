"""Dry-run jobs.

Each job creates a new store in the shared workspace, applies operations from `vetferry.publishing` to it, and
reads back the result. None of them can modify a live store.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from vetferry.model import INVOICES, PAYMENTS
from vetferry.plans.mapping import LOOKUP_TABLES
from vetferry.plans.migration import Migration
from vetferry.publishing import updates
from vetferry.publishing.jobs import publish_all_sources
from vetferry.publishing.loading import publish_exported, publish_migration
from vetferry.reports.figures import compare_totals, compute_table_metrics
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import (
    ARCHIVE,
    CURRENT,
    FEED_TABLES,
    SYSTEM_FOUR,
    SYSTEM_ONE,
    SYSTEM_TWO,
    SYSTEMS,
    get_feeds,
    load_invoices,
)
from vetferry.sources.records import require_clinic
from vetferry.sources.reexports import REEXPORTS

# Clinic IDs that are edge cases for partition directory names. A second source then overwrites two of them.
_PARTITION_WRITES = (
    (SYSTEM_ONE, ("central", "0042", "42", "east/2", "mobile unit", "er:night")),
    (SYSTEM_TWO, ("0042", "42")),
)


def _create_store_with_current_invoices(exports: Exports) -> TargetStore:
    store = TargetStore(exports.spark)
    publish_exported(store, INVOICES, CURRENT.load(exports), exports)
    return store


def overwrite_clinic_partitions(
    spark: SparkSession,
    export_dir: str,
    writes: Sequence[tuple[str, Sequence[str]]] = _PARTITION_WRITES,
) -> DataFrame:
    """Write payments for each source and clinic in turn, overwriting only that clinic's partition."""
    migration = Migration(Exports.in_folder(spark, export_dir))
    store = TargetStore(spark)
    for source, clinics in writes:
        payments = migration.only(source).table(PAYMENTS)
        for clinic in clinics:
            store.publish_table(PAYMENTS, payments, clinic)
    return store.read(PAYMENTS)


def resume_interrupted_publish(
    spark: SparkSession, export_dir: str, clinic: str = "central"
) -> DataFrame:
    """Cut a clinic over from system two to system four, interrupt the publish after two tables, and resume it."""
    migration = Migration(Exports.in_folder(spark, export_dir))
    store = TargetStore(spark)
    cutover_batch = migration.only(SYSTEM_FOUR).for_clinics(clinic).batch()
    list(store.publish_in_order(migration.only(SYSTEM_TWO).batch(), None, "first load"))

    with closing(
        store.publish_in_order(cutover_batch, clinic, "takeover")
    ) as first_attempt:
        list(islice(first_attempt, 2))
    list(
        TargetStore(spark, store.root).publish_in_order(
            cutover_batch, clinic, "takeover"
        )
    )
    return compute_table_metrics(store.read_batch())


def withdraw_clinic(
    spark: SparkSession, export_dir: str, clinic: str = "east/2"
) -> DataFrame:
    """Publish system one, withdraw a clinic twice to simulate a retry, and summarize the remaining rows."""
    require_clinic(clinic)
    store = TargetStore(spark)
    publish_migration(
        store, Migration(Exports.in_folder(spark, export_dir)).only(SYSTEM_ONE)
    )
    store.withdraw(clinic)
    store.withdraw(clinic)
    return compute_table_metrics(store.read_batch()).drop("min_id", "max_id")


def republish_clinic(
    spark: SparkSession, export_dir: str, clinic: str = "central"
) -> DataFrame:
    """Publish system one's current invoices, then republish one clinic from its latest valid export."""
    require_clinic(clinic)
    exports = Exports.in_folder(spark, export_dir).open(
        CURRENT.table, REEXPORTS.table, *LOOKUP_TABLES
    )
    store = _create_store_with_current_invoices(exports)
    updates.republish_from_latest_exports(store, exports, clinic)
    return store.read(INVOICES)


def refresh_consolidated_store(spark: SparkSession, export_dir: str) -> DataFrame:
    """Consolidate all sources, then refresh system one while preserving its archive and all other systems."""
    store = TargetStore(spark)
    publish_all_sources(spark, export_dir, store.root)
    updates.republish_from_latest_exports(store, Exports.in_folder(spark, export_dir))
    return store.read(INVOICES)


def backfill_archive(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish system one's current invoices, then backfill its archive twice to simulate a retry."""
    exports = Exports.in_folder(spark, export_dir).open(
        CURRENT.table, ARCHIVE.table, *LOOKUP_TABLES
    )
    store = _create_store_with_current_invoices(exports)
    updates.add_archive(store, exports)
    updates.add_archive(store, exports)
    return store.read(INVOICES)


def upsert_reexported_invoices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish system one's current invoices, then upsert corrected and new invoices without deleting any."""
    exports = Exports.in_folder(spark, export_dir).open(
        CURRENT.table, REEXPORTS.table, *LOOKUP_TABLES
    )
    store = _create_store_with_current_invoices(exports)
    updates.merge_reexports(store, exports)
    return store.read_invoice_origins()


def source_target_reconciliation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Publish the sources sequentially and reconcile totals to detect rows overwritten by a later source."""
    exports = Exports.in_folder(spark, export_dir).open(*FEED_TABLES, *LOOKUP_TABLES)
    store = TargetStore(spark)
    for source in SYSTEMS:
        publish_exported(
            store, INVOICES, load_invoices(exports, get_feeds(source)), exports
        )
    return compare_totals(load_invoices(exports), store.read(INVOICES))
