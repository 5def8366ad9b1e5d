"""Jobs that run a streaming query over all available files and return its output table.

Rerunning a job with the same `output_root` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetferry.model import INVOICES
from vetferry.plans.mapping import LOOKUP_TABLES
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports
from vetferry.streaming import invoices, payments, reexports, vets
from vetferry.streaming.arrivals import LandingZone


def stream_migrate_invoices(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Migrate system one's invoice files as they land, appending each row exactly once."""
    store = TargetStore(spark, output_root)
    exports = Exports.in_folder(spark, export_dir)
    invoices.start_invoice_migration(
        LandingZone(spark, export_dir), exports, store
    ).awaitTermination()
    return store.read(INVOICES)


def stream_clinic_totals(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain control totals per source and clinic as exports arrive from all systems."""
    store = TargetStore(spark, output_root)
    invoices.start_clinic_totals(
        LandingZone(spark, export_dir), store
    ).awaitTermination()
    return invoices.read_clinic_totals(store)


def stream_vet_directory(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Maintain the directory of active vets from versions that arrive out of order."""
    store = TargetStore(spark, output_root)
    vets.start_vet_directory(LandingZone(spark, export_dir), store).awaitTermination()
    return vets.read_vet_directory(store)


def stream_republish_exports(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Republish each clinic as its re-exports arrive, skipping stale or invalid ones."""
    store = TargetStore(spark, output_root)
    exports = Exports.in_folder(spark, export_dir).open(*LOOKUP_TABLES)
    reexports.start_republishing(
        LandingZone(spark, export_dir), exports, store
    ).awaitTermination()
    return store.read_invoice_origins()


def stream_duplicate_payments(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Flag duplicate payment IDs, regardless of how far apart they arrive."""
    store = TargetStore(spark, output_root)
    payments.start_duplicate_payments(
        LandingZone(spark, export_dir), store
    ).awaitTermination()
    return payments.read_duplicate_payments(store)


def stream_unresolved_payments(
    spark: SparkSession, export_dir: str, output_root: str | None = None
) -> DataFrame:
    """Track system two's payments that have no matching invoice yet, while streaming both exports."""
    store = TargetStore(spark, output_root)
    payments.start_waiting_payments(
        LandingZone(spark, export_dir), store
    ).awaitTermination()
    return payments.read_waiting_payments(store)
