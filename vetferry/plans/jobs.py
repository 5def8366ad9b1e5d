"""Jobs that map exports to the target model, from single tables to end-to-end migrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vetferry.model import CLIENTS, PAYMENTS, PETS
from vetferry.plans.mapping import map_invoices_as_of_date
from vetferry.plans.migration import Migration
from vetferry.plans.order_desk import ORDER_DESK
from vetferry.plans.run import run_migration
from vetferry.quality.identity import build_crosswalk
from vetferry.reports.previews import DEFAULT_PREVIEW_ROWS
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import (
    SYSTEM_FIVE,
    SYSTEM_FOUR,
    SYSTEM_ONE,
    SYSTEM_THREE,
    SYSTEM_TWO,
)
from vetferry.sources.records import load_records


def migrate_source(
    spark: SparkSession,
    export_dir: str,
    source: str,
    output_root: str | None = None,
    clinic: str = "central",
    preview_rows: int = DEFAULT_PREVIEW_ROWS,
    validate: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Migrate one source end to end, publish one clinic, and return the records stored in the four target tables.

    Reports cover all clinics and are saved to the store. Pass the same `run_id` to resume an interrupted run.
    """
    store = TargetStore(spark, output_root)
    migration = Migration(Exports.in_folder(spark, export_dir))
    run_migration(migration, source, store.root, clinic, preview_rows, validate, run_id)
    return store.read_records()


def migrate_system_one(spark: SparkSession, export_dir: str, **options) -> DataFrame:
    """Migrate system one, including its current and archived invoices."""
    return migrate_source(spark, export_dir, SYSTEM_ONE, **options)


def migrate_system_two(spark: SparkSession, export_dir: str, **options) -> DataFrame:
    """Migrate system two, which exports amounts as decimals in major currency units."""
    return migrate_source(spark, export_dir, SYSTEM_TWO, **options)


def migrate_system_three(spark: SparkSession, export_dir: str, **options) -> DataFrame:
    """Migrate system three, which exports a ledger with its own column names."""
    return migrate_source(spark, export_dir, SYSTEM_THREE, **options)


def migrate_system_four(spark: SparkSession, export_dir: str, **options) -> DataFrame:
    """Migrate system four, which exports nested documents."""
    return migrate_source(spark, export_dir, SYSTEM_FOUR, **options)


def migrate_system_five(spark: SparkSession, export_dir: str, **options) -> DataFrame:
    """Migrate system five, which exports charges with a credit flag."""
    return migrate_source(spark, export_dir, SYSTEM_FIVE, **options)


def dry_run_reports(
    spark: SparkSession, export_dir: str, source: str = SYSTEM_ONE
) -> DataFrame:
    """Run a migration without publishing and return its input, inventory, coverage and amount metrics."""
    return run_migration(
        Migration(Exports.in_folder(spark, export_dir)), source, preview_rows=0
    ).metrics()


def validated_run(
    spark: SparkSession,
    export_dir: str,
    source: str = SYSTEM_THREE,
    output_root: str | None = None,
    clinic: str = "central",
) -> DataFrame:
    """Validate all clinics, publish one regardless of findings, and return finding and published row counts."""
    store = TargetStore(spark, output_root)
    migration = Migration(Exports.in_folder(spark, export_dir))
    findings = run_migration(
        migration, source, store.root, clinic, validate=True
    ).findings
    published_counts = store.read_batch().stack().groupBy("entity").count()
    return findings.join(published_counts, "entity", "left").select(
        *findings.columns, expr("nvl(count, 0) AS published_rows")
    )


def migrate_custom_source(spark: SparkSession, export_dir: str) -> DataFrame:
    """Register the order desk as a sixth source and apply the standard mapping to its invoices."""
    migration = Migration(Exports.in_folder(spark, export_dir)).with_source(ORDER_DESK)
    return migration.only(ORDER_DESK.name).invoices()


def migrate_with_own_mapping(
    spark: SparkSession, export_dir: str, source: str = SYSTEM_ONE
) -> DataFrame:
    """Map all invoices, resolving vet names as of the invoice date for the given source."""
    migration = Migration(Exports.in_folder(spark, export_dir))
    return migration.with_mapping(source, map_invoices_as_of_date).invoices()


def target_clients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return clients from all sources in the target model, for writing to a custom sink."""
    return Migration(Exports.in_folder(spark, export_dir)).table(CLIENTS)


def target_pets(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return pets from all sources in the target model, referencing their owners by stable ID."""
    return Migration(Exports.in_folder(spark, export_dir)).table(PETS)


def target_invoices(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return invoices from all sources in the target model, with current vet names."""
    return Migration(Exports.in_folder(spark, export_dir)).invoices()


def target_payments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return payments from all sources in the target model, referencing their invoices by stable ID."""
    return Migration(Exports.in_folder(spark, export_dir)).table(PAYMENTS)


def stable_id_crosswalk(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the stable ID of every exported record so that other systems can translate source IDs."""
    return build_crosswalk(load_records(Exports.in_folder(spark, export_dir))).drop(
        "entity"
    )
