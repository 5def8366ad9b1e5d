"""Data quality jobs. None of them modifies a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vetferry.model import SOURCE_CLINIC_KEY, INVOICES, union_all
from vetferry.plans.migration import Migration
from vetferry.quality import acceptance, feed_rules, identity, repairs
from vetferry.quality.checksums import compute_checksums, compare_checksums
from vetferry.quality.findings import (
    KeyProfile,
    count_findings,
    map_findings_to_target_ids,
)
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import (
    ARCHIVE,
    CHARGES,
    CURRENT,
    FEED_TABLES,
    FEEDS,
    SYSTEMS,
    load_invoices,
)
from vetferry.sources.records import (
    STAGED,
    STAGED_TABLES,
    load_records,
    load_staged,
    staged_table,
)
from vetferry.sources.reexports import REEXPORTS


def batch_findings(spark: SparkSession, export_dir: str) -> DataFrame:
    """Run all primary key and referential integrity checks on the migrated tables and list every invalid row."""
    return map_findings_to_target_ids(
        KeyProfile.of_exports(
            load_records(Exports.in_folder(spark, export_dir))
        ).findings()
    )


def findings_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count findings per source, entity and code, for a go/no-go decision."""
    profile = KeyProfile.of_exports(load_records(Exports.in_folder(spark, export_dir)))
    return count_findings(profile.tally("source"))


def source_acceptance_checks(
    spark: SparkSession,
    export_dir: str,
    sources: Sequence[str] = SYSTEMS,
    strict: bool = False,
) -> DataFrame:
    """Check that each source's migration preserves invoices, dates and amounts, with unique IDs and valid references.

    All checks always run. With `strict`, the job then raises a single error listing any failures.
    """
    results = acceptance.check_sources(
        Migration(Exports.in_folder(spark, export_dir)).only(*sources)
    )
    if strict:
        acceptance.require_checks_passed(results)
    return results


def validate_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Count findings per clinic in a target store's files to detect an incomplete publish."""
    profile = KeyProfile.of_targets(
        TargetStore.existing(spark, store_root).read_batch()
    )
    return count_findings(profile.tally("clinic_id")).select(
        "entity", "clinic_id", "code", "affected_rows"
    )


def target_checksums(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute a checksum per target table and clinic so the target system can verify its import."""
    return compute_checksums(Migration(Exports.in_folder(spark, export_dir)).batch())


def verify_store(spark: SparkSession, export_dir: str, store_root: str) -> DataFrame:
    """Compare a store's contents with the current mapped exports to identify clinics to republish."""
    stored = compute_checksums(TargetStore.existing(spark, store_root).read_batch())
    return compare_checksums(target_checksums(spark, export_dir), stored)


def missing_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find exported records with a null or blank ID."""
    exports = Exports.in_folder(spark, export_dir).open(
        *FEED_TABLES, REEXPORTS.table, *STAGED_TABLES
    )
    tables = [
        (feed.table, INVOICES, feed.load(exports)) for feed in (*FEEDS, REEXPORTS)
    ]
    tables += [
        (staged_table(entity), entity, load_staged(exports, entity))
        for entity in STAGED
    ]
    return union_all(identity.find_records_without_id(*table) for table in tables)


def duplicate_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """List duplicate IDs and their total amounts, distinguishing exact duplicates from conflicting records."""
    return identity.summarize_duplicates(
        load_records(Exports.in_folder(spark, export_dir))
    )


def source_id_reuse(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report source ID reuse across clinics, with stable ID counts to confirm those records remain distinct."""
    return identity.measure_id_reuse(load_records(Exports.in_folder(spark, export_dir)))


def orphan_references(spark: SparkSession, export_dir: str) -> DataFrame:
    """List clients and invoices that are referenced but missing, so they can be requested."""
    profile = KeyProfile.of_exports(load_records(Exports.in_folder(spark, export_dir)))
    return profile.absent_parents().select(
        "entity", *SOURCE_CLINIC_KEY, "parent_id", "child_rows", "amount_cents"
    )


def orphan_repair_candidates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest likely parent records for unresolved foreign keys."""
    return repairs.suggest_parents(load_records(Exports.in_folder(spark, export_dir)))


def feed_rule_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    """List invoices with a missing or invalid date, and charges that violate system five's sign convention."""
    exports = Exports.in_folder(spark, export_dir)
    date_violations = feed_rules.find_date_violations(load_invoices(exports))
    return union_all(
        [
            date_violations,
            feed_rules.find_sign_violations(
                CHARGES.load(exports, "cents", "is_credit")
            ),
        ]
    )


def archive_overlap_check(spark: SparkSession, export_dir: str) -> DataFrame:
    """Verify that system one's archive predates its current feed and shares no invoice IDs with it."""
    exports = Exports.in_folder(spark, export_dir).open(CURRENT.table, ARCHIVE.table)
    return feed_rules.check_archive(CURRENT.load(exports), ARCHIVE.load(exports))


def invoice_number_gaps(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find gaps in invoice number sequences, which may indicate an incomplete export."""
    return feed_rules.find_number_gaps(
        load_invoices(Exports.in_folder(spark, export_dir))
    )


def invoice_date_repairs(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest ISO dates for invoices whose dates use another format."""
    return repairs.suggest_dates(load_invoices(Exports.in_folder(spark, export_dir)))
