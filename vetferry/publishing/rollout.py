"""Publish clinics that meet the data quality threshold and hold back the rest."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.types import TimestampType

from vetferry.functions.money import total
from vetferry.model import BIGINT, TEXT, Batch, columns, union_all
from vetferry.operators.grouping import apply_per_key
from vetferry.operators.versions import max_per_key
from vetferry.plans.mapping import require_mappable, sample_records
from vetferry.plans.migration import Migration
from vetferry.publishing.loading import publish_migration
from vetferry.quality.findings import KeyProfile
from vetferry.runtime.workspace import materialize_small_result
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import collect_partition_values
from vetferry.sources.records import for_clinics

FINDINGS_TABLE = "findings"
LOG_TABLE = "rollout_log"
DEFAULT_MAX_ERROR_RATE = 0.02
DEFAULT_CLINICS_PER_WAVE = 64

_LOG_SCHEMA = columns(
    clinic_id=TEXT,
    input_rows=BIGINT,
    faulty_rows=BIGINT,
    status=TEXT,
    logged_at=TimestampType(),
)


def read_rollout_status(store: TargetStore) -> DataFrame:
    """Return the latest log entry for each clinic: `input_rows`, `faulty_rows` and `status`."""
    log = store.read_side_table(LOG_TABLE, _LOG_SCHEMA)
    latest = max_per_key(
        log, ["clinic_id"], ["logged_at", "input_rows", "faulty_rows", "status"]
    )
    return latest.drop("logged_at")


def roll_out(
    store: TargetStore,
    migration: Migration,
    max_fault_share: float = DEFAULT_MAX_ERROR_RATE,
    clinics_per_wave: int = DEFAULT_CLINICS_PER_WAVE,
) -> None:
    """Publish all rows of each listed clinic whose fraction of rows with findings is at most `max_fault_share`.

    Findings and decisions are persisted. A clinic is logged as 'published' only after its wave is written to all
    four tables. A rerun skips published clinics and re-evaluates the rest. Each wave scans the exports once,
    so smaller waves lose less work on interruption but require more scans.
    """
    if not 0 <= max_fault_share <= 1:
        raise ValueError(
            f"The fault limit is a share from 0 to 1, not {max_fault_share}"
        )
    if clinics_per_wave < 1:
        raise ValueError(f"A wave has at least one clinic, not {clinics_per_wave}")

    clinics = migration.clinic_list()
    records = migration.exported()
    require_mappable(records)
    sample = sample_records(records)
    findings = store.write_side_table(
        FINDINGS_TABLE, KeyProfile.of_exports(records, sample).findings()
    )
    published = read_rollout_status(store).filter("status = 'published'")
    pending = clinics.join(published, "clinic_id", "left_anti")
    decisions = materialize_small_result(
        _build_rollout_decisions(pending, records, findings, max_fault_share)
    )

    _log_decisions(store, decisions.filter("status <> 'published'"))
    approved_ids = collect_partition_values(
        decisions.filter("status = 'published'"), "clinic_id"
    )
    for start in range(0, len(approved_ids), clinics_per_wave):
        wave = approved_ids[start : start + clinics_per_wave]
        publish_migration(
            store,
            migration.for_clinics(*wave),
            Batch(*(for_clinics(df, *wave) for df in sample)),
        )
        _log_decisions(store, for_clinics(decisions, *wave))


def _count_faulty_rows_per_id(findings: DataFrame) -> DataFrame:
    # All rows sharing an ID are flagged as duplicates, so the maximum count across codes counts each row once.
    counts_by_code = findings.groupBy(*findings.columns).count()
    return counts_by_code.groupBy(*findings.drop("code").columns).agg(
        expr("max(count) AS faulty_rows")
    )


def _build_rollout_decisions(
    clinics: DataFrame, records: Batch, findings: DataFrame, max_fault_share: float
) -> DataFrame:
    metrics = [
        clinics.selectExpr("clinic_id", "true AS listed"),
        records.stack().selectExpr("clinic_id", "1L AS input_rows"),
        apply_per_key(findings, ["entity", "record_id"], _count_faulty_rows_per_id),
    ]
    # Use a decimal literal so that floating-point error cannot reject a clinic exactly at the threshold.
    status_expr = f"""CASE WHEN input_rows = 0 THEN 'empty'
                      WHEN faulty_rows <= input_rows * {Decimal(str(max_fault_share)):f} THEN 'published'
                      ELSE 'held' END AS status"""
    return (
        union_all(metrics)
        .groupBy("clinic_id")
        .agg(
            expr("bool_or(listed) AS listed"),
            *(total(c).alias(c) for c in ("input_rows", "faulty_rows")),
        )
        .filter("listed")
        .selectExpr("clinic_id", "input_rows", "faulty_rows", status_expr)
    )


def _log_decisions(store: TargetStore, decisions: DataFrame) -> None:
    store.append_to_side_table(
        LOG_TABLE, decisions.withColumn("logged_at", current_timestamp())
    )
