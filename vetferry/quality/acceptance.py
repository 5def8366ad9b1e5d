"""Six acceptance checks that a source's migration should pass before a mapping change is deployed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.functions.ids import encode_binary_id
from vetferry.model import (
    SOURCE_CLINIC_KEY,
    INVOICE_KEY,
    INVOICES,
    Batch,
    Entity,
    union_all,
)
from vetferry.operators.grouping import apply_per_key
from vetferry.plans.mapping import to_target
from vetferry.plans.migration import Migration
from vetferry.quality.findings import KeyProfile
from vetferry.runtime.session import local_frame
from vetferry.runtime.workspace import scratch_tables, materialize_small_result

# Maps each check to the input metric that serves as the baseline for its deviation.
CHECKS = {
    "invoices_kept": "invoice_rows",
    "dates_kept": "invoice_rows",
    "signed_total": "invoice_cents",
    "distinct_ids": "invoice_rows",
    "client_references": "invoice_rows",
    "payment_references": "payment_rows",
}


class AcceptanceError(RuntimeError):
    """Raised when one or more acceptance checks fail."""


def check_sources(migration: Migration) -> DataFrame:
    """Check the actual mapping output and return `source, check_name, input_value, deviation, passed`."""
    exported = migration.exported()
    invoices = migration.invoices()
    mapped = Batch(
        *(
            invoices if e is INVOICES else to_target(e, df, "source")
            for e, df in exported.items()
        )
    )
    with scratch_tables(migration.exports.spark) as scratch:
        migrated = Batch(
            *(scratch(_select_check_columns(*table)) for table in mapped.items())
        )
        return materialize_small_result(
            _run_checks(migration.source_names, exported.invoices, migrated)
        )


def _select_check_columns(entity: Entity, df: DataFrame) -> DataFrame:
    """Select the columns the checks need. Target IDs are only compared, so they are encoded as compact binary."""
    id_cols = ["id", entity.parent.key] if entity.parent else ["id"]
    detail_cols = [
        name
        for name in ("source_id", "invoice_date", "amount_cents")
        if name in entity.schema.names
    ]
    return df.select(
        *SOURCE_CLINIC_KEY,
        *(encode_binary_id(name).alias(name) for name in id_cols),
        *detail_cols,
    )


def _run_checks(sources: list[str], exported: DataFrame, migrated: Batch) -> DataFrame:
    def count_duplicate_ids(invoices: DataFrame) -> DataFrame:
        return invoices.groupBy("source", "id").agg(
            expr("count(*) - nvl2(id, 1, 0) AS distinct_ids")
        )

    key_counts = KeyProfile.of_targets(
        migrated, ids_include_clinic=True, scope=SOURCE_CLINIC_KEY
    ).tally("source")
    metrics = [
        local_frame(exported.sparkSession, zip(sources), "source STRING"),
        _compute_invoice_deltas(exported, migrated.invoices),
        apply_per_key(migrated.invoices, ["id"], count_duplicate_ids),
        key_counts.selectExpr(
            "source",
            "orphaned_invoices AS client_references",
            "orphaned_payments AS payment_references",
            "if(owner = 'payments', row_count, 0) AS payment_rows",
        ),
    ]
    sum_exprs = (
        expr(f"nvl(sum({name}), 0) AS {name}")
        for name in dict.fromkeys([*CHECKS, *CHECKS.values()])
    )
    stack_args = ", ".join(
        f"'{check}', {baseline}, {check}, {check} = 0"
        for check, baseline in CHECKS.items()
    )
    per_source = union_all(metrics).groupBy("source").agg(*sum_exprs)
    return per_source.selectExpr(
        "source",
        f"stack({len(CHECKS)}, {stack_args}) AS (check_name, input_value, deviation, passed)",
    )


def require_checks_passed(results: DataFrame) -> None:
    """Raise one `AcceptanceError` listing any failed checks. Collecting is safe: there are six rows per source."""
    failures = sorted(
        results.filter("NOT passed")
        .select("source", "check_name", "deviation")
        .collect()
    )
    if failures:
        raise AcceptanceError(
            "; ".join(
                f"{source} fails {check} by {deviation}"
                for source, check, deviation in failures
            )
        )


def _compute_invoice_deltas(exported: DataFrame, migrated: DataFrame) -> DataFrame:
    """Compute row count and amount deltas per invoice ID. A signed union handles duplicate IDs without a join."""
    signed_dfs = [
        exported.selectExpr(*INVOICE_KEY, "invoice_date", "amount_cents", "-1 AS side"),
        migrated.selectExpr(
            *SOURCE_CLINIC_KEY,
            "source_id AS invoice_id",
            "invoice_date",
            "amount_cents",
            "1 AS side",
        ),
    ]
    per_date_aggs = (
        "sum(side) AS surplus",
        "count_if(side < 0) AS invoice_rows",
        "sum(if(side < 0, amount_cents, 0)) AS invoice_cents",
        "sum(side * amount_cents) AS signed_total",
    )
    per_id_aggs = (
        "abs(sum(surplus)) AS invoices_kept",
        "sum(abs(surplus)) AS dates_kept",
        *(
            f"sum({name}) AS {name}"
            for name in ("invoice_rows", "invoice_cents", "signed_total")
        ),
    )

    def aggregate_deltas(df: DataFrame) -> DataFrame:
        deltas_by_date = df.groupBy(*INVOICE_KEY, "invoice_date").agg(
            *map(expr, per_date_aggs)
        )
        return deltas_by_date.groupBy(*INVOICE_KEY).agg(*map(expr, per_id_aggs))

    return apply_per_key(union_all(signed_dfs), INVOICE_KEY, aggregate_deltas)
