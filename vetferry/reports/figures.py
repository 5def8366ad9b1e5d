"""Exact counts and signed totals. Duplicate rows are included, and dates are compared as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from vetferry.functions.money import total
from vetferry.model import SOURCE_CLINIC_KEY, Batch, union_all
from vetferry.operators.subtotals import rollup_with_total
from vetferry.runtime.session import local_frame

_VOLUME_AGGS = ("count(*) AS invoice_count", "sum(amount_cents) AS amount_cents")
_DATE_RANGE_AGGS = (
    "min(invoice_date) AS earliest_date",
    "max(invoice_date) AS latest_date",
)
_COMBINED_DATE_RANGE_AGGS = (
    "min(earliest_date) AS earliest_date",
    "max(latest_date) AS latest_date",
)


def compute_input_metrics(invoices: DataFrame, **extra_counts: str) -> DataFrame:
    """Compute control totals of canonical invoices per source and clinic. Also supports streaming DataFrames.

    `missing_vet` counts only null IDs, not IDs with no match in the vet lookup. Each entry in `extra_counts` adds a
    column counting the rows that match its SQL condition.
    """
    conditions = {
        "missing_vet": "vet_id IS NULL",
        "credit_notes": "amount_cents < 0",
        **extra_counts,
    }
    count_aggs = (
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    )
    return invoices.groupBy(*SOURCE_CLINIC_KEY).agg(
        *map(expr, (*_VOLUME_AGGS, *count_aggs, *_DATE_RANGE_AGGS))
    )


def source_profile(
    invoices: DataFrame, sources: Sequence[str], **extra_counts: str
) -> DataFrame:
    """Summarize canonical invoices per source. Every source in `sources` gets a row, even if it has no invoices."""
    expected_sources = local_frame(
        invoices.sparkSession, [(name,) for name in sources], "source STRING"
    )
    return (
        union_all([compute_input_metrics(invoices, **extra_counts), expected_sources])
        .groupBy(expr("source AS feed"))
        .agg(
            total("invoice_count").alias("row_count"),
            expr("count(clinic_id) AS clinic_count"),
            *(
                total(name).alias(name)
                for name in (
                    "amount_cents",
                    "missing_vet",
                    "credit_notes",
                    *extra_counts,
                )
            ),
            *map(expr, _COMBINED_DATE_RANGE_AGGS),
        )
    )


def compute_clinic_metrics(invoices: DataFrame) -> DataFrame:
    """Compute all run metrics per source and clinic in a single scan of invoices enriched with vet names."""
    vet_aggs = (
        "count(vet_name) AS with_vet",
        "count_if(vet_name IS NULL) AS without_vet",
    )
    return invoices.groupBy(*SOURCE_CLINIC_KEY).agg(
        *map(expr, (*_VOLUME_AGGS, *vet_aggs, *_DATE_RANGE_AGGS))
    )


def coverage(clinic_metrics: DataFrame) -> DataFrame:
    """Return vet name coverage and invoice date ranges from the output of `compute_clinic_metrics`."""
    return clinic_metrics.drop("amount_cents")


def predict_coverage(invoices: DataFrame, vet_directory: DataFrame) -> DataFrame:
    """Compute the expected `coverage` of canonical invoices, pre-aggregating per vet before the join."""
    per_vet = invoices.groupBy(*SOURCE_CLINIC_KEY, "vet_id").agg(
        *map(expr, (*_VOLUME_AGGS, *_DATE_RANGE_AGGS))
    )
    return (
        per_vet.join(vet_directory, "vet_id", "left")
        .groupBy(*SOURCE_CLINIC_KEY)
        .agg(
            total("invoice_count").alias("invoice_count"),
            total("invoice_count", where="vet_name IS NOT NULL").alias("with_vet"),
            total("invoice_count", where="vet_name IS NULL").alias("without_vet"),
            *map(expr, _COMBINED_DATE_RANGE_AGGS),
        )
    )


def clinic_totals(clinic_metrics: DataFrame) -> DataFrame:
    """Sum the invoice counts and signed totals from `compute_clinic_metrics` per clinic, across sources."""
    return clinic_metrics.groupBy("clinic_id").agg(
        *(total(n).alias(n) for n in ("invoice_count", "amount_cents"))
    )


def grand_total(df: DataFrame) -> DataFrame:
    """Return the signed sum of `amount_cents` as a single row. The sum is 0 for empty input."""
    return df.agg(total("amount_cents").alias("amount_cents"))


def compute_reconciliation_totals(invoices: DataFrame) -> DataFrame:
    """Compute counts and totals per source and clinic, per source, and overall. The overall row is always present."""
    per_clinic = invoices.groupBy(*SOURCE_CLINIC_KEY).agg(*map(expr, _VOLUME_AGGS))
    return rollup_with_total(
        per_clinic,
        SOURCE_CLINIC_KEY,
        *(total(n).alias(n) for n in ("invoice_count", "amount_cents")),
    )


def compare_totals(exported: DataFrame, published: DataFrame) -> DataFrame:
    """Compare exported and published invoice counts and sums for every source and clinic in either input."""
    sides = [
        exported.selectExpr(
            *SOURCE_CLINIC_KEY, "1 AS source_rows", "amount_cents AS source_cents"
        ),
        published.selectExpr(
            *SOURCE_CLINIC_KEY, "1 AS target_rows", "amount_cents AS target_cents"
        ),
    ]
    metric_columns = ("source_rows", "source_cents", "target_rows", "target_cents")
    return (
        union_all(sides)
        .groupBy(*SOURCE_CLINIC_KEY)
        .agg(*(total(name).alias(name) for name in metric_columns))
        .selectExpr(
            "*",
            "target_cents - source_cents AS difference_cents",
            "source_rows = target_rows AND source_cents = target_cents AS matches",
        )
    )


def inventory(records: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Count rows and distinct IDs per entity and clinic. Counts are exact because estimates would hide duplicates."""
    return records.groupBy("entity", "clinic_id").agg(
        expr("count(*) AS row_count"), count_distinct(*id_columns).alias("unique_ids")
    )


def compute_table_metrics(batch: Batch) -> DataFrame:
    """Compute the row count, total amount and ID range per target table and clinic."""
    metric_aggs = (
        "count(*) AS row_count",
        "sum(amount_cents) AS amount_cents",
        "min(id) AS min_id",
        "max(id) AS max_id",
    )
    return batch.stack().groupBy("entity", "clinic_id").agg(*map(expr, metric_aggs))
