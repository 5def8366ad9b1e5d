"""Deterministic, human-readable previews and samples of large results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from vetferry.functions.ids import with_stable_ids
from vetferry.model import SOURCE_CLINIC_KEY, INVOICE_KEY, INVOICES, union_all
from vetferry.operators.ranking import top_n_per_group, top_n

DEFAULT_PREVIEW_ROWS = 10
MAX_PREVIEW_ROWS = 100
SUMMARY_ROWS = 20

# Columns after the first two are only tiebreakers for duplicate IDs.
_PREVIEW_ORDER = (
    "clinic_id",
    "source_id",
    "amount_cents",
    "invoice_date",
    "client_id",
    "vet_name",
)


def validate_preview_rows(num_rows: int) -> int:
    if type(num_rows) is not int or not 0 <= num_rows <= MAX_PREVIEW_ROWS:
        raise ValueError(
            f"A preview has 0 to {MAX_PREVIEW_ROWS} rows, not {num_rows!r}"
        )
    return num_rows


def preview(invoices: DataFrame, num_rows: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """Return the first `num_rows` target invoices, ordered by clinic and source ID, with their `position`."""
    return top_n(invoices, _PREVIEW_ORDER, validate_preview_rows(num_rows))


def select_preview_candidates(invoices: DataFrame, num_rows: int) -> DataFrame:
    """Prefilter canonical invoices to preview candidates, so the rest skip enrichment and ID generation."""
    keys = ("clinic_id", "invoice_id")
    top_rows = (
        invoices.select(*keys).orderBy(*keys).take(validate_preview_rows(num_rows))
    )
    for key in keys:
        invoices = invoices.where(
            col(key).isin(list({row[key] for row in top_rows})) | isnull(key)
        )
    return invoices


def build_run_summary(
    inventory: DataFrame, coverage: DataFrame, num_rows: int = SUMMARY_ROWS
) -> DataFrame:
    """Combine the first `num_rows` rows of the inventory and coverage reports into one DataFrame."""

    def select_top_rows(
        report_name: str, metrics: DataFrame, label_column: str
    ) -> DataFrame:
        labelled = metrics.withColumnsRenamed(
            {label_column: "label", "invoice_count": "row_count"}
        )
        return top_n(labelled, ["label", "clinic_id"], num_rows).selectExpr(
            f"'{report_name}' AS report", "*"
        )

    return union_all(
        [
            select_top_rows("inventory", inventory, "entity"),
            select_top_rows("coverage", coverage, "source"),
        ]
    )


def sample_invoices(invoices: DataFrame, per_clinic: int) -> DataFrame:
    """Sample the invoices with the lowest stable IDs in each source and clinic.

    The IDs are hashes, so the sample is effectively random but reproducible across runs.
    """
    per_invoice = invoices.groupBy(*INVOICE_KEY).agg(
        expr("count(*) AS row_count"), expr("sum(amount_cents) AS amount_cents")
    )
    # Reference both aggregates to prevent column pruning, so the population count and the sample share a shuffle.
    population_expr = "count_if(row_count > 0 OR amount_cents = 0)"
    population = per_invoice.groupBy(*SOURCE_CLINIC_KEY).agg(
        expr(f"{population_expr} AS population")
    )
    invoices_with_ids = with_stable_ids(per_invoice, id=(INVOICES.kind, INVOICES.key))
    sample = top_n_per_group(invoices_with_ids, SOURCE_CLINIC_KEY, ["id"], per_clinic)
    return sample.join(population, list(SOURCE_CLINIC_KEY)).selectExpr(
        *SOURCE_CLINIC_KEY,
        "position",
        "id",
        "invoice_id AS source_id",
        "row_count",
        "amount_cents",
        "population",
    )


def render_report(report: DataFrame) -> str:
    """Render a report's first rows as text, sorted by all columns. Previews are shown in full."""
    limit = MAX_PREVIEW_ROWS if "position" in report.columns else SUMMARY_ROWS
    rows = report.orderBy(*report.columns).take(limit + 1)
    if not rows:
        return "(no rows)"
    table = pd.DataFrame(rows[:limit], columns=report.columns, dtype=object).to_string(
        index=False
    )
    return f"{table}\n(first {limit} rows)" if len(rows) > limit else table
