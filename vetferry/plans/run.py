"""End-to-end migration of one source: load, map, report, validate and publish one clinic."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from vetferry.model import INVOICES, Batch, union_all
from vetferry.operators.skew import draw_sample
from vetferry.plans.mapping import (
    map_invoices,
    map_sample,
    require_mappable,
    get_required_columns,
)
from vetferry.plans.migration import Migration, Source
from vetferry.quality.findings import KeyProfile, count_findings, build_inventory
from vetferry.reports.figures import (
    compute_clinic_metrics,
    clinic_totals,
    coverage,
    grand_total,
    inventory,
    source_profile,
)
from vetferry.reports.previews import (
    DEFAULT_PREVIEW_ROWS,
    validate_preview_rows,
    preview,
    render_report,
)
from vetferry.runtime.session import run_concurrently
from vetferry.runtime.workspace import materialize_small_result, shared
from vetferry.sinks.store import TargetStore
from vetferry.sources.records import require_clinic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Reports for a run, covering all clinics. The DataFrames are materialized and remain usable after the run."""

    input_profile: DataFrame
    preview: DataFrame
    inventory: DataFrame
    vet_coverage: DataFrame
    clinic_totals: DataFrame
    grand_total: DataFrame
    findings: DataFrame | None

    def tables(self) -> dict[str, DataFrame]:
        """Return the generated reports, keyed by name."""
        return {
            field.name: df
            for field in fields(self)
            if (df := getattr(self, field.name)) is not None
        }

    def __str__(self) -> str:
        """Render the first rows of each report for logging."""
        return "\n\n".join(
            f"{name}\n{render_report(df)}" for name, df in self.tables().items()
        )

    def metrics(self) -> DataFrame:
        """Return the metrics in long format (`report, clinic_id, metric, value`) for easy storage and comparison."""

        def unpivot_metrics(
            report_name: str, df: DataFrame, *metrics: str
        ) -> DataFrame:
            keys = ["clinic_id"] if "clinic_id" in df.columns else []
            return df.unpivot(keys, list(metrics), "metric", "value").withColumn(
                "report", lit(report_name)
            )

        input_metrics = (
            "row_count",
            "clinic_count",
            "amount_cents",
            "missing_vet",
            "credit_notes",
        )
        metric_dfs = [
            unpivot_metrics("input", self.input_profile, *input_metrics),
            self.inventory.selectExpr(
                "'inventory' AS report",
                "clinic_id",
                "entity AS metric",
                "row_count AS value",
            ),
            unpivot_metrics("clinic", self.clinic_totals, "amount_cents"),
            unpivot_metrics("clinic", self.vet_coverage, "with_vet", "without_vet"),
            unpivot_metrics("total", self.grand_total, "amount_cents"),
        ]
        return union_all(metric_dfs).select("report", "clinic_id", "metric", "value")


def run_migration(
    migration: Migration,
    source: str,
    output_root: str | TargetStore | None = None,
    clinic: str | None = None,
    preview_rows: int = DEFAULT_PREVIEW_ROWS,
    validate: bool = False,
    run_id: str | None = None,
) -> RunReport:
    """Migrate one source, log and return its report, and publish `clinic` if `output_root` is set.

    Reports and validation cover all clinics of the source. Findings never block the write, but a null key column
    or amount fails the run before anything is written. Parent tables are written before child tables. Restarting
    with the same `run_id` skips completed tables. The full report is also saved to the store as tables.
    """
    migration = migration.only(source)
    validate_preview_rows(preview_rows)
    if not isinstance(validate, bool):
        raise ValueError(f"validate is True or False, not {validate!r}")
    if run_id is not None and not run_id:
        raise ValueError("A run ID must not be empty")
    if output_root is not None or clinic is not None:
        require_clinic(clinic)
    store = output_root
    if not (store is None or isinstance(store, TargetStore)):
        store = TargetStore(migration.exports.spark, output_root)

    batch = (migration.for_store() if store else migration).batch()
    with shared(batch.invoices):
        targets = batch._replace(
            invoices=batch.invoices.selectExpr(*INVOICES.schema.names)
        )
        report = _build_run_report(
            migration.source(source),
            migration.exported(),
            targets,
            preview_rows,
            validate,
        )
        log.info("Migration of %s\n\n%s", source, report)
        if store:
            run_concurrently(
                store.spark,
                lambda: _publish(store, batch, clinic, run_id),
                lambda: store.file_reports(source, report.tables()),
            )
    return report


def _publish(store: TargetStore, batch: Batch, clinic: str, run_id: str | None) -> None:
    if run_id is None:
        store.publish(batch, clinic)
    else:
        for table in store.publish_in_order(batch, clinic, run_id):
            log.info("Run %s has written %s", run_id, table)
    log.info("Published clinic %s to %s", clinic, store.root)


def _profile_and_validate_input(source: Source, exported: Batch) -> DataFrame:
    """Profile the input and check required columns for nulls. Invoices are rescanned only if profiling finds any."""
    has_null = " OR ".join(
        f"{column} IS NULL" for column in get_required_columns(INVOICES)
    )
    profile = materialize_small_result(
        source_profile(exported.invoices, [source.name], unmappable=has_null)
    )
    require_mappable(
        exported
        if profile.first().unmappable
        else exported._replace(invoices=exported.invoices.limit(0))
    )
    return profile.drop("unmappable")


def _build_run_report(
    source: Source, exported: Batch, batch: Batch, preview_rows: int, validate: bool
) -> RunReport:
    def compute_inventory_and_findings() -> tuple[DataFrame, DataFrame | None]:
        if not validate:
            return materialize_small_result(inventory(batch.stack(), ["id"])), None
        # Sample before mapping to avoid hashing every ID just to plan tasks. Cached invoices already have stable IDs.
        sample = map_sample(Batch(*map(draw_sample, exported)))._replace(
            invoices=draw_sample(batch.invoices)
        )
        key_profile = KeyProfile.of_targets(
            batch, ids_include_clinic=source.mapping is map_invoices, sample=sample
        )
        clinic_counts = materialize_small_result(key_profile.tally("clinic_id"))
        findings_by_code = count_findings(clinic_counts).groupBy("entity", "code")
        return build_inventory(clinic_counts), findings_by_code.agg(
            expr("sum(affected_rows) AS affected_rows")
        )

    # Computing the clinic metrics first populates the invoice cache for the remaining reports.
    spark = batch.invoices.sparkSession
    profile, clinic_metrics = run_concurrently(
        spark,
        lambda: _profile_and_validate_input(source, exported),
        lambda: materialize_small_result(compute_clinic_metrics(batch.invoices)),
    )
    preview_df, (inventory_df, findings) = run_concurrently(
        spark,
        lambda: materialize_small_result(preview(batch.invoices, preview_rows)),
        compute_inventory_and_findings,
    )
    return RunReport(
        input_profile=profile,
        preview=preview_df,
        inventory=inventory_df,
        vet_coverage=coverage(clinic_metrics),
        clinic_totals=clinic_totals(clinic_metrics),
        grand_total=grand_total(clinic_metrics),
        findings=findings,
    )
