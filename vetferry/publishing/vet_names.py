"""Propagate vet directory changes to published invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vetferry.model import BIGINT, INVOICES, TEXT, columns
from vetferry.operators.joins import lookup_join
from vetferry.operators.multisets import except_all
from vetferry.runtime.workspace import scratch_tables
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import PartitionedTable, collect_partition_values
from vetferry.vets.directory import get_active_vets

LOG_TABLE = "vet_name_changes"

_INVOICE_COLUMN_TYPES = dict(
    id=TEXT,
    source=TEXT,
    clinic_id=TEXT,
    source_id=TEXT,
    amount_cents=BIGINT,
    invoice_date=TEXT,
)
_LOG_SCHEMA = columns(
    **_INVOICE_COLUMN_TYPES, old_vet_name=TEXT, new_vet_name=TEXT, refresh=BIGINT
)


def _get_log_table(store: TargetStore) -> PartitionedTable:
    return PartitionedTable(
        store.spark, f"{store.root}/{LOG_TABLE}", _LOG_SCHEMA, "refresh"
    )


def read_name_changes(store: TargetStore) -> DataFrame:
    """Return the invoice change log, with the old and new vet names and the `refresh` number."""
    return _get_log_table(store).read()


def refresh_vet_names(store: TargetStore, vet_versions: DataFrame) -> None:
    """Update stored invoices with current vet names and log each change. Only affected clinics are rewritten.

    No invoice export is needed because each row stores the vet ID used for its name lookup. Rows from a custom source
    mapping lack that ID and keep their names. Changes are logged before being applied and are not re-logged on retry.
    """
    table = store.table(INVOICES)
    table.recover()
    with scratch_tables(store.spark) as scratch:
        active_vets = scratch(
            get_active_vets(vet_versions).withColumnRenamed("vet_name", "listed_name")
        )

        def with_current_vet_names(stored: DataFrame) -> DataFrame:
            joined = lookup_join(
                stored.withColumn("vet_id", col("named_after.vet_id")),
                active_vets,
                ["vet_id"],
            )
            current_name = expr("if(named_after IS NULL, vet_name, listed_name)")
            return joined.withColumns(
                {"old_vet_name": col("vet_name"), "vet_name": current_name}
            )

        changed_rows = with_current_vet_names(table.read()).filter(
            "NOT old_vet_name <=> vet_name"
        )
        changes = scratch(
            changed_rows.selectExpr(
                *_INVOICE_COLUMN_TYPES, "old_vet_name", "vet_name AS new_vet_name"
            )
        )
        if clinic_ids := collect_partition_values(changes, "clinic_id"):
            _append_to_log(store, changes)
            table.rewrite(clinic_ids, with_current_vet_names)


def _append_to_log(store: TargetStore, changes: DataFrame) -> None:
    change_log = read_name_changes(store)
    (last_refresh,) = change_log.selectExpr("nvl(max(refresh), 0)").first()
    if last_refresh:
        changes = except_all(
            changes, change_log.filter(col("refresh") == last_refresh).drop("refresh")
        )
    _get_log_table(store).replace_partition(
        last_refresh + 1, changes.selectExpr("*", f"{last_refresh + 1}L AS refresh")
    )
