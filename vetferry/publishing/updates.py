"""Update invoices in a published store. All operations are idempotent."""

from __future__ import annotations

from datetime import datetime

from vetferry.model import SOURCE_CLINIC_KEY, INVOICE_KEY, INVOICES, union_all
from vetferry.operators.multisets import except_all
from vetferry.operators.versions import max_per_key
from vetferry.plans.mapping import (
    map_invoices_for_store,
    resolve_vet_names_for_store,
    to_target,
)
from vetferry.runtime.workspace import (
    materialize,
    materialize_small_result,
    temporary_table,
)
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import cluster_for_writing, collect_partition_values
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import ARCHIVE, SYSTEM_ONE, load_marked_invoices
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.sources.records import for_clinics
from vetferry.sources.reexports import (
    load_reexports,
    get_latest_valid_exports,
    filter_by_exports,
    split_unmappable,
    count_rows_per_export,
)

UNMAPPABLE_TABLE = "unmappable_invoices"

# The latest export takes precedence. The other columns are tie-breakers that make the merge deterministic.
_CORRECTION_ORDER = (
    "exported_at",
    "amount_cents",
    "invoice_date",
    "client_id",
    "vet_id",
)


def republish_from_latest_exports(
    store: TargetStore, exports: Exports, clinic_id: str | None = None
) -> dict[str, datetime]:
    """Replace system one's current invoices with the latest valid export, for all clinics or only `clinic_id`.

    Archived invoices and those from other systems are preserved. Invalid exports are skipped entirely, and clinics
    without a valid export are unchanged. Returns the export timestamp for each republished clinic.
    """
    reexports = (
        load_reexports(exports)
        if clinic_id is None
        else for_clinics(load_reexports(exports), clinic_id)
    )
    latest_exports = materialize_small_result(
        get_latest_valid_exports(count_rows_per_export(reexports))
    )
    latest_rows = filter_by_exports(reexports, latest_exports)
    # Stored rows are already clustered by clinic. Cluster incoming rows before adding the wide ID columns.
    incoming = to_target(
        INVOICES,
        cluster_for_writing(
            resolve_vet_names_for_store(latest_rows, exports), "clinic_id", reexports
        ),
    )
    retain_filter = f"source <> '{SYSTEM_ONE}' OR archived_as IS NOT NULL"
    clinic_ids = collect_partition_values(latest_exports, "clinic_id")
    store.table(INVOICES).rewrite(
        clinic_ids,
        lambda stored: union_all([stored.filter(retain_filter), incoming]),
        clustered=True,
    )
    return dict(latest_exports.take(len(clinic_ids)))


def merge_reexports(store: TargetStore, exports: Exports) -> None:
    """Upsert re-exported invoices by stable ID and quarantine unmappable rows."""
    mappable, unmappable = split_unmappable(load_reexports(exports))
    store.write_side_table(UNMAPPABLE_TABLE, unmappable)
    with temporary_table(
        store.spark, max_per_key(mappable, INVOICE_KEY, _CORRECTION_ORDER)
    ) as corrections:
        # The stable ID is derived from these three columns, which are cheaper to compare.
        merge_keys = corrections.selectExpr(
            *SOURCE_CLINIC_KEY, "invoice_id AS source_id"
        )
        store.table(INVOICES).merge(
            map_invoices_for_store(corrections, exports), merge_keys
        )


def add_archive(store: TargetStore, exports: Exports) -> None:
    """Append archived invoices missing from the store, without rewriting existing files.

    IDs cannot identify the missing rows because they may repeat within the archive and across both feeds. Archived
    rows are therefore stored with their source client and vet, and compared with the archive as multisets.
    This also lets a rerun complete an interrupted backfill.
    """
    table = store.table(INVOICES)
    exports.exactly(ARCHIVE.table, EXPORT_SCHEMAS[ARCHIVE.table])
    table.recover()
    missing = load_marked_invoices(exports, [ARCHIVE])
    existing = table.read().filter("archived_as IS NOT NULL")
    if not existing.isEmpty():
        source_cols = (
            *SOURCE_CLINIC_KEY,
            "source_id AS invoice_id",
            "archived_as.*",
            "amount_cents",
            "invoice_date",
        )
        missing = materialize(
            except_all(missing, existing.selectExpr(*source_cols, "archived_as"))
        )
        if missing.isEmpty():
            return
    table.append(map_invoices_for_store(missing, exports))
