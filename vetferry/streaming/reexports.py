"""Publish each clinic's invoices from its active (latest valid) export as new exports arrive.

An export can span micro-batches, and even its last row can invalidate it, causing a fallback to an older export.
All received rows are therefore retained, along with a small ledger of row counts per batch and export. Both are
partitioned by batch, so that a replayed batch overwrites its first attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampNTZType

from vetferry.model import BIGINT, INVOICES, TEXT, columns
from vetferry.plans.mapping import map_invoices_for_store
from vetferry.runtime import files
from vetferry.runtime.workspace import materialize_small_result
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import PartitionedTable, collect_partition_values
from vetferry.sources.exports import Exports
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.sources.records import for_clinics
from vetferry.sources.reexports import (
    EXPORT_KEY,
    REEXPORTS,
    get_latest_valid_exports,
    filter_by_exports,
    count_rows_per_export,
)
from vetferry.streaming.arrivals import LandingZone

RECEIVED_TABLE = "received_exports"
LEDGER_TABLE = "export_ledger"
BROKEN_TABLE = "broken_exports"

_EXPORT_COUNTS_SCHEMA = columns(
    clinic_id=TEXT,
    exported_at=TimestampNTZType(),
    row_count=BIGINT,
    unmappable_rows=BIGINT,
)


def _get_batch_partitioned_table(
    store: TargetStore, name: str, schema: StructType
) -> PartitionedTable:
    table_schema = StructType([*schema, *columns(batch_id=BIGINT)])
    return PartitionedTable(
        store.spark, f"{store.root}/{name}", table_schema, "batch_id"
    )


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    aggregates = (
        "sum(row_count) AS row_count",
        "sum(unmappable_rows) AS unmappable_rows",
        "min(batch_id) AS first_batch",
    )
    return ledger.groupBy(*EXPORT_KEY).agg(*map(expr, aggregates))


def _get_active_exports(ledger: DataFrame) -> DataFrame:
    exports = _aggregate_ledger(ledger)
    return exports.join(get_latest_valid_exports(exports), list(EXPORT_KEY))


def _find_active_export_changes(ledger: DataFrame, batch_id: int) -> DataFrame:
    """Return clinics whose active export the batch `extended` or replaced. A null export means no valid one remains."""
    previous_exports = _get_active_exports(
        ledger.filter(f"batch_id < {batch_id}")
    ).alias("before")
    same_export_condition = "now.exported_at <=> before.exported_at"
    return (
        _get_active_exports(ledger)
        .alias("now")
        .join(previous_exports, "clinic_id", "full")
        .filter(f"NOT ({same_export_condition} AND now.row_count = before.row_count)")
        .selectExpr(
            "clinic_id",
            "now.exported_at",
            "now.first_batch",
            f"{same_export_condition} AS extended",
        )
    )


class _Republisher:
    """`foreachBatch` handler that republishes invoices for a single streaming query."""

    def __init__(self, exports: Exports, store: TargetStore):
        self.exports, self.store = exports, store
        self.invoices = store.table(INVOICES)
        self.received = _get_batch_partitioned_table(
            store, RECEIVED_TABLE, EXPORT_SCHEMAS[REEXPORTS.table]
        )
        self.ledger = _get_batch_partitioned_table(
            store, LEDGER_TABLE, _EXPORT_COUNTS_SCHEMA
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        is_replay = self._note_attempt(batch_id)
        ledger = self._record(batch, batch_id)
        changes = materialize_small_result(
            _find_active_export_changes(ledger, batch_id)
        )

        # Append when the active export only gains rows, to avoid rewriting a large export on every batch.
        # Appends are not idempotent, so a replayed batch overwrites its clinics' partitions instead.
        can_append = col("extended") & lit(not is_replay)
        extended_exports = changes.filter(can_append).withColumn(
            "first_batch", lit(batch_id)
        )
        self._publish(extended_exports, batch_id, self.invoices.append)
        self._publish(
            changes.filter(~can_append & isnotnull("exported_at")),
            batch_id,
            self.invoices.replace,
        )
        for clinic_id in collect_partition_values(
            changes.filter("exported_at IS NULL"), "clinic_id"
        ):
            self.invoices.clear_partition(clinic_id)

    def _note_attempt(self, batch_id: int) -> bool:
        """Mark the batch as started and return whether it is a replay."""
        marker_path = f"{self.ledger.path}/_last_started"
        is_replay = files.read_text(self.store.spark, marker_path) == str(batch_id)
        if not is_replay:
            files.write_text(self.store.spark, marker_path, str(batch_id))
        return is_replay

    def _record(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch and its ledger counts, refresh the broken exports table, and return the ledger."""
        batch_id_expr = f"{batch_id}L AS batch_id"
        self.received.replace_partition(batch_id, batch.selectExpr("*", batch_id_expr))
        self.ledger.replace_partition(
            batch_id, count_rows_per_export(batch).selectExpr("*", batch_id_expr)
        )
        ledger = self.ledger.read()
        broken_exports = _aggregate_ledger(ledger).filter("unmappable_rows > 0")
        self.store.write_side_table(
            BROKEN_TABLE, broken_exports.select(*_EXPORT_COUNTS_SCHEMA.names)
        )
        return ledger

    def _publish(
        self,
        selected_exports: DataFrame,
        last_batch: int,
        write: Callable[[DataFrame], None],
    ) -> None:
        """Map and write the rows received for the selected exports since their `first_batch`."""
        clinic_ids = collect_partition_values(selected_exports, "clinic_id")
        if not clinic_ids:
            return
        (first_batch,) = selected_exports.selectExpr("min(first_batch)").first()
        # Glob only these batches' partition directories to avoid listing the whole table.
        batch_ids = ",".join(map(str, range(first_batch, last_batch + 1)))
        reader = self.store.spark.read.schema(EXPORT_SCHEMAS[REEXPORTS.table])
        recent_rows = for_clinics(
            reader.parquet(f"{self.received.path}/batch_id={{{batch_ids}}}"),
            *clinic_ids,
        )
        export_rows = filter_by_exports(
            REEXPORTS.normalize(recent_rows, "exported_at"), selected_exports
        )
        write(map_invoices_for_store(export_rows, self.exports))


def start_republishing(
    landing_zone: LandingZone, exports: Exports, store: TargetStore
) -> StreamingQuery:
    """Start a query that writes a clinic's invoices if and only if a batch changes its active export."""
    writer = landing_zone.table(REEXPORTS.table).writeStream.foreachBatch(
        _Republisher(exports, store)
    )
    return landing_zone.start(writer, store, RECEIVED_TABLE)


def read_broken_exports(store: TargetStore) -> DataFrame:
    """Return the rejected exports with their total and unmappable row counts."""
    return store.read_side_table(BROKEN_TABLE, _EXPORT_COUNTS_SCHEMA)
