"""Load exported clients, pets, invoices and payments with their original source IDs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vetferry.functions.text import is_one_of
from vetferry.model import (
    CLIENTS,
    ENTITIES,
    INVOICES,
    PAYMENTS,
    PETS,
    Batch,
    Entity,
    typed,
)
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import FEED_TABLES, load_invoices
from vetferry.sources.layouts import EXPORT_SCHEMAS

# These entities have the same schema across all sources.
STAGED = (CLIENTS, PETS, PAYMENTS)


def staged_table(entity: Entity) -> str:
    return f"staged_{entity.name}"


STAGED_TABLES = tuple(map(staged_table, STAGED))


def normalize_staged(
    entity: Entity, rows: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Normalize a staged table or stream to use the same `source` column as invoices, optionally filtering on it."""
    if sources is not None:
        rows = rows.filter(is_one_of("source_system", sources))
    fields = (
        field
        for field in EXPORT_SCHEMAS[staged_table(entity)]
        if field.name != "source_system"
    )
    return rows.selectExpr("source_system AS source", *map(typed, fields))


def load_staged(
    exports: Exports, entity: Entity, sources: Sequence[str] | None = None
) -> DataFrame:
    return normalize_staged(entity, exports.table(staged_table(entity)), sources)


def load_records(
    exports: Exports, invoice_loader: Callable[[Exports], DataFrame] = load_invoices
) -> Batch:
    """Load all records from the five billing systems."""
    exports.open(*FEED_TABLES, *STAGED_TABLES)
    return Batch(
        *(
            invoice_loader(exports) if e is INVOICES else load_staged(exports, e)
            for e in ENTITIES
        )
    )


def with_common_keys(entity: Entity, rows: DataFrame) -> DataFrame:
    """Rename the entity's key to `source_id` and its foreign key, if any, to `parent_id`."""
    parent_key_mapping = {entity.parent.key: "parent_id"} if entity.parent else {}
    return rows.withColumnsRenamed({entity.key: "source_id", **parent_key_mapping})


def require_clinic(clinic: str) -> str:
    if not isinstance(clinic, str) or not clinic.strip(" "):
        raise ValueError(f"A clinic ID must be non-empty text, not {clinic!r}")
    return clinic


def for_clinics(rows: DataFrame, *clinics: str) -> DataFrame:
    """Filter rows to the given clinics. IDs are compared as strings, so '0042' does not match '42'."""
    return rows.filter(is_one_of("clinic_id", map(require_clinic, clinics)))
