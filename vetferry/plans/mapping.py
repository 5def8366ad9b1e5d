"""Map exported records to the target model.

Foreign keys are derived from source references, so no parent-child join is needed. Duplicates,
blank IDs and orphans pass through; `vetferry.quality` is responsible for detecting them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from vetferry.functions.ids import with_stable_ids
from vetferry.functions.money import require_amount
from vetferry.model import SOURCE_CLINIC_KEY, INVOICE_ORIGIN, INVOICES, Batch, Entity
from vetferry.operators.skew import Sample, draw_sample
from vetferry.runtime.session import run_concurrently, is_broadcastable
from vetferry.runtime.workspace import materialize
from vetferry.sources.exports import Exports
from vetferry.vets.enrichment import with_vet_names
from vetferry.vets.history import with_vet_names_as_of_invoice

LOOKUP_TABLES = ("vet_versions", "clinics")


class UnmappableError(ValueError):
    """Raised when a record has a null key column or amount."""


def assign_keys(entity: Entity, rows: DataFrame) -> DataFrame:
    """Add the stable `id` and foreign key, and rename the exported ID to `source_id`."""
    id_specs = {"id": (entity.kind, entity.key)}
    if entity.parent:
        id_specs[entity.parent.key] = (entity.parent.kind, entity.parent.key)
    return with_stable_ids(rows, **id_specs).withColumnRenamed(entity.key, "source_id")


def get_origin_columns(rows: DataFrame) -> list[str]:
    return [name for name in INVOICE_ORIGIN.names if name in rows.columns]


def to_target(entity: Entity, rows: DataFrame, *keep: str) -> DataFrame:
    """Map records to the target schema, retaining origin and `keep` columns. Invoices must already have `vet_name`."""
    keep = (*get_origin_columns(rows), *keep) if entity is INVOICES else keep
    if "amount_cents" in entity.schema.names:
        rows = rows.withColumn("amount_cents", require_amount("amount_cents"))
    return assign_keys(entity, rows).selectExpr(*entity.schema.names, *keep)


def load_vet_versions(exports: Exports) -> DataFrame:
    """Validate the lookup table schemas and return the vet versions.

    The target model has no clinic name, so the clinics table is validated but never joined.
    """
    return exports.check(*LOOKUP_TABLES).table("vet_versions")


def resolve_vet_names(
    invoices: DataFrame, exports: Exports, sample: Sample | None = None
) -> DataFrame:
    """Look up current vet names. The rest of the standard invoice mapping, `to_target`, needs no joins."""
    return with_vet_names(invoices, load_vet_versions(exports), sample)


def resolve_vet_names_for_store(
    invoices: DataFrame, exports: Exports, sample: Sample | None = None
) -> DataFrame:
    """Look up vet names and record the vet ID in `named_after` so that a store can apply later directory changes."""
    return resolve_vet_names(invoices, exports, sample).withColumn(
        "named_after", struct("vet_id")
    )


def map_invoices(invoices: DataFrame, exports: Exports) -> DataFrame:
    """Apply the standard mapping to canonical invoices, using current vet names."""
    return to_target(INVOICES, resolve_vet_names(invoices, exports))


def map_invoices_for_store(invoices: DataFrame, exports: Exports) -> DataFrame:
    return to_target(INVOICES, resolve_vet_names_for_store(invoices, exports))


def map_invoices_as_of_date(invoices: DataFrame, exports: Exports) -> DataFrame:
    """Apply an alternative mapping that uses vet names as of the invoice date."""
    return to_target(
        INVOICES, with_vet_names_as_of_invoice(invoices, load_vet_versions(exports))
    )


def get_required_columns(entity: Entity) -> list[str]:
    """Return the columns of an exported record that must not be null."""
    foreign_keys = [entity.parent.key] if entity.parent else []
    return [
        *SOURCE_CLINIC_KEY,
        entity.key,
        *foreign_keys,
        *{"amount_cents"} & set(entity.schema.names),
    ]


def sample_records(records: Batch) -> Batch:
    """Randomly sample record keys. Samples of large tables are materialized so one scan can plan all shuffles."""

    def sample_keys(entity: Entity, rows: DataFrame) -> DataFrame:
        sample_df = draw_sample(
            rows.select(
                *get_required_columns(entity),
                *(["vet_id"] if entity is INVOICES else []),
            )
        )
        return sample_df if is_broadcastable(rows) else materialize(sample_df)

    return Batch(
        *run_concurrently(
            records.clients.sparkSession,
            *(partial(sample_keys, *table) for table in records.items()),
        )
    )


def map_sample(sample: Batch) -> Batch:
    """Assign stable IDs to a sample of exported records, dropping rows with nulls in required columns."""
    return Batch(
        *(
            assign_keys(e, rows.dropna(subset=get_required_columns(e)))
            for e, rows in sample.items()
        )
    )


def require_mappable(records: Batch) -> None:
    """Raise `UnmappableError` if a required column has nulls, to avoid failing partway through a publish.

    Parquet stores null counts, so for most valid exports this reads only the file footers.
    """

    def find_null_violations(entity: Entity, rows: DataFrame) -> DataFrame:
        required_columns = get_required_columns(entity)
        null_names_sql = ", ".join(
            f"if({column} IS NULL, '{column}', NULL)" for column in required_columns
        )
        invalid_df = rows.filter(
            " OR ".join(f"{column} IS NULL" for column in required_columns)
        )
        return invalid_df.selectExpr(
            "source", f"concat_ws(' and ', {null_names_sql}) AS nulls"
        )

    violations = (
        records.stack(find_null_violations)
        .groupBy("entity", "source", "nulls")
        .count()
        .take(20)
    )
    if violations:
        raise UnmappableError(
            "; ".join(
                f"{n} {entity} of {source} have a null {nulls}"
                for entity, source, nulls, n in violations
            )
        )
