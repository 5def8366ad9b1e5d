"""Map and publish multiple clinics in bulk.

Rows are repartitioned by clinic before stable IDs are assigned. The IDs make up most of a target row
and do not compress, so this shuffles far less data than publishing an already mapped batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from vetferry.model import INVOICES, Batch, Entity
from vetferry.operators.skew import Sample
from vetferry.plans.mapping import (
    LOOKUP_TABLES,
    map_invoices,
    resolve_vet_names_for_store,
    require_mappable,
    to_target,
)
from vetferry.plans.migration import Migration
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports
from vetferry.sources.records import STAGED_TABLES
from vetferry.sources.standalone import adapt_standalone_exports


def publish_exported(
    store: TargetStore,
    entity: Entity,
    df: DataFrame,
    exports: Exports,
    sample: Sample | None = None,
) -> None:
    """Apply the standard mapping to exported rows and overwrite their clinic partitions in the entity's table."""
    enriched_df = (
        resolve_vet_names_for_store(df, exports, sample) if entity is INVOICES else df
    )
    store.table(entity).replace(
        enriched_df, finish=partial(to_target, entity), no_larger_than=df, sample=sample
    )


def publish_records(
    store: TargetStore, records: Batch, exports: Exports, sample: Batch | None = None
) -> None:
    """Map and publish all four tables, parents first. With a `sample` from `sample_records`, each is read only once."""
    for entity, df in records.items():
        publish_exported(
            store, entity, df, exports, Sample(sample.of(entity)) if sample else None
        )


def publish_migration(
    store: TargetStore, migration: Migration, sample: Batch | None = None
) -> None:
    """Publish all sources and clinics of a migration together, so that no source overwrites another."""
    if all(source.mapping is map_invoices for source in migration.sources):
        publish_records(
            store, migration.for_store().exported(), migration.exports, sample
        )
    else:
        store.publish(migration.for_store().batch())


def publish_standalone(store: TargetStore, exports: Exports, source: str) -> None:
    """Publish all clinics in one system's exports. Fail before writing if a table, column or value is missing."""
    migration = Migration(adapt_standalone_exports(exports, source)).only(source)
    migration.exports.check(
        *migration.source(source).tables, *STAGED_TABLES, *LOOKUP_TABLES
    )
    require_mappable(migration.exported())
    publish_migration(store, migration)
