"""Publish a migration with deduplicated client records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from vetferry.matching.households import find_duplicate_clients
from vetferry.model import CLIENT_KEY, CLIENTS, INVOICES, PAYMENTS, PETS, Batch, Entity
from vetferry.operators.joins import sparse_lookup_join
from vetferry.plans.mapping import resolve_vet_names_for_store, to_target
from vetferry.publishing.loading import publish_exported
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports

MERGES_TABLE = "client_merges"


def publish_merged(store: TargetStore, records: Batch, exports: Exports) -> None:
    """Publish the batch, dropping duplicate clients and reassigning their pets and invoices to the surviving client.

    The `client_merges` side table maps each dropped client to its survivor. No other rows are dropped or re-keyed.
    """
    merges = store.write_side_table(
        MERGES_TABLE, find_duplicate_clients(records.clients, records.pets)
    ).drop("id")
    clients, pets, invoices = (
        sparse_lookup_join(records.of(e), merges, CLIENT_KEY)
        for e in (CLIENTS, PETS, INVOICES)
    )
    publish_exported(store, CLIENTS, clients.filter("surviving_id IS NULL"), exports)
    for entity, rows in [
        (PETS, pets),
        (INVOICES, resolve_vet_names_for_store(invoices, exports)),
    ]:
        store.table(entity).replace(
            rows,
            partial(_with_surviving_client_id, entity),
            no_larger_than=records.of(entity),
        )
    publish_exported(store, PAYMENTS, records.payments, exports)


def _with_surviving_client_id(entity: Entity, rows: DataFrame) -> DataFrame:
    return to_target(entity, rows, "surviving_id").withColumn(
        "client_id", coalesce("surviving_id", "client_id")
    )
