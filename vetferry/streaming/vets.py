"""Maintain the directory of active vets from a stream of versions that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vetferry.model import BIGINT, TEXT, columns
from vetferry.sinks.changes import MutableTable
from vetferry.sinks.store import TargetStore
from vetferry.streaming.arrivals import LandingZone, with_materialized_batch
from vetferry.vets.directory import get_latest_versions

DIRECTORY_TABLE = "vet_directory"

_DIRECTORY_SCHEMA = columns(
    vet_id=TEXT, vet_name=TEXT, updated_at=TEXT, revision=BIGINT
)


def _get_directory_table(store: TargetStore) -> MutableTable:
    return MutableTable(
        store.spark, f"{store.root}/{DIRECTORY_TABLE}", _DIRECTORY_SCHEMA, ["vet_id"]
    )


def start_vet_directory(
    landing_zone: LandingZone, store: TargetStore
) -> StreamingQuery:
    """Upsert active vets and delete inactive ones. State retains deleted vets so stale versions cannot restore them."""
    versions = landing_zone.with_state_on_disk().table("vet_versions")
    writer = (
        get_latest_versions(versions)
        .withColumnRenamed("name", "vet_name")
        .writeStream.outputMode("update")
    )
    apply_batch = partial(_get_directory_table(store).apply, adds="active")
    return landing_zone.start(
        writer.foreachBatch(with_materialized_batch(store.spark, apply_batch)),
        store,
        DIRECTORY_TABLE,
    )


def read_vet_directory(store: TargetStore) -> DataFrame:
    return _get_directory_table(store).read()
