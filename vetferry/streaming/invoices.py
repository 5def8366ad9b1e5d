"""Streaming queries over the invoice feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vetferry.model import BIGINT, INVOICES, TEXT, columns, union_all
from vetferry.operators.joins import lookup_join
from vetferry.plans.mapping import load_vet_versions, to_target
from vetferry.reports.figures import compute_input_metrics
from vetferry.runtime.session import local_frame
from vetferry.runtime.workspace import materialize
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import cluster_for_writing
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import CURRENT, FEEDS, Feed
from vetferry.streaming.arrivals import LandingZone
from vetferry.vets.directory import get_active_vets
from vetferry.vets.enrichment import PLACEHOLDER_VET

TOTALS_TABLE = "clinic_totals"

_TOTALS_SCHEMA = columns(
    source=TEXT,
    clinic_id=TEXT,
    invoice_count=BIGINT,
    amount_cents=BIGINT,
    missing_vet=BIGINT,
    credit_notes=BIGINT,
    earliest_date=TEXT,
    latest_date=TEXT,
)


def start_invoice_migration(
    landing_zone: LandingZone,
    exports: Exports,
    store: TargetStore,
    feed: Feed = CURRENT,
) -> StreamingQuery:
    """Append each incoming invoice to the target table exactly once, using vet names snapshotted at startup.

    Spark's file sink tracks the table's files in a metadata log, so it must be the table's only writer.
    """
    table = store.table(INVOICES)
    if not table.is_streamed() and table.read().inputFiles():
        raise ValueError(
            f"{table.path} already has files, which a stream's log would hide"
        )
    active_vets = materialize(get_active_vets(load_vet_versions(exports)))
    static_df = feed.normalize(landing_zone.landed(feed.table))
    # The landing zone may still be empty, so always treat placeholder, empty and null vet IDs as hot keys.
    missing_vet_ids = local_frame(
        store.spark, [(PLACEHOLDER_VET,), ("",), (None,)], "vet_id STRING"
    )
    stream_df = feed.normalize(landing_zone.table(feed.table))
    enriched = lookup_join(
        stream_df,
        active_vets,
        ["vet_id"],
        skew_like=static_df,
        known_hot=missing_vet_ids,
    )
    clustered = cluster_for_writing(
        enriched,
        "clinic_id",
        no_larger_than=None if landing_zone.interval else static_df,
    )
    writer = (
        to_target(INVOICES, clustered)
        .writeStream.format("parquet")
        .partitionBy("clinic_id")
    )
    return landing_zone.start(writer.option("path", table.path), store, INVOICES.name)


def start_clinic_totals(
    landing_zone: LandingZone, store: TargetStore, feeds: Sequence[Feed] = FEEDS
) -> StreamingQuery:
    """Maintain control totals. There is only one row per source and clinic, so each micro-batch rewrites them all."""

    def write_totals(totals: DataFrame, _batch_id: int) -> None:
        store.write_side_table(TOTALS_TABLE, totals)

    landing_zone = landing_zone.with_little_state()
    invoices = union_all(
        feed.normalize(landing_zone.table(feed.table)) for feed in feeds
    )
    writer = (
        compute_input_metrics(invoices)
        .writeStream.outputMode("complete")
        .foreachBatch(write_totals)
    )
    return landing_zone.start(writer, store, TOTALS_TABLE)


def read_clinic_totals(store: TargetStore) -> DataFrame:
    return store.read_side_table(TOTALS_TABLE, _TOTALS_SCHEMA)
