"""Streaming data quality checks for payments. State holds one small aggregate per key, not the input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from vetferry.model import BIGINT, SOURCE_CLINIC_KEY, PAYMENTS, TEXT, columns, union_all
from vetferry.operators.joins import lookup_join
from vetferry.sinks.changes import MutableTable
from vetferry.sinks.store import TargetStore
from vetferry.sources.feeds import SALES, Feed
from vetferry.sources.records import normalize_staged, staged_table
from vetferry.streaming.arrivals import LandingZone, with_materialized_batch

DUPLICATES_TABLE = "duplicate_payments"
WAITING_TABLE = "waiting_payments"

_PAYMENT_KEY = (*SOURCE_CLINIC_KEY, "payment_id")
_INVOICE_KEY = ("clinic_id", "invoice_id")


def _get_duplicates_table(store: TargetStore) -> MutableTable:
    schema = columns(
        source=TEXT,
        clinic_id=TEXT,
        payment_id=TEXT,
        row_count=BIGINT,
        amount_cents=BIGINT,
        conflicting=BooleanType(),
    )
    return MutableTable(
        store.spark, f"{store.root}/{DUPLICATES_TABLE}", schema, _PAYMENT_KEY
    )


def start_duplicate_payments(
    landing_zone: LandingZone, store: TargetStore
) -> StreamingQuery:
    """Start a query that maintains a table of duplicate payment IDs, with no limit on the time between duplicates."""
    conflict_condition = (
        "min(invoice_id) <> max(invoice_id) OR min(amount_cents) <> max(amount_cents)"
    )
    duplicates = (
        normalize_staged(
            PAYMENTS, landing_zone.with_state_on_disk().table(staged_table(PAYMENTS))
        )
        .groupBy(*_PAYMENT_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(amount_cents) AS amount_cents"),
            expr(f"{conflict_condition} AS conflicting"),
        )
        .filter("row_count > 1")
    )
    writer = duplicates.writeStream.outputMode("update")
    apply_batch = with_materialized_batch(
        store.spark, _get_duplicates_table(store).apply
    )
    return landing_zone.start(writer.foreachBatch(apply_batch), store, DUPLICATES_TABLE)


def read_duplicate_payments(store: TargetStore) -> DataFrame:
    return _get_duplicates_table(store).read()


def _get_waiting_table(store: TargetStore) -> MutableTable:
    schema = columns(
        clinic_id=TEXT, payment_id=TEXT, invoice_id=TEXT, amount_cents=BIGINT
    )
    return MutableTable(
        store.spark, f"{store.root}/{WAITING_TABLE}", schema, _INVOICE_KEY
    )


def start_waiting_payments(
    landing_zone: LandingZone, store: TargetStore, feed: Feed = SALES
) -> StreamingQuery:
    """Start a query that maintains a table of payments whose invoice has not arrived in `feed` yet.

    State holds two flags per invoice ID: whether the invoice has arrived and whether a payment for it has. Each
    micro-batch contains its new payments and the flags for every ID it references, so earlier data is never re-read.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        matched = batch.filter("invoiced AND paid")
        unmatched = lookup_join(
            batch.filter("invoiced IS NULL"),
            matched.select(*_INVOICE_KEY),
            _INVOICE_KEY,
            "left_anti",
        )
        _get_waiting_table(store).apply(
            union_all([unmatched, matched]),
            batch_id,
            adds="invoiced IS NULL",
            removes="invoiced",
        )

    landing_zone = landing_zone.with_state_on_disk()
    payments = normalize_staged(
        PAYMENTS, landing_zone.table(staged_table(PAYMENTS)), [feed.source]
    )
    invoice_key_streams = [
        feed.normalize(landing_zone.table(feed.table)).selectExpr(
            *_INVOICE_KEY, "true AS is_invoice"
        ),
        payments.selectExpr(*_INVOICE_KEY, "false AS is_invoice"),
    ]
    flag_aggregates = (
        expr("bool_or(is_invoice) AS invoiced"),
        expr("bool_or(NOT is_invoice) AS paid"),
    )
    flags = union_all(invoice_key_streams).groupBy(*_INVOICE_KEY).agg(*flag_aggregates)
    writer = union_all([flags, payments]).writeStream.outputMode("update")
    return landing_zone.start(
        writer.foreachBatch(with_materialized_batch(store.spark, apply_batch)),
        store,
        WAITING_TABLE,
    )


def read_waiting_payments(store: TargetStore) -> DataFrame:
    return _get_waiting_table(store).read()
