"""Quarantine invalid rows and deduplicate invoices. Rejected rows are always stored with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.functions.text import is_missing
from vetferry.model import (
    SOURCE_CLINIC_KEY,
    CANONICAL_INVOICE,
    CLIENT_KEY,
    INVOICE_KEY,
    INVOICES,
    Batch,
    union_all,
)
from vetferry.operators.grouping import find_rare_groups, slice_columns
from vetferry.operators.joins import lookup_join, sparse_lookup_join
from vetferry.operators.multisets import except_all
from vetferry.operators.skew import Sample
from vetferry.operators.versions import max_per_key
from vetferry.plans.mapping import map_sample, sample_records
from vetferry.publishing.loading import publish_exported, publish_records
from vetferry.publishing.updates import UNMAPPABLE_TABLE
from vetferry.quality.findings import KeyProfile, has_referential_integrity
from vetferry.runtime.session import run_concurrently, is_broadcastable
from vetferry.runtime.workspace import materialize
from vetferry.sinks.store import TargetStore
from vetferry.sinks.table import collect_partition_values
from vetferry.sources.exports import Exports
from vetferry.sources.records import for_clinics, with_common_keys
from vetferry.sources.reexports import load_reexports, split_unmappable

ORPHANS_TABLE = "quarantined_orphans"
DISCARDED_TABLE = "discarded_invoices"

# Prefer current rows over archived ones, then the latest date. The remaining columns are tiebreakers.
_DEDUP_ORDER = ("is_current", "invoice_date", "amount_cents", "client_id", "vet_id")


class PublishCheckError(RuntimeError):
    """Raised when data read back from the store fails post-write validation."""


def map_or_quarantine_reexports(store: TargetStore, exports: Exports) -> DataFrame:
    """Publish the re-exported rows that can be mapped. Quarantine and return the rest."""
    reexports = load_reexports(exports)
    mappable_df, unmappable_df = split_unmappable(reexports)
    quarantined_df, clinics, input_count, _ = run_concurrently(
        store.spark,
        lambda: store.write_side_table(UNMAPPABLE_TABLE, unmappable_df),
        lambda: collect_partition_values(mappable_df, "clinic_id"),
        reexports.count,
        lambda: publish_exported(store, INVOICES, mappable_df, exports),
    )
    stored_count = union_all(
        [for_clinics(store.read(INVOICES), *clinics), quarantined_df]
    ).count()
    if stored_count != input_count:
        raise PublishCheckError(
            f"{input_count} rows were exported, but {stored_count} were mapped or quarantined"
        )
    return quarantined_df


def _find_unresolved_keys(
    key_dfs: list[DataFrame], key: Sequence[str], reason_sql: str, skew_sample: Sample
) -> DataFrame:
    """Return the keys that have no parent row with `kept` set to true. Child rows have a null `kept`."""

    def aggregate_kept_flag(df: DataFrame) -> DataFrame:
        return df.groupBy(*key, *slice_columns(df)).agg(expr("bool_or(kept) AS kept"))

    unresolved_keys = find_rare_groups(
        union_all(key_dfs),
        key,
        aggregate_kept_flag,
        "kept IS NOT TRUE",
        skew_like=skew_sample,
    )
    return materialize(unresolved_keys.selectExpr(*key, f"{reason_sql} AS reason"))


def _with_orphan_reasons(records: Batch, sample: Batch) -> Batch:
    """Add a quarantine `reason` column, which is null for records that can be published.

    Unresolved keys are found by aggregation and materialized. There are few of them, so joining them back to
    the records is usually a broadcast join.
    """
    client_key_dfs = [
        records.clients.selectExpr(*CLIENT_KEY, "true AS kept"),
        *(df.select(*CLIENT_KEY) for df in (records.pets, records.invoices)),
    ]
    skew_sample = Sample(union_all([sample.clients, sample.pets, sample.invoices]))
    unresolved_client_keys = _find_unresolved_keys(
        client_key_dfs, CLIENT_KEY, "'no_client'", skew_sample
    )
    invoices = sparse_lookup_join(
        records.invoices, unresolved_client_keys, CLIENT_KEY, Sample(sample.invoices)
    )

    invoice_key_dfs = [
        invoices.selectExpr(*INVOICE_KEY, "reason IS NULL AS kept"),
        records.payments,
    ]
    reason_sql = "if(kept IS NULL, 'no_invoice', 'invoice_quarantined')"
    skew_sample = Sample(union_all([sample.invoices, sample.payments]))
    unresolved_invoice_keys = _find_unresolved_keys(
        invoice_key_dfs, INVOICE_KEY, reason_sql, skew_sample
    )
    return Batch(
        clients=records.clients.selectExpr("*", "CAST(NULL AS STRING) AS reason"),
        pets=sparse_lookup_join(
            records.pets, unresolved_client_keys, CLIENT_KEY, Sample(sample.pets)
        ),
        invoices=invoices,
        payments=sparse_lookup_join(
            records.payments,
            unresolved_invoice_keys,
            INVOICE_KEY,
            Sample(sample.payments),
        ),
    )


def publish_without_orphans(
    store: TargetStore, records: Batch, exports: Exports
) -> DataFrame:
    """Publish the records whose foreign keys resolve. Quarantine and return the orphans.

    Payments of a quarantined invoice are also quarantined, unless another row with that invoice ID is published.
    """
    sample = sample_records(records)
    # The final check covers the whole store, but the sample does not represent previously published clinics.
    store_sample = (
        map_sample(sample) if is_broadcastable(store.read_batch().stack()) else None
    )
    labelled_records = _with_orphan_reasons(records, sample)
    orphans = labelled_records.stack(with_common_keys).filter("reason IS NOT NULL")
    orphans = orphans.select(
        "entity", *SOURCE_CLINIC_KEY, "source_id", "parent_id", "amount_cents", "reason"
    )
    valid_records = Batch(*(df.filter("reason IS NULL") for df in labelled_records))
    quarantined_df, _ = run_concurrently(
        store.spark,
        lambda: store.write_side_table(ORPHANS_TABLE, orphans),
        lambda: publish_records(store, valid_records, exports, sample),
    )
    published = store.read_batch()
    if not has_referential_integrity(published, store_sample):
        unresolved_keys = KeyProfile.of_targets(published).absent_parents().take(5)
        raise PublishCheckError(
            f"Published references do not resolve: {unresolved_keys}"
        )
    return quarantined_df


def deduplicate(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate canonical invoices with an `is_current` flag, returning one row per ID and the discarded rows.

    Each retained row includes the count and total amount of its dropped duplicates. Each discarded row has a
    `reason`: 'duplicate', or 'missing_id' if it has no ID to deduplicate on.
    """
    invoices_with_id = invoices.filter(~is_missing("invoice_id"))
    group_aggs = (
        expr("count(*) AS group_rows"),
        expr("sum(amount_cents) AS group_cents"),
    )
    retained_df = materialize(
        max_per_key(invoices_with_id, INVOICE_KEY, _DEDUP_ORDER, *group_aggs)
    )

    retained_duplicates = retained_df.filter("group_rows > 1").select(*invoices.columns)
    all_duplicates = lookup_join(
        invoices_with_id, retained_duplicates.select(*INVOICE_KEY), INVOICE_KEY, "inner"
    )
    discarded_dfs = [
        except_all(all_duplicates, retained_duplicates).selectExpr(
            "*", "'duplicate' AS reason"
        ),
        invoices.filter(is_missing("invoice_id")).selectExpr(
            "*", "'missing_id' AS reason"
        ),
    ]
    deduplicated_df = retained_df.selectExpr(
        *CANONICAL_INVOICE,
        "group_rows - 1 AS dropped_rows",
        "group_cents - amount_cents AS dropped_cents",
    )
    return deduplicated_df, union_all(discarded_dfs)
