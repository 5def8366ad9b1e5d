"""Impact analysis for rerunning clinics from their re-exports, before any data is overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from vetferry.functions.money import total
from vetferry.model import INVOICE_FIELDS, union_all
from vetferry.operators.joins import lookup_join
from vetferry.runtime.workspace import materialize, materialize_small_result
from vetferry.sources.reexports import (
    get_latest_exports,
    get_latest_valid_exports,
    filter_by_exports,
    count_rows_per_export,
)

_INVOICE_KEY = ["clinic_id", "invoice_id"]


def _filter_by_clinics(df: DataFrame, clinics_df: DataFrame) -> DataFrame:
    return lookup_join(df, clinics_df.select("clinic_id"), ["clinic_id"], "left_semi")


def diff_latest_exports(current: DataFrame, reexports: DataFrame) -> DataFrame:
    """Return invoice IDs that each clinic's latest export adds, removes or changes, even if only in duplicate count."""
    latest_exports = materialize_small_result(get_latest_exports(reexports))
    snapshots = [
        _filter_by_clinics(current, latest_exports).withColumn("is_new", lit(False)),
        filter_by_exports(reexports, latest_exports).withColumn("is_new", lit(True)),
    ]
    row_counts = (
        union_all(snapshots)
        .filter("invoice_id IS NOT NULL")
        .groupBy(*INVOICE_FIELDS.names)
        .agg(
            expr("count_if(NOT is_new) AS old_copies"),
            expr("count_if(is_new) AS new_copies"),
        )
    )
    invoice_diffs = row_counts.groupBy(*_INVOICE_KEY).agg(
        expr("sum(old_copies) AS old_rows"),
        expr("sum(new_copies) AS new_rows"),
        total("amount_cents * (new_copies - old_copies)").alias("delta_cents"),
        expr("bool_or(old_copies <> new_copies) AS differs"),
    )
    change_sql = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change"
    return invoice_diffs.filter("differs").selectExpr(
        *_INVOICE_KEY, change_sql, "old_rows", "new_rows", "delta_cents"
    )


def find_payments_affected_by_rerun(
    current: DataFrame, archive: DataFrame, reexports: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return payments that would be orphaned or resolved if the latest valid exports replaced the current feed."""
    latest_exports = materialize_small_result(
        get_latest_valid_exports(count_rows_per_export(reexports))
    )
    key_presence_dfs = [
        _filter_by_clinics(current, latest_exports).selectExpr(
            *_INVOICE_KEY, "true AS before", "false AS after"
        ),
        _filter_by_clinics(archive, latest_exports).selectExpr(
            *_INVOICE_KEY, "true AS before", "true AS after"
        ),
        filter_by_exports(reexports, latest_exports).selectExpr(
            *_INVOICE_KEY, "false AS before", "true AS after"
        ),
    ]
    added_or_removed_keys = (
        union_all(key_presence_dfs)
        .groupBy(*_INVOICE_KEY)
        .agg(expr("bool_or(before) AS before"), expr("bool_or(after) AS after"))
        .filter("before <> after")
        .selectExpr(*_INVOICE_KEY, "if(before, 'orphaned', 'resolved') AS effect")
    )
    # Few invoices are added or removed. Materializing gives their size, which usually avoids shuffling payments.
    affected_payments = lookup_join(
        payments, materialize(added_or_removed_keys), _INVOICE_KEY, "inner"
    )
    return affected_payments.select(
        "clinic_id", "payment_id", "invoice_id", "amount_cents", "effect"
    )
