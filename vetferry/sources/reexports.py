"""Re-exports from system one.

An export is identified by `clinic_id` and `exported_at`, and is a full snapshot of one clinic's current
invoices. Re-exports are not validated upstream, so they can contain nulls that the initial exports could not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.operators.joins import lookup_join
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import SYSTEM_ONE, Feed

REEXPORTS = Feed("sys1_reexports", SYSTEM_ONE)
EXPORT_KEY = ("clinic_id", "exported_at")

_REQUIRED_COLUMNS = ("invoice_id", "client_id", "amount_cents")
_UNMAPPABLE_CONDITION = " OR ".join(f"{column} IS NULL" for column in _REQUIRED_COLUMNS)


def load_reexports(exports: Exports) -> DataFrame:
    """Load re-exported invoices in the canonical schema, plus `exported_at`."""
    return REEXPORTS.load(exports, "exported_at")


def split_unmappable(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split invoices into valid and unmappable rows. The latter list their null required columns in `reason`."""
    null_columns = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in _REQUIRED_COLUMNS
    )
    unmappable_df = invoices.filter(_UNMAPPABLE_CONDITION).selectExpr(
        "*", f"concat_ws(',', {null_columns}) AS reason"
    )
    return invoices.filter(f"NOT ({_UNMAPPABLE_CONDITION})"), unmappable_df


def count_rows_per_export(reexports: DataFrame) -> DataFrame:
    """Compute `row_count` and `unmappable_rows` per export. A single unmappable row invalidates the whole export."""
    return reexports.groupBy(*EXPORT_KEY).agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({_UNMAPPABLE_CONDITION}) AS unmappable_rows"),
    )


def get_latest_exports(df: DataFrame) -> DataFrame:
    """Return the latest `exported_at` for each clinic."""
    return df.groupBy("clinic_id").agg(expr("max(exported_at) AS exported_at"))


def get_latest_valid_exports(export_counts: DataFrame) -> DataFrame:
    """Return the latest valid export for each clinic, omitting clinics that have none."""
    return get_latest_exports(export_counts.filter("unmappable_rows = 0"))


def filter_by_exports(reexports: DataFrame, export_keys: DataFrame) -> DataFrame:
    return lookup_join(reexports, export_keys, EXPORT_KEY, "left_semi")
