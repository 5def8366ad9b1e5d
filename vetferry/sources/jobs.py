"""Jobs that load exports without migrating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vetferry.model import union_all
from vetferry.runtime.session import local_frame
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import FEED_TABLES, FEEDS, load_invoices
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.sources.records import for_clinics, load_records, with_common_keys
from vetferry.sources.reexports import REEXPORTS
from vetferry.sources.schema_check import SchemaMismatchError


def normalize_invoice_feeds(spark: SparkSession, export_dir: str) -> DataFrame:
    """Normalize the invoice exports of all five systems into one table with the canonical schema."""
    return load_invoices(Exports.in_folder(spark, export_dir))


def extract_clinic(
    spark: SparkSession, export_dir: str, clinic: str = "0042"
) -> DataFrame:
    """Extract one clinic's records, unchanged, from multi-clinic exports."""
    records = load_records(Exports.in_folder(spark, export_dir)).stack(with_common_keys)
    return for_clinics(records, clinic).selectExpr(
        "entity",
        "source",
        "clinic_id",
        "source_id AS record_id",
        "parent_id",
        "name",
        "amount_cents",
        "invoice_date",
    )


def check_export_layouts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Validate each invoice export against each system's schema, to identify its source or report mismatches.

    Validation uses schemas only. Rows are counted only for tables that match at least one schema.
    """
    tables = (*FEED_TABLES, REEXPORTS.table)
    exports = Exports.in_folder(spark, export_dir).open(*tables)
    schemas = {feed.source: EXPORT_SCHEMAS[feed.table] for feed in FEEDS}
    results, valid_tables = [], {}
    for table in tables:
        for source, expected_schema in schemas.items():
            try:
                valid_tables[table] = exports.exactly(table, expected_schema)
            except SchemaMismatchError as error:
                results.append(
                    (
                        table,
                        source,
                        False,
                        ",".join(error.missing),
                        ",".join(error.mistyped),
                    )
                )
            else:
                results.append((table, source, True, "", ""))

    result_schema = "table_name STRING, source STRING, accepted BOOLEAN, missing STRING, mistyped STRING"
    results_df = local_frame(spark, results, result_schema)
    labelled_dfs = (
        df.selectExpr(f"'{table}' AS table_name") for table, df in valid_tables.items()
    )
    counts = (
        union_all([results_df.select("table_name").limit(0), *labelled_dfs])
        .groupBy("table_name")
        .count()
    )
    return results_df.join(counts, "table_name", "left").select(
        *results_df.columns, expr("if(accepted, nvl(count, 0), NULL) AS row_count")
    )
