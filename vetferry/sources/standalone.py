"""Adapter for a single billing system's exports, which use native table names and have no source column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vetferry.sources.exports import Exports
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.sources.schema_check import validate_schema

# Maps each table name in a multi-system export to its name in a standalone export.
STANDALONE_NAMES = {
    "sys1_invoices": "invoices",
    "sys1_archive": "archived_invoices",
    "sys2_sales": "sales",
    "sys3_ledger": "ledger",
    "sys4_documents": "documents",
    "sys5_charges": "charges",
    "staged_clients": "clients",
    "staged_pets": "pets",
    "staged_payments": "payments",
    "vet_versions": "vets",
}


def adapt_standalone_exports(exports: Exports, source: str) -> Exports:
    """Adapt one system's exports to the names and schemas other jobs expect. Errors report the native table names."""

    def load_export(name: str) -> DataFrame:
        native_name = STANDALONE_NAMES.get(name, name)
        schema = EXPORT_SCHEMAS.get(name, StructType())
        required_schema = StructType(
            [field for field in schema if field.name != "source_system"]
        )
        df = validate_schema(
            exports.unchecked(native_name), required_schema, native_name, exact=False
        )
        return (
            df
            if required_schema == schema
            else df.withColumn("source_system", lit(source))
        )

    return Exports(exports.spark, load_export)
