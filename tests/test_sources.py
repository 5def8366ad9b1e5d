from __future__ import annotations

import pytest

from tests.support import row_multiset
from vetferry import Exports
from vetferry.model import BIGINT, TEXT, columns
from vetferry.sources.exports import MissingExportError
from vetferry.sources.feeds import ARCHIVE, CHARGES, CURRENT, SALES, load_invoices
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.sources.records import for_clinics
from vetferry.sources.schema_check import SchemaMismatchError, validate_schema

SCHEMA = columns(id=TEXT, cents=BIGINT, place=columns(id=TEXT))


def test_validate_schema_ignores_column_order_extra_columns_and_nullability(spark):
    df = spark.sql(
        "SELECT named_struct('id', 'x') AS place, 0 AS extra, 1L AS cents, 'a' AS id"
    )
    assert validate_schema(df, SCHEMA, "feed") is df


def test_validate_schema_reports_all_mismatches_in_one_error(spark):
    df = spark.sql(
        "SELECT 'a' AS ID, 1 AS cents, named_struct('Id', 'x') AS place, 1 AS z, 2 AS z"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="id is missing; cents is int instead of bigint.*z is repeated",
    ) as error:
        validate_schema(df, SCHEMA, "feed")
    assert (error.value.missing, error.value.mistyped, error.value.repeated) == (
        ["id"],
        ["cents", "place"],
        ["z"],
    )


def test_loaders_widen_numeric_types_but_reject_strings(spark, tidy):
    def load_sales(gross_expr: str):
        sales = tidy().exports.table(SALES.table)
        modified_sales = sales.selectExpr(
            *(name for name in sales.columns if name != "gross"),
            f"{gross_expr} AS gross",
        )
        return SALES.load(Exports.of_frames(spark, {SALES.table: modified_sales}))

    assert load_sales("19.99D").first().amount_cents == 1999
    with pytest.raises(SchemaMismatchError, match="gross is string"):
        load_sales("'19.99'")


def test_missing_exports_raise_for_every_backend(spark, tmp_path):
    backends = [
        Exports.in_folder(spark, str(tmp_path)),
        Exports.in_catalog(spark, "global_temp"),
    ]
    for exports in (*backends, Exports.of_frames(spark, {})):
        with pytest.raises(MissingExportError, match="absent, also_absent"):
            exports.open("absent", "also_absent")


def test_exports_can_be_catalog_tables(spark, tidy):
    tidy().exports.table("clinics").createOrReplaceGlobalTempView("clinics")
    assert Exports.in_catalog(spark, "global_temp").table("clinics").count() == 2
    spark.catalog.dropGlobalTempView("clinics")


def test_archive_columns_are_resolved_by_name(spark, tidy):
    tables = {
        feed.table: tidy().exports.table(feed.table) for feed in (CURRENT, ARCHIVE)
    }
    tables[ARCHIVE.table] = tables[ARCHIVE.table].select(
        *reversed(EXPORT_SCHEMAS[ARCHIVE.table].names)
    )
    invoices = load_invoices(Exports.of_frames(spark, tables), [CURRENT, ARCHIVE])
    assert (
        "vet_system_one",
        "north",
        "h1",
        "c1",
        "v1",
        700,
        "2018-12-31",
    ) in row_multiset(invoices)


def test_amount_is_negated_only_when_credit_flag_is_true(frame):
    amounts_and_flags = [(5, True), (5, False), (5, None), (-5, True)]
    charges = frame(
        [
            ("n", "1", "c", None, cents, is_credit, None)
            for cents, is_credit in amounts_and_flags
        ],
        EXPORT_SCHEMAS[CHARGES.table],
    )
    assert [row.amount_cents for row in CHARGES.normalize(charges).collect()] == [
        -5,
        5,
        5,
        5,
    ]


@pytest.mark.parametrize("clinic", ["", " ", None, 42])
def test_clinic_id_must_be_non_blank_string(tidy, clinic):
    with pytest.raises(ValueError):
        for_clinics(tidy().exported_invoices(), clinic)
