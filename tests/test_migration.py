from __future__ import annotations

import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tests.examples import make_clean_tables, write_exports
from tests.support import (
    row_multiset,
    get_parquet_mtimes,
    get_executed_plan,
    stable_id,
    stopping,
)
from vetferry import Source, TargetStore, run_migration
from vetferry.model import CLIENTS, INVOICE_FIELDS, INVOICES, PAYMENTS, Batch
from vetferry.plans import run
from vetferry.plans.jobs import migrate_source
from vetferry.plans.mapping import UnmappableError, map_invoices
from vetferry.quality.acceptance import (
    AcceptanceError,
    check_sources,
    require_checks_passed,
)
from vetferry.quality.checksums import compute_checksums
from vetferry.reports.previews import preview
from vetferry.sources.feeds import SYSTEM_ONE, SYSTEM_THREE, SYSTEM_TWO, SYSTEMS
from vetferry.sources.schema_check import SchemaMismatchError


@pytest.mark.parametrize("source", SYSTEMS)
def test_all_sources_map_to_equivalent_target_rows(tidy, source):
    def make_target_id(clinic, entity, source_id):
        return stable_id(source, clinic, entity, source_id)

    expected_invoices = [
        ("north", "i1", "Dr New", 1000, "2021-01-01"),
        ("north", "i2", None, 2000, "2021-01-04"),
        ("north", "i3", None, -500, "2021-01-04"),
        ("south", "i1", "Dr New", 4000, "2021-01-04"),
    ] + [("north", "h1", "Dr New", 700, "2018-12-31")] * (source == SYSTEM_ONE)
    north_client_id = make_target_id("north", "client", "c1")
    south_client_id = make_target_id("south", "client", "c1")

    batch = tidy().only(source).batch()
    assert row_multiset(batch.clients) == row_multiset(
        [(north_client_id, "north", "Ida"), (south_client_id, "south", "Max")]
    )
    assert row_multiset(batch.pets) == row_multiset(
        [(make_target_id("north", "pet", "p1"), "north", north_client_id, "Fig")]
    )
    assert row_multiset(batch.invoices) == row_multiset(
        (
            make_target_id(c, "invoice", i),
            source,
            c,
            i,
            make_target_id(c, "client", "c1"),
            *rest,
        )
        for c, i, *rest in expected_invoices
    )
    assert row_multiset(batch.payments) == row_multiset(
        [
            (
                make_target_id("north", "payment", "r1"),
                "north",
                make_target_id("north", "invoice", "i1"),
                1000,
            )
        ]
    )


def test_new_source_requires_only_a_loader(tidy, frame):
    custom_source = Source(
        "o'till",
        lambda _: frame([("north", "t1", "c1", "v1", 5, None)], INVOICE_FIELDS),
    )
    with pytest.raises(ValueError, match="Unknown source"):
        tidy().only(custom_source.name)
    invoice = (
        tidy().with_source(custom_source).only(custom_source.name).invoices().first()
    )
    assert (invoice.id, invoice.vet_name) == (
        stable_id("o'till", "north", "invoice", "t1"),
        "Dr New",
    )


def test_mapping_override_affects_only_its_source(tidy):
    def map_with_redacted_vet(invoices, exports):
        return map_invoices(invoices, exports).withColumn("vet_name", lit("withheld"))

    base_migration = tidy().only(SYSTEM_TWO, SYSTEM_THREE)
    invoices_df = (
        base_migration.with_mapping(SYSTEM_TWO, map_with_redacted_vet)
        .invoices()
        .filter("amount_cents = 1000")
    )
    assert row_multiset(invoices_df.select("source", "vet_name")) == row_multiset(
        [(SYSTEM_TWO, "withheld"), (SYSTEM_THREE, "Dr New")]
    )
    assert base_migration.source(SYSTEM_TWO).mapping is map_invoices


def test_validates_loader_and_mapping_schemas(tidy):
    with pytest.raises(
        SchemaMismatchError, match="loader of till.*invoice_id is missing"
    ):
        tidy().with_source(
            Source("till", lambda exports: exports.table("clinics"))
        ).invoices()
    with pytest.raises(
        SchemaMismatchError, match="mapping of vet_system_two.*id is missing"
    ):
        tidy().with_mapping(SYSTEM_TWO, lambda invoices, _: invoices).invoices()


def test_chained_clinic_filters_intersect(tidy):
    migration = tidy().for_clinics("north").for_clinics("north", "south")
    assert {row.clinic_id for row in migration.exported().stack().collect()} == {
        "north"
    }


def test_mapping_fails_on_null_source(tidy):
    with pytest.raises(PySparkException, match="source is null"):
        tidy(staged_payments=[("north", "r1", "i1", 1, None)]).only(SYSTEM_TWO).table(
            PAYMENTS
        ).collect()


def test_mapping_fails_on_null_amount(tidy):
    with pytest.raises(PySparkException, match="amount_cents is null"):
        tidy(staged_payments=[("north", "r1", "i1", None, SYSTEM_TWO)]).table(
            PAYMENTS
        ).collect()


@pytest.mark.parametrize("validate", [False, True])
def test_run_reports_on_all_clinics_and_publishes_selected_clinic(
    tidy, store, caplog, validate
):
    with caplog.at_level(logging.INFO, "vetferry"):
        report = run_migration(
            tidy(), SYSTEM_ONE, store.root, "south", preview_rows=2, validate=validate
        )

    assert row_multiset(report.input_profile) == row_multiset(
        [(SYSTEM_ONE, 5, 2, 7200, 1, 1, "2018-12-31", "2021-01-04")]
    )
    assert row_multiset(report.preview.select("position", "source_id")) == row_multiset(
        [(1, "h1"), (2, "i1")]
    )
    assert row_multiset(report.inventory) == row_multiset(
        [
            ("invoices", "north", 4, 4),
            ("invoices", "south", 1, 1),
            ("clients", "south", 1, 1),
        ]
        + [(entity, "north", 1, 1) for entity in ("clients", "pets", "payments")]
    )
    assert row_multiset(report.vet_coverage.drop("source")) == row_multiset(
        [
            ("north", 4, 2, 2, "2018-12-31", "2021-01-04"),
            ("south", 1, 1, 0, "2021-01-04", "2021-01-04"),
        ]
    )
    assert row_multiset(report.clinic_totals) == row_multiset(
        [("north", 4, 3200), ("south", 1, 4000)]
    )
    assert row_multiset(report.grand_total) == row_multiset([(7200,)])
    assert report.findings.isEmpty() if validate else report.findings is None
    assert "7200" in caplog.text and "Dr New" in caplog.text
    saved_reports = store.read_reports(SYSTEM_ONE)
    assert saved_reports.keys() == report.tables().keys() and all(
        row_multiset(saved_reports[name]) == row_multiset(df)
        for name, df in report.tables().items()
    )
    assert report.preview.columns == preview(tidy().invoices()).columns
    published_df = store.read_records().select("entity", "clinic_id")
    assert row_multiset(published_df) == row_multiset(
        [("clients", "south"), ("invoices", "south")]
    )


def test_saved_reports_cover_every_clinic_and_entity(spark, store, tmp_path):
    clinics = [f"clinic {i}" for i in range(30)]
    tables = make_clean_tables(clinics=[(clinic, None) for clinic in clinics])
    for name in ("sys3_ledger", "staged_clients", "staged_pets", "staged_payments"):
        tables[name] = [
            (clinic, *row[1:])
            for clinic in clinics
            for row in tables[name]
            if row[0] == "north"
        ]
    migrate_source(
        spark,
        write_exports(tmp_path / "exports", tables),
        SYSTEM_THREE,
        store.root,
        clinics[0],
        run_id="a",
    )

    saved_reports = store.read_reports(SYSTEM_THREE)
    expected_counts = {"clients": 1, "pets": 1, "invoices": 3, "payments": 1}
    assert row_multiset(saved_reports["inventory"]) == row_multiset(
        (entity, clinic, n, n)
        for entity, n in expected_counts.items()
        for clinic in clinics
    )
    assert row_multiset(saved_reports["clinic_totals"]) == row_multiset(
        (clinic, 3, 2500) for clinic in clinics
    )
    assert saved_reports["vet_coverage"].count() == 30


@pytest.mark.parametrize("failing", range(4))
def test_write_failure_leaves_subsequent_tables_unwritten(tidy, store, failing):
    with stopping(TargetStore, "publish_table", call=failing + 1):
        run_migration(tidy(), SYSTEM_TWO, store, "north")
    assert [not df.isEmpty() for df in store.read_batch()] == [
        i < failing for i in range(4)
    ]


def test_null_invoice_columns_are_reported_before_writing(tidy, store):
    migration = tidy(sys3_ledger=[("south", None, "c1", None, None, None)])
    with pytest.raises(
        UnmappableError,
        match="1 invoices of vet_system_three have a null invoice_id and amount_cents",
    ):
        run_migration(migration, SYSTEM_THREE, store.root, "north")
    assert not Path(store.root).exists()


def test_acceptance_checks_detect_dropped_rows_duplicates_and_changed_dates(tidy):
    def map_with_corruption(invoices, exports):
        mapped_df = map_invoices(invoices, exports).filter("amount_cents <> 1000")
        null_date_df = mapped_df.withColumn(
            "invoice_date", expr("if(amount_cents = 4000, NULL, invoice_date)")
        )
        return null_date_df.union(
            mapped_df.filter("amount_cents = -500").withColumn(
                "client_id", lit("nobody")
            )
        )

    results_df = check_sources(
        tidy()
        .only(SYSTEM_ONE, SYSTEM_TWO)
        .with_mapping(SYSTEM_TWO, map_with_corruption)
    )
    expected_failures = [
        ("invoices_kept", 4, 2),
        ("dates_kept", 4, 4),
        ("signed_total", 6500, -1500),
        ("distinct_ids", 4, 1),
    ]
    expected_failures += [("client_references", 4, 1), ("payment_references", 1, 1)]
    assert row_multiset(results_df.filter("NOT passed")) == row_multiset(
        (SYSTEM_TWO, *row, False) for row in expected_failures
    )
    with pytest.raises(
        AcceptanceError, match="client_references by 1; .*signed_total by -1500"
    ):
        require_checks_passed(results_df)


def test_checksums_distinguish_nulls_placeholders_and_embedded_delimiters(tidy, frame):
    id_name_pairs = [
        ("a", None),
        ("a", "<null>"),
        ("a", "-"),
        ("a", ""),
        ("a|x", "b"),
        ("a", "x|b"),
        ("a1:x", None),
    ]
    empty_batch = Batch(*(df.limit(0) for df in tidy().batch()))
    checksums = {
        compute_checksums(
            empty_batch._replace(clients=frame([(i, "x", n)], CLIENTS.schema))
        )
        .first()
        .checksum
        for i, n in id_name_pairs
    }
    assert len(checksums) == len(id_name_pairs)


def test_findings_do_not_block_the_write(tidy, store):
    migration = tidy(staged_payments=[("north", "r1", "nowhere", 1, SYSTEM_TWO)] * 2)
    report = run_migration(migration, SYSTEM_TWO, store.root, "north", validate=True)
    assert row_multiset(report.findings) == row_multiset(
        [("payments", "duplicate_id", 2), ("payments", "unresolved_invoice_id", 2)]
    )
    assert store.read(PAYMENTS).count() == 2


def test_validation_detects_id_collisions_across_clinics(tidy):
    def map_with_source_ids(invoices, exports):
        return map_invoices(invoices, exports).withColumn("id", col("source_id"))

    report = run_migration(
        tidy().with_mapping(SYSTEM_TWO, map_with_source_ids), SYSTEM_TWO, validate=True
    )
    assert ("invoices", "duplicate_id", 2) in row_multiset(report.findings)


def test_null_key_in_any_clinic_aborts_run_before_writing(tidy, store):
    migration = tidy(staged_pets=[("south", "p1", None, "Fig", SYSTEM_TWO)])
    with pytest.raises(
        UnmappableError, match="1 pets of vet_system_two have a null client_id"
    ):
        run_migration(migration, SYSTEM_TWO, store.root, "north")
    assert not Path(store.root).exists()


@pytest.mark.parametrize(
    "bad",
    [
        {"source": "vet_system_nine"},
        {"clinic": ""},
        {"clinic": None},
        {"output_root": ""},
        {"preview_rows": -1},
        {"preview_rows": 101},
        {"preview_rows": "5"},
        {"validate": "no"},
        {"run_id": ""},
    ],
    ids=str,
)
def test_rejects_invalid_options(tidy, store, bad):
    with pytest.raises(ValueError):
        run_migration(
            tidy(),
            **{
                "source": SYSTEM_TWO,
                "output_root": store.root,
                "clinic": "north",
                **bad,
            },
        )
    assert not Path(store.root).exists()


def test_invoices_are_cached_for_reports_and_unpersisted_on_failure(
    spark, tidy, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        run,
        "preview",
        lambda invoices, _: plans.append(get_executed_plan(invoices.select("id"))),
    )
    with stopping(run, "preview", after=True):
        run_migration(tidy(), SYSTEM_TWO)
    assert "InMemoryTableScan" in plans[0]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_same_run_id_resumes_without_rewriting_completed_tables(tidy, store):
    with stopping(TargetStore, "publish_table", call=3):
        run_migration(tidy(), SYSTEM_TWO, store.root, "north", run_id="night 1")
    completed_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(store.root).items()
        if not path.startswith("_reports")
    }
    assert {path.split("/")[0] for path in completed_mtimes} == {"clients", "pets"}

    run_migration(tidy(), SYSTEM_TWO, store.root, "north", run_id="night 1")
    assert completed_mtimes.items() < get_parquet_mtimes(store.root).items()
    assert store.read(INVOICES).count() == 3 and store.read(PAYMENTS).count() == 1


@pytest.mark.parametrize("rows", [0, 100])
def test_preview_returns_requested_row_count(tidy, rows):
    invoices_df = (
        tidy(sys3_ledger=make_clean_tables()["sys3_ledger"] * 30)
        .only(SYSTEM_THREE)
        .invoices()
    )
    assert [row.position for row in preview(invoices_df, rows).collect()] == list(
        range(1, rows + 1)
    )
