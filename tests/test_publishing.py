"""Tests for operations on a published store. All exports are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.examples import FEBRUARY, JANUARY, MARCH, make_clean_tables, write_exports
from tests.support import row_multiset, get_parquet_mtimes, stable_id, stopping
from vetferry import Exports, TargetStore, run_migration
from vetferry.model import CLIENTS, INVOICES, PAYMENTS, PETS
from vetferry.plans.mapping import (
    LOOKUP_TABLES,
    UnmappableError,
    map_invoices,
    map_invoices_as_of_date,
)
from vetferry.publishing import cleanup, jobs, merging, rollout, updates, vet_names
from vetferry.publishing.loading import publish_migration, publish_standalone
from vetferry.quality.jobs import validate_store, verify_store
from vetferry.sinks.table import PartitionedTable
from vetferry.sources.exports import MissingExportError
from vetferry.sources.feeds import (
    SYSTEM_FOUR,
    SYSTEM_ONE,
    SYSTEM_THREE,
    SYSTEM_TWO,
    SYSTEMS,
    get_feeds,
)
from vetferry.sources.records import STAGED_TABLES
from vetferry.sources.schema_check import SchemaMismatchError
from vetferry.sources.standalone import STANDALONE_NAMES

INCREMENTAL_INVOICES = [
    ("north", "i1", "c1", "v1", 1, None, JANUARY),
    ("north", "i1", "c1", "v1", 1100, None, FEBRUARY),
    ("north", "i4", "c1", None, 40, None, FEBRUARY),
    ("north", "i5", "c1", None, 50, None, MARCH),
    ("north", None, "c1", None, None, None, MARCH),
]


@pytest.fixture
def published(tidy, store):
    """Return a store populated with system one's current invoices."""
    store.publish_table(INVOICES, tidy(sys1_archive=[]).only(SYSTEM_ONE).invoices())
    return store


def read_invoice_amounts(store: TargetStore) -> list[int]:
    return sorted(row.amount_cents for row in store.read(INVOICES).collect())


def get_south_partition_files(store: TargetStore) -> dict:
    return get_parquet_mtimes(f"{store.root}/invoices/clinic_id=south")


def test_publish_all_sources_is_idempotent(spark, store, tmp_path):
    exports_dir = write_exports(tmp_path / "exports", make_clean_tables())
    first_run, second_run = (
        row_multiset(jobs.publish_all_sources(spark, exports_dir, store.root))
        for _ in range(2)
    )
    assert first_run == second_run and first_run.total() == 41


def test_publish_all_sources_rejects_null_source_before_writing(spark, store, tmp_path):
    exports_dir = write_exports(
        tmp_path / "exports",
        make_clean_tables(staged_pets=[("north", "p1", "c1", "Fig", None)]),
    )
    with pytest.raises(UnmappableError, match="null source"):
        jobs.publish_all_sources(spark, exports_dir, store.root)
    assert not get_parquet_mtimes(store.root)


@pytest.mark.parametrize("mapping", [map_invoices, map_invoices_as_of_date])
def test_publish_migration_writes_mapped_invoices(tidy, store, mapping):
    migration = tidy().with_mapping(SYSTEM_ONE, mapping)
    publish_migration(store, migration)
    assert row_multiset(store.read(INVOICES)) == row_multiset(migration.invoices())


def test_republish_uses_latest_valid_export_and_preserves_ids(tidy, published):
    south_files = get_south_partition_files(published)
    exports = tidy(sys1_reexports=INCREMENTAL_INVOICES).exports
    for _ in range(2):
        assert updates.republish_from_latest_exports(published, exports, "north") == {
            "north": FEBRUARY
        }
        assert read_invoice_amounts(published) == [40, 1100, 4000]
    corrected_invoice = published.read(INVOICES).filter("amount_cents = 1100").first()
    assert corrected_invoice.id == stable_id(SYSTEM_ONE, "north", "invoice", "i1")
    assert get_south_partition_files(published) == south_files


@pytest.mark.parametrize("mapping", [map_invoices, map_invoices_as_of_date])
def test_refresh_store_preserves_archive_and_other_sources(
    spark, tidy, store, tmp_path, mapping
):
    archive = [
        ("north", "h1", "c1", None, 7, None),
        ("north", "i3", "c1", None, 8, None),
    ]
    payments = make_clean_tables()["staged_payments"] + [
        ("north", "r2", "h1", 7, SYSTEM_ONE)
    ]
    publish_migration(
        store,
        tidy(sys1_archive=archive, staged_payments=payments).with_mapping(
            SYSTEM_ONE, mapping
        ),
    )
    other_source_rows = row_multiset(
        store.read(INVOICES).filter(col("source") != SYSTEM_ONE)
    )
    south_files = get_south_partition_files(store)
    reexport_tables = {"sys1_reexports": INCREMENTAL_INVOICES} | {
        name: make_clean_tables()[name] for name in LOOKUP_TABLES
    }
    exports_dir = write_exports(tmp_path / "later", reexport_tables)

    with stopping(PartitionedTable, "_write", after=True):
        jobs.refresh_store(spark, exports_dir, store.root)
    jobs.refresh_store(spark, exports_dir, store.root)
    assert sorted(
        row[6]
        for row in (row_multiset(store.read(INVOICES)) - other_source_rows).elements()
    ) == [7, 8, 40, 1100, 4000]
    assert (
        other_source_rows <= row_multiset(store.read(INVOICES))
        and get_south_partition_files(store) == south_files
    )
    assert validate_store(spark, store.root).isEmpty()
    assert all("/clinic_id=" in path for path in get_parquet_mtimes(store.root))


def test_migrated_archive_survives_republish_and_is_not_duplicated_by_backfill(
    tidy, store
):
    migration = tidy(sys1_reexports=INCREMENTAL_INVOICES)
    run_migration(migration, SYSTEM_ONE, store, "north")
    updates.republish_from_latest_exports(store, migration.exports)
    assert read_invoice_amounts(store) == [40, 700, 1100]
    updates.add_archive(store, migration.exports)
    assert read_invoice_amounts(store) == [40, 700, 1100]


@pytest.mark.parametrize("stop_after_rewrite", [False, True])
def test_refresh_vet_names_syncs_with_directory_and_logs_each_change_once(
    tidy, store, stop_after_rewrite
):
    ledger = [
        ("north", "i1", "c1", vet, 1, None) for vet in ("v1", "v1", "v2", None)
    ] + [("south", "i1", "c1", None, 1, None)]
    migration = tidy(
        sys3_ledger=ledger, sys1_invoices=ledger[:1], sys1_archive=[]
    ).only(SYSTEM_ONE, SYSTEM_THREE)
    publish_migration(
        store, migration.with_mapping(SYSTEM_ONE, map_invoices_as_of_date)
    )
    south_files = get_south_partition_files(store)
    versions = tidy(vet_versions=[("v2", "Dr Back", True, None, 1)]).exports.table(
        "vet_versions"
    )

    with stopping(PartitionedTable, "rewrite", after=stop_after_rewrite):
        vet_names.refresh_vet_names(store, versions)
    vet_names.refresh_vet_names(store, versions)
    assert row_multiset(store.read(INVOICES).select("vet_name")) == row_multiset(
        [("Dr Back",)] + [(None,)] * 5
    )
    vet_names.refresh_vet_names(store, migration.exports.table("vet_versions"))

    changes = [("Dr New", None)] * 2 + [(None, "Dr Back")]
    change_log = vet_names.read_name_changes(store).select(
        "old_vet_name", "new_vet_name", "refresh"
    )
    assert row_multiset(change_log) == row_multiset(
        [(old, new, 1) for old, new in changes]
        + [(new, old, 2) for old, new in changes]
    )
    assert get_south_partition_files(store) == south_files


def test_client_merge_reassigns_pets_and_invoices_to_min_stable_id(
    spark, tidy, store, either_size
):
    client_names = {
        "a": ["Ida Roe"],
        "b": [" IDA  roe", "Ida Kay"],
        "c": ["ida kay"],
        "d": ["Ida Roe"],
        " ": ["Ida Roe"],
    }
    pet_names = {
        "a": ["Fig"],
        "b": ["fig ", "Rex"],
        "c": ["Rex"],
        "d": ["Tom"],
        " ": ["Fig"],
    }
    migration = tidy(
        staged_clients=[
            ("north", client, name, SYSTEM_THREE)
            for client in client_names
            for name in client_names[client]
        ],
        staged_pets=[
            ("north", client + pet, client, pet, SYSTEM_THREE)
            for client in client_names
            for pet in pet_names[client]
        ],
        sys3_ledger=[
            ("north", client, client, None, 1, None) for client in client_names
        ],
    ).only(SYSTEM_THREE)
    merging.publish_merged(store, migration.exported(), migration.exports)

    ids = {
        client: stable_id(SYSTEM_THREE, "north", "client", client)
        for client in client_names
    }
    surviving_ids = ids | dict.fromkeys("abc", min(ids[client] for client in "abc"))
    assert {row.id for row in store.read(CLIENTS).collect()} == set(
        surviving_ids.values()
    )
    assert (
        dict(store.read(INVOICES).select("source_id", "client_id").collect())
        == surviving_ids
    )
    assert row_multiset(store.read(PETS).select("client_id")) == row_multiset(
        (surviving_ids[client],) for client in client_names for _ in pet_names[client]
    )
    merges = spark.read.parquet(f"{store.root}/{merging.MERGES_TABLE}").select(
        "id", "surviving_id"
    )
    assert row_multiset(merges) == row_multiset(
        (ids[client], surviving_ids[client])
        for client in client_names
        if ids[client] != surviving_ids[client]
    )


def make_standalone_tables(exports: Exports, source: str) -> dict:
    tables = {
        name: exports.table(name)
        for name in (*LOOKUP_TABLES, *(feed.table for feed in get_feeds(source)))
    }
    tables |= {
        name: exports.table(name).filter(col("source_system") == source)
        for name in STAGED_TABLES
    }
    return {
        STANDALONE_NAMES.get(name, name): df.select(*reversed(df.columns)).drop(
            "source_system"
        )
        for name, df in tables.items()
    }


@pytest.mark.parametrize("source", SYSTEMS)
def test_publish_standalone_migrates_single_source_exports(spark, tidy, store, source):
    publish_standalone(
        store,
        Exports.of_frames(spark, make_standalone_tables(tidy().exports, source)),
        source,
    )
    assert row_multiset(store.read_batch().stack()) == row_multiset(
        tidy().only(source).batch().stack()
    )


def test_standalone_errors_use_standalone_table_names(spark, tidy, store, tmp_path):
    tables = make_standalone_tables(tidy().exports, SYSTEM_TWO)
    with pytest.raises(
        SchemaMismatchError, match="^pets does not fit its layout: name is missing"
    ):
        publish_standalone(
            store,
            Exports.of_frames(spark, tables | {"pets": tables["pets"].drop("name")}),
            SYSTEM_TWO,
        )
    with pytest.raises(MissingExportError, match="called sales$"):
        jobs.migrate_standalone(spark, str(tmp_path), SYSTEM_TWO, store.root)
    assert not get_parquet_mtimes(store.root)


def test_republish_skips_entire_export_with_invalid_rows(tidy, published):
    mtimes_before = get_parquet_mtimes(published.root)
    assert (
        updates.republish_from_latest_exports(
            published, tidy(sys1_reexports=INCREMENTAL_INVOICES[3:]).exports, "north"
        )
        == {}
    )
    assert get_parquet_mtimes(published.root) == mtimes_before


def test_merge_reexports_upserts_without_deleting(spark, tidy, published):
    south_files = get_south_partition_files(published)
    for _ in range(2):
        updates.merge_reexports(
            published, tidy(sys1_reexports=INCREMENTAL_INVOICES).exports
        )
        assert read_invoice_amounts(published) == [-500, 40, 50, 1100, 2000, 4000]
    assert get_south_partition_files(published) == south_files
    unmappable_df = spark.read.parquet(f"{published.root}/{updates.UNMAPPABLE_TABLE}")
    assert [row.reason for row in unmappable_df.collect()] == [
        "invoice_id,amount_cents"
    ]


def test_backfill_appends_only_missing_rows(tidy, published):
    current_invoice = make_clean_tables()["sys1_invoices"][0]
    archive = [current_invoice, *[("north", "h1", "c1", None, 7, None)] * 3]
    mtimes_before = get_parquet_mtimes(published.root)

    updates.add_archive(published, tidy(sys1_archive=archive[:2]).exports)
    updates.add_archive(published, tidy(sys1_archive=archive).exports)
    assert read_invoice_amounts(published) == [-500, 7, 7, 7, 1000, 1000, 2000, 4000]
    mtimes_after = get_parquet_mtimes(published.root)
    assert mtimes_before.items() < mtimes_after.items()

    updates.add_archive(published, tidy(sys1_archive=archive, vet_versions=[]).exports)
    assert get_parquet_mtimes(published.root) == mtimes_after


def test_backfill_is_idempotent_after_merge(tidy, published):
    exports = tidy(sys1_reexports=INCREMENTAL_INVOICES).exports
    for operation in (
        updates.add_archive,
        updates.merge_reexports,
        updates.add_archive,
    ):
        operation(published, exports)
    assert read_invoice_amounts(published).count(700) == 1


def test_backfill_requires_exact_column_types(spark, tidy, published):
    int_amount_df = (
        tidy().exports.table("sys1_archive").withColumn("amount_cents", lit(7))
    )
    with pytest.raises(SchemaMismatchError, match="amount_cents is int"):
        updates.add_archive(
            published, Exports.of_frames(spark, {"sys1_archive": int_amount_df})
        )


def test_maintenance_jobs_run_on_published_store(spark, published, tmp_path):
    exports_dir = write_exports(
        tmp_path / "exports", make_clean_tables(sys1_reexports=INCREMENTAL_INVOICES)
    )
    root = published.root

    def get_total_cents(summary_df):
        return summary_df.filter("source IS NULL").first().amount_cents

    assert get_total_cents(jobs.backfill_store(spark, exports_dir, root)) == 7200
    assert {
        row.source
        for row in jobs.reconcile_store(spark, exports_dir, root)
        .filter("matches")
        .collect()
    } == {SYSTEM_ONE}
    assert get_total_cents(jobs.merge_into_store(spark, exports_dir, root)) == 7390
    assert (
        get_total_cents(jobs.republish_in_store(spark, exports_dir, root, "north"))
        == 1840
    )
    assert row_multiset(jobs.withdraw_from_store(spark, root, "north")) == row_multiset(
        [("invoices", "south", 1, 4000)]
    )


def test_validate_store_detects_partial_publish(spark, tidy, store):
    store.publish(tidy().only(SYSTEM_TWO).batch())
    publish_steps = store.publish_in_order(
        tidy().only(SYSTEM_FOUR).batch(), "north", "takeover"
    )
    assert [next(publish_steps), next(publish_steps)] == ["clients", "pets"]
    mtimes_before = get_parquet_mtimes(store.root)
    assert row_multiset(validate_store(spark, store.root)) == row_multiset(
        [("invoices", "north", "unresolved_client_id", 3)]
    )
    assert get_parquet_mtimes(store.root) == mtimes_before

    assert list(publish_steps) == ["invoices", "payments"]
    assert validate_store(spark, store.root).isEmpty()


def test_verify_store_detects_changes_when_totals_match(spark, tidy, store, tmp_path):
    store.publish(tidy().batch())
    renamed_vet = [("v1", "Dr Married", True, "2022-01-01", 1)]
    moved_pet = [("south", "p1", "c1", "Fig", SYSTEM_ONE)]
    exports_dir = write_exports(
        tmp_path / "exports",
        make_clean_tables(vet_versions=renamed_vet, staged_pets=moved_pet),
    )
    assert {
        (row.entity, row.clinic_id): row.status
        for row in verify_store(spark, exports_dir, store.root).collect()
    } == {
        ("clients", "north"): "current",
        ("clients", "south"): "current",
        ("pets", "north"): "surplus",
        ("pets", "south"): "unpublished",
        ("invoices", "north"): "different",
        ("invoices", "south"): "different",
        ("payments", "north"): "current",
    }


@pytest.fixture
def graded(tidy):
    """Return a clean migration plus clinics 'edge' (2/100 invalid rows), 'poor' (2/99) and 'unused' (no rows)."""
    tables = make_clean_tables()
    clients = [
        (clinic, f"c{max(n, 1)}", "x", SYSTEM_TWO)
        for clinic, size in [("edge", 100), ("poor", 99)]
        for n in range(size)
    ]
    clinics = tables["clinics"] + [
        (clinic, None) for clinic in ("edge", "poor", "unused")
    ]
    return tidy(
        staged_clients=tables["staged_clients"] + clients, clinics=clinics
    ).only(SYSTEM_TWO)


def get_rollout_statuses(store: TargetStore) -> dict[str, str]:
    return dict(
        rollout.read_rollout_status(store).select("clinic_id", "status").collect()
    )


def test_resumed_rollout_publishes_only_remaining_clinics(graded, store):
    with stopping(rollout, "publish_migration", call=2, after=True):
        rollout.roll_out(store, graded, clinics_per_wave=1)
    assert get_rollout_statuses(store) == {
        "edge": "published",
        "poor": "held",
        "unused": "empty",
    }
    edge_mtimes = get_parquet_mtimes(f"{store.root}/clients/clinic_id=edge")

    rollout.roll_out(store, graded, clinics_per_wave=1)
    assert row_multiset(
        store.read_records().groupBy("clinic_id").count()
    ) == row_multiset([("edge", 100), ("north", 6), ("south", 2)])
    assert get_parquet_mtimes(f"{store.root}/clients/clinic_id=edge") == edge_mtimes


def test_rollout_reevaluates_held_clinics_with_new_threshold(spark, graded, store):
    rollout.roll_out(store, graded, max_fault_share=0)
    assert (
        get_rollout_statuses(store)["edge"],
        get_rollout_statuses(store)["north"],
    ) == ("held", "published")
    assert spark.read.parquet(f"{store.root}/{rollout.FINDINGS_TABLE}").count() == 4
    rollout.roll_out(store, graded, max_fault_share=0.5)
    assert set(get_rollout_statuses(store).values()) == {"published", "empty"}
    with pytest.raises(ValueError):
        rollout.roll_out(store, graded, max_fault_share=2)


def test_invoice_quarantine_cascades_to_payments(tidy, store, either_size):
    invoices = [
        ("north", invoice, client, None, 1, None)
        for invoice, client in [("i1", "c1"), ("i1", "gone"), ("i2", "gone")]
    ]
    payments = [
        ("north", f"for {invoice}", invoice, 1, SYSTEM_ONE)
        for invoice in ("i1", "i2", "i3")
    ]
    migration = tidy(
        sys1_invoices=invoices, sys1_archive=[], staged_payments=payments
    ).only(SYSTEM_ONE)
    quarantine_df = cleanup.publish_without_orphans(
        store, migration.exported(), migration.exports
    )

    assert row_multiset(quarantine_df.select("source_id", "reason")) == row_multiset(
        [
            ("i1", "no_client"),
            ("i2", "no_client"),
            ("for i2", "invoice_quarantined"),
            ("for i3", "no_invoice"),
        ]
    )
    assert (
        store.read_records().count() + quarantine_df.count()
        == migration.exported().stack().count()
    )


def test_existing_orphans_fail_post_publish_check(tidy, store, frame):
    store.publish_table(
        PAYMENTS, frame([("stale", "west", "nowhere", 1)], PAYMENTS.schema)
    )
    migration = tidy().only(SYSTEM_TWO)
    with pytest.raises(cleanup.PublishCheckError, match="nowhere"):
        cleanup.publish_without_orphans(store, migration.exported(), migration.exports)


def test_each_reexported_row_is_either_mapped_or_quarantined(tidy, store):
    quarantine_df = cleanup.map_or_quarantine_reexports(
        store, tidy(sys1_reexports=INCREMENTAL_INVOICES).exports
    )
    assert row_multiset(quarantine_df.drop("source", "reason")) == row_multiset(
        INCREMENTAL_INVOICES[4:]
    )
    mapped_df = store.read_invoice_origins().select("source_id", "exported_at")
    assert row_multiset(mapped_df) == row_multiset(
        (row[1], row[6]) for row in INCREMENTAL_INVOICES[:4]
    )


def test_deduplicate_accounts_for_every_input_row(tidy, either_size):
    current_rows = [("north", "i1", "c1", None, 5, "2021-01-01")] * 9 + [
        ("north", " ", "c1", None, 3, None)
    ] * 2
    archived_rows = [("north", "i1", "c1", None, 70, "2030-01-01")]
    invoices = (
        tidy(sys1_invoices=current_rows, sys1_archive=archived_rows)
        .only(SYSTEM_ONE)
        .exported_invoices()
    )
    deduplicated_df, discarded_df = cleanup.deduplicate(
        invoices.selectExpr("*", "amount_cents <> 70 AS is_current")
    )

    assert row_multiset(
        deduplicated_df.select("amount_cents", "dropped_rows", "dropped_cents")
    ) == row_multiset([(5, 9, 110)])
    assert row_multiset(discarded_df.groupBy("reason").count()) == row_multiset(
        [("duplicate", 9), ("missing_id", 2)]
    )
    assert row_multiset(deduplicated_df.select(*invoices.columns)) + row_multiset(
        discarded_df.select(*invoices.columns)
    ) == row_multiset(invoices)
