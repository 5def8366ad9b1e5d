"""Check that jobs limit their input scans while still handling hot, null and duplicate keys correctly.

All people, pets and bills are synthetic.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, spark_partition_id, udf

from tests.examples import make_clean_tables, write_exports
from tests.support import (
    force_large_input_plans,
    row_multiset,
    get_executed_plan,
    settings,
)
from vetferry import Exports, Migration, run_migration
from vetferry.model import ENTITIES, Batch
from vetferry.operators.grouping import (
    ROWS_PER_TASK_SETTING,
    SLICE_COLUMN,
    find_rare_groups,
    slice_columns,
)
from vetferry.operators.joins import sparse_lookup_join
from vetferry.operators.skew import (
    ROWS_PER_SLICE_SETTING,
    Sample,
    draw_sample,
    estimate_key_stats,
)
from vetferry.publishing import cleanup, rollout
from vetferry.quality.findings import (
    KeyProfile,
    count_findings,
    build_inventory,
    has_referential_integrity,
)
from vetferry.sinks.table import cluster_for_writing
from vetferry.sources.feeds import SYSTEM_ONE

# (clinic_id, client_id) foreign keys for pets. Only the first two match an existing client.
EDGE_CASE_OWNERS = [("x", "c"), ("x", ""), ("x", None), ("x", "gone"), (None, "c")]


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that increments on every row read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()()), counter


@pytest.fixture
def busy(spark, tmp_path):
    """Yield a migration with hot client and invoice keys and orphans, and a function returning a table's scan count."""
    client_ids = ["c1"] * 298 + ["gone"] * 2
    paid_invoice_ids = ["i0"] * 297 + ["i1", "i299", "lost"]
    tables = make_clean_tables(
        sys1_invoices=[
            ("north", f"i{n}", client_id, "v1", 1, None)
            for n, client_id in enumerate(client_ids)
        ],
        staged_payments=[
            ("north", f"r{n}", invoice_id, 1, SYSTEM_ONE)
            for n, invoice_id in enumerate(paid_invoice_ids)
        ],
    )
    export_dir = write_exports(tmp_path / "exports", tables, files=2)
    dfs = {name: spark.read.parquet(f"{export_dir}/{name}.parquet") for name in tables}
    counters = {}
    for name in ("sys1_invoices", "staged_payments"):
        dfs[name], counters[name] = with_read_counter(dfs[name])
    migration = Migration(Exports.of_frames(spark, dfs)).only(SYSTEM_ONE)
    with force_large_input_plans(spark, 100):
        yield migration, lambda name: counters[name].value / len(tables[name])


def test_quarantine_scans_input_once_per_step(busy, store):
    migration, get_scan_count = busy
    quarantine_df = cleanup.publish_without_orphans(
        store, migration.exported(), migration.exports
    )
    assert row_multiset(quarantine_df.select("source_id", "reason")) == row_multiset(
        [
            ("i298", "no_client"),
            ("i299", "no_client"),
            ("r298", "invoice_quarantined"),
            ("r299", "no_invoice"),
        ]
    )
    assert (
        get_scan_count("sys1_invoices") <= 5 and get_scan_count("staged_payments") <= 4
    )


def test_quarantine_preserves_duplicate_orphans_with_null_id_or_amount(
    spark, tidy, store
):
    payments = [
        ("north", None, "lost", 1, SYSTEM_ONE),
        ("north", "", "", None, SYSTEM_ONE),
    ] * 4
    migration = tidy(staged_payments=payments, staged_pets=[]).only(SYSTEM_ONE)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 1, ROWS_PER_SLICE_SETTING: 3}
    ):
        quarantine_df = cleanup.publish_without_orphans(
            store, migration.exported(), migration.exports
        )
    assert row_multiset(
        quarantine_df.select("source_id", "parent_id", "amount_cents")
    ) == row_multiset(row[1:4] for row in payments)


def test_find_rare_groups_scans_once_and_merges_salted_hot_keys(spark):
    key_expr = "CASE WHEN id % 4 = 0 THEN -1 WHEN id % 4 = 1 THEN NULL ELSE id % 7900 END AS key"
    df = spark.range(0, 8000, numPartitions=4).selectExpr(key_expr, "1L AS n")
    instrumented_df, counter = with_read_counter(df)

    def sum_counts(counts_df):
        return counts_df.groupBy("key", *slice_columns(counts_df)).agg(
            expr("sum(n) AS n")
        )

    with force_large_input_plans(spark, 100):
        actual = row_multiset(
            find_rare_groups(
                instrumented_df,
                ["key"],
                sum_counts,
                "n IN (2, 500, 2000)",
                skew_like=Sample(draw_sample(df)),
            )
        )
    assert actual == row_multiset(df.groupBy("key").count().filter("count > 1"))
    assert counter.value == 8000


def test_find_rare_groups_skips_salting_without_hot_keys(spark):
    with force_large_input_plans(spark, 100):
        actual_df = find_rare_groups(
            spark.range(500),
            ["id"],
            lambda df: df.groupBy("id", *slice_columns(df)).count(),
            "count > 1",
        )
        assert SLICE_COLUMN not in get_executed_plan(actual_df) and actual_df.isEmpty()


@pytest.mark.parametrize(
    "client, resolves", [("c", True), ("gone", False), (None, False)]
)
def test_hot_foreign_key_is_validated_across_all_salt_buckets(
    frame, large, client, resolves
):
    rows_by_entity = {
        "clients": [("c", "x", "Jo"), (None, "x", "Al")],
        "pets": [("p", "x", client, "Rex")] * 24,
    }
    assert (
        has_referential_integrity(
            Batch(*(frame(rows_by_entity.get(e.name, []), e.schema) for e in ENTITIES))
        )
        is resolves
    )


def test_estimates_row_count_and_hot_keys_from_sample(spark):
    df = spark.range(0, 2_000_000, numPartitions=4).selectExpr(
        "if(id % 5 = 0, 0, id) AS key"
    )
    hot_keys, row_count = estimate_key_stats(Sample(draw_sample(df)), ["key"])
    assert hot_keys.table.count() == 1 and hot_keys.total_slices in (4, 5)
    assert row_count == pytest.approx(2_000_000, rel=0.1)


def test_sampled_write_clustering_balances_partitions_and_limits_file_count(spark):
    clinic_expr = "CASE WHEN id < 9 THEN 'tiny' WHEN id % 50 = 1 THEN NULL ELSE string(if(id % 2 = 0, 0, id % 40)) END"
    df = spark.range(0, 2_000_000, numPartitions=4).selectExpr(
        f"{clinic_expr} AS clinic_id", "id"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: 190_000}):
        clustered_df = cluster_for_writing(
            df, "clinic_id", sample=Sample(draw_sample(df))
        )
        unsampled_df = cluster_for_writing(df, "clinic_id", sample=Sample(df.limit(0)))
    assert "rangepartitioning" not in get_executed_plan(clustered_df)
    file_row_counts = (
        clustered_df.groupBy(spark_partition_id(), "clinic_id").count().collect()
    )
    partition_sizes = sum(
        (Counter({partition_id: size}) for partition_id, _, size in file_row_counts),
        Counter(),
    )
    assert partition_sizes.total() == unsampled_df.count() == 2_000_000
    assert len(partition_sizes) == 11 and max(partition_sizes.values()) <= 200_000
    assert len(file_row_counts) < len(partition_sizes) + len(
        {row.clinic_id for row in file_row_counts}
    )


def test_sparse_lookup_join_scans_once_when_matches_are_reused(spark):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 7) AS key", "id")
    lookup_df = (
        spark.range(4000)
        .selectExpr("nullif(id % 500, 8) AS key", "id AS value")
        .filter("id < 510")
    )
    instrumented_df, counter = with_read_counter(df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        matched_df = sparse_lookup_join(instrumented_df, lookup_df, ["key"]).filter(
            "value IS NOT NULL"
        )
        assert (
            row_multiset(matched_df) == row_multiset(df.join(lookup_df, "key"))
            and matched_df.count() == 1012
        )
    assert counter.value == 6000


def test_rollout_scans_input_once_per_step(busy, store):
    migration, get_scan_count = busy
    rollout.roll_out(store, migration)
    assert row_multiset(rollout.read_rollout_status(store)) == row_multiset(
        [("north", 603, 3, "published"), ("south", 1, 0, "published")]
    )
    assert store.read_records().count() == 604
    assert (
        get_scan_count("sys1_invoices") <= 6 and get_scan_count("staged_payments") <= 6
    )


@pytest.fixture
def odd_records(frame):
    """Return deliberately corrupted records with enough null, blank and duplicate IDs to trigger salting."""
    common_schema = "source STRING, clinic_id STRING"
    clients = [("s", "x", key) for key in ["c", *[""] * 8, *[None] * 8]]
    pets = [
        ("s", clinic, f"{clinic} {owner} {n}", owner)
        for clinic, owner in EDGE_CASE_OWNERS
        for n in range(8)
    ]
    return Batch(
        frame(clients, f"{common_schema}, client_id STRING"),
        frame(pets, f"{common_schema}, pet_id STRING, client_id STRING"),
        frame(
            [],
            f"{common_schema}, invoice_id STRING, client_id STRING, amount_cents BIGINT",
        ),
        frame(
            [],
            f"{common_schema}, payment_id STRING, invoice_id STRING, amount_cents BIGINT",
        ),
    )


@pytest.mark.parametrize("broadcast_limit", [-1, 4000])
def test_findings_are_complete_for_hot_null_and_blank_ids(
    spark, odd_records, broadcast_limit
):
    expected = [
        ("clients", "s", "x", "", "duplicate_id"),
        ("clients", "s", "x", None, "missing_id"),
    ] * 8
    expected += [
        ("pets", "s", c, f"{c} {o} {n}", "unresolved_client_id")
        for c, o in EDGE_CASE_OWNERS[2:]
        for n in range(8)
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            ROWS_PER_SLICE_SETTING: 3,
        },
    ):
        assert row_multiset(
            KeyProfile.of_exports(
                odd_records, Batch(*map(draw_sample, odd_records))
            ).findings()
        ) == row_multiset(expected)


def test_orphan_detection_shuffles_child_rows_at_most_once(spark, odd_records):
    with force_large_input_plans(spark, 20), settings(
        spark, {ROWS_PER_TASK_SETTING: 2}
    ):
        plan = get_executed_plan(KeyProfile.of_exports(odd_records).findings())
    assert len(re.findall(r"Exchange hashpartitioning\(.*reference", plan)) == 2


def test_run_validates_records_in_one_scan(busy, store):
    migration, get_scan_count = busy
    report = run_migration(migration, SYSTEM_ONE, store, "north", validate=True)
    expected = [
        ("invoices", "unresolved_client_id", 2),
        ("payments", "unresolved_invoice_id", 1),
    ]
    assert row_multiset(report.findings) == row_multiset(expected)
    assert ("invoices", "north", 301, 301) in row_multiset(report.inventory)
    assert get_scan_count("staged_payments") <= 4


def test_key_profile_does_not_double_count_hot_null_and_blank_ids(
    odd_records, either_size
):
    counts_df = KeyProfile.of_exports(odd_records).tally("clinic_id")
    assert row_multiset(build_inventory(counts_df)) == row_multiset(
        [("clients", "x", 17, 2), ("pets", "x", 32, 32), ("pets", None, 8, 8)]
    )
    assert row_multiset(count_findings(counts_df)) == row_multiset(
        [("x", "clients", code, 8) for code in ("duplicate_id", "missing_id")]
        + [
            ("x", "pets", "unresolved_client_id", 16),
            (None, "pets", "unresolved_client_id", 8),
        ]
    )


def test_hot_id_shared_across_clinics_is_flagged_as_duplicate_in_each(frame, large):
    rows_by_entity = {
        "clients": [("c", f"clinic {i}", "Jo") for i in range(8)]
        + [("", "clinic 0", "Al")]
    }
    profile = KeyProfile.of_targets(
        Batch(*(frame(rows_by_entity.get(e.name, []), e.schema) for e in ENTITIES))
    )
    assert row_multiset(count_findings(profile.tally())) == row_multiset(
        [("clients", "duplicate_id", 8), ("clients", "missing_id", 1)]
    )
