"""Test that task count, not task size, scales with the input and that irrelevant rows are not shuffled.

All clients, pets and invoices are synthetic test data.
"""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    force_large_input_plans,
    assert_same_table,
    row_multiset,
    data_folder,
    get_executed_plan,
    run_sql,
    settings,
)
from vetferry import Exports, Migration
from vetferry.catalog import jobs
from vetferry.expected import load_expected_sql
from vetferry.model import Batch
from vetferry.operators.grouping import ROWS_PER_TASK_SETTING, apply_per_key
from vetferry.operators.joins import LOOKUP_JOIN_TYPES, lookup_join
from vetferry.publishing.rollout import _build_rollout_decisions
from vetferry.quality.findings import KeyProfile
from vetferry.quality.repairs import suggest_parents


def max_stage_tasks(spark, name: str, rows_per_task: int, **options) -> int:
    """Run a job, check its result against the reference SQL and return the maximum task count of any stage."""
    context = spark.sparkContext
    job = jobs()[name]
    data_dir = data_folder("sf0.001")
    job_group_id = uuid.uuid4().hex
    context.setJobGroup(job_group_id, name)
    try:
        with force_large_input_plans(spark, 100), settings(
            spark, {ROWS_PER_TASK_SETTING: rows_per_task}
        ):
            assert_same_table(
                job(spark, data_dir, **options).toArrow(),
                run_sql(data_dir, load_expected_sql(job)),
            )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    job_infos = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def max_shuffle_partitions(df, column: str) -> int:
    """Return the maximum partition count among the plan's hash exchanges whose key includes `column`."""
    return max(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\([^)]*\b{column}#[^)]*, (\d+)\)",
                get_executed_plan(df),
            ),
        )
    )


def test_apply_per_key_scales_partitions_and_keeps_hot_keys_distributed(spark):
    df = spark.range(0, 8000, numPartitions=4).selectExpr(
        "if(id < 4000, id, if(id % 2 = 0, -1, NULL)) AS key"
    )
    with force_large_input_plans(spark, 100), settings(
        spark, {ROWS_PER_TASK_SETTING: 200}
    ):
        counts = apply_per_key(
            df, ["key"], lambda subset_df: subset_df.groupBy("key").count()
        )
        assert row_multiset(counts) == row_multiset(df.groupBy("key").count())
        assert max(row_multiset(counts.select(spark_partition_id())).values()) <= 200
        task_assignments = apply_per_key(
            df,
            ["key"],
            lambda subset_df: subset_df.withColumn("task", spark_partition_id()),
        )
        assert len({task for key, task in task_assignments.collect() if key == -1}) == 2


def test_acceptance_checks_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "source_acceptance_checks", rows_per_task=100) >= 100


def test_id_reuse_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "source_id_reuse", rows_per_task=100) >= 55


def test_statements_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "client_statements", rows_per_task=50) >= 50


def test_opening_balances_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "client_opening_balances", rows_per_task=100) >= 50


def test_crosswalk_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "stable_id_crosswalk", rows_per_task=100) >= 55


def test_findings_summary_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "findings_summary", rows_per_task=200) >= 50


def test_batch_findings_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "batch_findings", rows_per_task=200) >= 50


def test_gated_rollout_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "gated_rollout", rows_per_task=200) >= 50


def test_orphan_references_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "orphan_references", rows_per_task=200) >= 50


def test_repair_candidates_task_count_scales_with_input(spark):
    assert max_stage_tasks(spark, "orphan_repair_candidates", rows_per_task=200) >= 50


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
@pytest.mark.parametrize("hot_rows", [0, 800])
def test_large_lookup_join_bounds_partition_size_and_preserves_null_and_duplicate_keys(
    spark, how, hot_rows
):
    key_expr = f"CASE WHEN id % 400 = 1 THEN NULL WHEN id % 2000 < {hot_rows // 4} THEN 0 ELSE id END AS key"
    df = spark.range(0, 8000, numPartitions=4).selectExpr(key_expr, "id")
    lookup_df = spark.range(4200).selectExpr(
        "nullif(id % 4000 * 2, 2) AS key", "id AS value"
    )
    with force_large_input_plans(spark, 100), settings(
        spark, {ROWS_PER_TASK_SETTING: 100}
    ):
        joined_rows = (
            lookup_join(df, lookup_df, ["key"], how)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert row_multiset(row[:-1] for row in joined_rows) == row_multiset(
        df.join(lookup_df, "key", how)
    )
    assert (
        max(row_multiset([row.task] for row in joined_rows if row.key).values())
        <= 2 * len(joined_rows) / 80
    )


def test_missing_parent_join_partitions_scale_with_input(spark):
    with force_large_input_plans(spark, 100), settings(
        spark, {ROWS_PER_TASK_SETTING: 200}
    ):
        assert (
            max_shuffle_partitions(
                jobs()["batch_findings"](spark, data_folder("sf0.001")), "reference"
            )
            >= 25
        )


def test_rollout_fault_aggregation_partitions_scale_with_findings(spark):
    migration = Migration(Exports.in_folder(spark, data_folder("sf0.001")))
    findings = spark.range(0, 4000, numPartitions=4).selectExpr(
        "'pets' AS entity",
        "'vet_system_one' AS source",
        "'central' AS clinic_id",
        "string(if(id < 1000, 0, id div 2)) AS record_id",
        "explode(array('duplicate_id', 'unresolved_client_id')) AS code",
    )
    with force_large_input_plans(spark, 100), settings(
        spark, {ROWS_PER_TASK_SETTING: 200}
    ):
        decisions = _build_rollout_decisions(
            migration.clinic_list(), migration.exported(), findings, 0.02
        )
        assert max_shuffle_partitions(decisions, "record_id") >= 40
        assert row_multiset(
            decisions.filter("faulty_rows > 0").select("clinic_id", "faulty_rows")
        ) == row_multiset([("central", 4000)])


def test_repair_parent_lookup_partitions_scale_with_input(spark):
    with force_large_input_plans(spark, 100), settings(
        spark, {ROWS_PER_TASK_SETTING: 100}
    ):
        assert (
            max_shuffle_partitions(
                jobs()["orphan_repair_candidates"](spark, data_folder("sf0.001")),
                "folded",
            )
            >= 25
        )


def make_client_pet_batch(clients, owners) -> Batch:
    """Build a batch with `clients` and one pet per row of `owners`. Both need `source, clinic_id, client_id`."""
    invoices = clients.selectExpr("*", "'i' AS invoice_id", "0L AS amount_cents").limit(
        0
    )
    payments = invoices.withColumnRenamed("client_id", "payment_id")
    return Batch(clients, owners.selectExpr("*", "'p' AS pet_id"), invoices, payments)


@pytest.mark.parametrize("orphans", [1000, 4000])
def test_suggest_parents_bounds_partition_size_with_skewed_parent_key(spark, orphans):
    ids = spark.range(-500, orphans, numPartitions=4).selectExpr(
        "'one' AS source", "greatest(id, 0) AS n"
    )
    clients = ids.selectExpr(
        "source",
        "stack(2, 'north', 'C' || n, 'south', 'c' || n) AS (clinic_id, client_id)",
    )
    owners = ids.selectExpr("source", "'north' AS clinic_id", "'c' || n AS client_id")
    with force_large_input_plans(spark, 100), settings(
        spark, {ROWS_PER_TASK_SETTING: 200}
    ):
        suggestions = (
            suggest_parents(make_client_pet_batch(clients, owners))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    expected = [
        ("pets", "one", "north", f"c{n}", 1, f"C{n}", 1) for n in range(orphans)
    ]
    assert row_multiset(row[:-1] for row in suggestions) == row_multiset(expected)
    assert max(row_multiset([row.task] for row in suggestions).values()) <= 200


def test_suggest_parents_does_not_match_on_null_source_or_clinic(frame, either_size):
    schema = "source STRING, clinic_id STRING, client_id STRING"
    clients = [
        (None, "north", "A"),
        (None, "south", "a"),
        ("one", None, "A"),
        ("one", "south", "a"),
    ]
    owners = [
        (None, "north", "a"),
        ("one", None, "a"),
        ("one", "south", "A"),
        ("one", "south", None),
    ]
    batch = make_client_pet_batch(
        frame([*clients, *clients, ("one", "south", None)], schema),
        frame(owners, schema),
    )
    assert row_multiset(suggest_parents(batch).drop("entity")) == row_multiset(
        [
            (None, "north", "a", 0, None, 0),
            ("one", None, "a", 0, None, 1),
            ("one", "south", "A", 1, "a", 1),
        ]
    )


def test_absent_parents_shuffles_only_parent_table_ids(spark):
    clients = spark.range(10).selectExpr(
        "'one' AS source", "'north' AS clinic_id", "string(id) AS client_id"
    )
    with force_large_input_plans(spark, 100):
        plan = get_executed_plan(
            KeyProfile.of_exports(
                make_client_pet_batch(clients, clients)
            ).absent_parents()
        )
    assert "IN (clients,invoices)" in plan.rpartition("Exchange hashpartitioning")[2]
