"""Tests for physical plan properties that determine how jobs scale to large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support import data_folder, get_executed_plan
from vetferry import Exports, Migration
from vetferry.catalog import jobs

# Maximum number of shuffles per job. Where two are allowed, the second only shuffles aggregated rows.
EXPECTED_SHUFFLES = {
    "normalize_invoice_feeds": 0,
    "extract_clinic": 0,
    "missing_ids": 0,
    "feed_rule_violations": 0,
    "target_payments": 0,
    "active_vet_directory": 1,
    "invoice_balances": 1,
    "orphan_references": 1,
    "client_statements": 1,
    "approx_amount_quantiles": 1,
    "findings_summary": 2,
    "receivables_aging": 2,
    "source_profile": 2,
    "column_profile": 2,
}


def run_job(spark, name: str):
    return jobs()[name](spark, data_folder("sf0.001"))


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_jobs_stay_within_shuffle_limit_without_joins_or_python_udfs(spark, name):
    plan = get_executed_plan(run_job(spark, name))
    assert len(re.findall(r"\bExchange ", plan)) <= EXPECTED_SHUFFLES[name]
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)


def test_clinic_filter_is_pushed_down_to_every_scan(spark):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", get_executed_plan(run_job(spark, "extract_clinic"))
    )
    assert len(pushed_filters) == 9 and all(
        ",0042)" in filters for filters in pushed_filters
    )


def test_clinic_filter_is_pushed_down_through_salted_join(spark, large):
    migration = Migration(Exports.in_folder(spark, data_folder("sf0.001"))).for_clinics(
        "central"
    )
    plan = get_executed_plan(migration.invoices())
    assert "_salt" in plan and len(re.findall(r"EqualTo\([\w.]+,central\)", plan)) == 6


def test_clinic_reconciliation_prunes_unused_columns(spark):
    schemas = re.findall(
        r"ReadSchema: (\S+)", get_executed_plan(run_job(spark, "clinic_reconciliation"))
    )
    assert "struct<location:struct<id:string>,total:struct<cents:bigint>>" in schemas
    assert "struct<clinic_id:string,amount_cents:bigint>" in schemas


@pytest.mark.parametrize(
    "name", ["audit_sample", "key_skew_profile", "source_id_reuse"]
)
def test_shared_aggregate_reuses_exchange(spark, name):
    result = run_job(spark, name)
    result.collect()
    assert "ReusedExchange" in get_executed_plan(result)
