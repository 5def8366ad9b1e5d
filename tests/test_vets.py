"""Tests for the vet directory, history and enrichment. All vet records are synthetic test data."""

from __future__ import annotations

import pytest

from tests.support import row_multiset
from vetferry.sources.layouts import EXPORT_SCHEMAS
from vetferry.vets.directory import get_active_vets, summarize_versions
from vetferry.vets.enrichment import with_vet_and_clinic_names
from vetferry.vets.history import build_validity_periods

VERSIONS = [
    ("left", "Dr Left", True, "2020-01-01", 1),
    ("left", "Dr Left", False, "2021-01-01", 2),
    ("renamed", "Dr Before", True, "2020-01-01", 9),
    ("renamed", "Dr Before", True, "2020-06-01", 9),
    ("renamed", "Dr After", True, "2021-01-01", 1),
    ("renamed", "Dr Undated", True, None, 99),
    ("tied", "Dr B", True, "2020-01-01", 1),
    ("tied", "Dr A", True, "2020-01-01", 1),
    ("tied", "Dr C", False, "2020-01-01", 1),
    ("unsure", "Dr Unsure", None, "2020-01-01", 1),
    ("unsure", "Dr Unsure", None, "2020-01-01", 1),
]


@pytest.fixture(params=[1, -1], ids=["in_order", "reversed"])
def versions(request, frame):
    return frame(VERSIONS[:: request.param], EXPORT_SCHEMAS["vet_versions"])


def test_latest_version_is_selected_before_active_filter(versions):
    assert row_multiset(get_active_vets(versions)) == row_multiset(
        [("renamed", "Dr After"), ("tied", "Dr B")]
    )


def test_tied_versions_are_contested_only_when_values_differ(versions):
    summary_df = summarize_versions(versions).select(
        "vet_id", "version_count", "contested"
    )
    assert row_multiset(summary_df) == row_multiset(
        [
            ("left", 2, False),
            ("renamed", 4, False),
            ("tied", 3, True),
            ("unsure", 2, False),
        ]
    )


def test_consecutive_unchanged_versions_merge_into_one_period(versions):
    assert row_multiset(
        build_validity_periods(versions)
        .filter("vet_id = 'renamed'")
        .drop("vet_id", "active")
    ) == row_multiset(
        [("2020-01-01", "2021-01-01", "Dr Before"), ("2021-01-01", None, "Dr After")]
    )


def test_enrichment_does_not_drop_or_duplicate_invoices(tidy, either_size):
    migration = tidy(clinics=[("north", "North"), ("north", "North again")]).only(
        "vet_system_two"
    )
    lookup_tables = map(migration.exports.table, ("vet_versions", "clinics"))
    enriched_df = with_vet_and_clinic_names(
        migration.exported_invoices(), *lookup_tables
    ).select("amount_cents", "vet_name", "clinic_name")
    assert row_multiset(enriched_df) == row_multiset(
        [
            (1000, "Dr New", "North"),
            (2000, None, "North"),
            (-500, None, "North"),
            (4000, "Dr New", None),
        ]
    )
