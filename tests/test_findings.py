"""Tests for data quality checks, using synthetic target tables with injected errors."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support import row_multiset
from vetferry import Batch
from vetferry.model import ENTITIES, Batch
from vetferry.quality.findings import (
    KeyProfile,
    count_findings,
    build_inventory,
    has_referential_integrity,
)
from vetferry.reports.figures import inventory


@pytest.fixture
def batch_with(frame):
    valid_rows = {
        "clients": [("c1", "north", "Ida"), ("c2", "south", "Max")],
        "pets": [("p1", "north", "c1", "Fig")],
        "invoices": [
            ("i1", "s", "north", "1", "c1", None, 10, None),
            ("i2", "s", "south", "1", "c2", None, 5, None),
        ],
        "payments": [("r1", "north", "i1", 10)],
    }
    return lambda **extra_rows: Batch(
        *(
            frame(valid_rows[e.name] + extra_rows.get(e.name, []), e.schema)
            for e in ENTITIES
        )
    )


CASES = {
    "sound": ({}, []),
    "every copy is a duplicate, and children are unaffected": (
        {"clients": [("c1", "north", "Ida")] * 9},
        [("clients", "north", "c1", "duplicate_id")] * 10,
    ),
    "an ID may not recur in another clinic": (
        {"pets": [("p1", "south", "c2", "Rex")]},
        [
            ("pets", "north", "p1", "duplicate_id"),
            ("pets", "south", "p1", "duplicate_id"),
        ],
    ),
    "an ID may recur in another table": ({"pets": [("c1", "north", "c1", "Rex")]}, []),
    "nulls are only missing, blanks also repeat, and a tab is an ID": (
        {"clients": [(key, "north", "x") for key in (None, None, "", "", " ", "\t")]},
        [("clients", "north", key, "missing_id") for key in (None, None, "", "", " ")]
        + [("clients", "north", "", "duplicate_id")] * 2,
    ),
    "a parent in another clinic does not count": (
        {
            "payments": [("r2", "north", "i2", 1)],
            "invoices": [("i3", "s", "north", "3", "c2", None, 1, None)],
        },
        [
            ("payments", "north", "r2", "unresolved_invoice_id"),
            ("invoices", "north", "i3", "unresolved_client_id"),
        ],
    ),
    "a null reference does not resolve to a null ID": (
        {"clients": [(None, "north", "x")], "pets": [("p2", "north", None, "Rex")]},
        [
            ("clients", "north", None, "missing_id"),
            ("pets", "north", "p2", "unresolved_client_id"),
        ],
    ),
}


@pytest.mark.parametrize("added, expected", CASES.values(), ids=CASES)
def test_findings_are_listed_and_counted(batch_with, either_size, added, expected):
    key_profile = KeyProfile.of_targets(batch_with(**added))
    assert row_multiset(key_profile.findings()) == row_multiset(expected)
    finding_counts = {
        (row.entity, row.code): row.affected_rows
        for row in count_findings(key_profile.tally()).collect()
    }
    assert finding_counts == Counter((entity, code) for entity, _, _, code in expected)


def test_inventory_from_key_profile_matches_direct_computation(batch_with):
    batch = batch_with(
        clients=[(None, "north", "x"), ("c1", "north", "y")],
        pets=[("p2", "west", "c9", "Rex")],
    )
    assert row_multiset(
        build_inventory(KeyProfile.of_targets(batch).tally("clinic_id"))
    ) == row_multiset(inventory(batch.stack(), ["id"]))


@pytest.mark.parametrize(
    "clinic, client, resolves",
    [("x", "c", True), ("y", "c", False), ("x", "C", False), ("x", None, False)],
)
def test_referential_integrity_requires_exact_parent_key_in_same_clinic(
    frame, either_size, clinic, client, resolves
):
    rows_by_entity = {
        "clients": [("c", "x", "Jo"), (None, "x", "Al")],
        "pets": [("p", clinic, client, "Rex")],
    }
    batch = Batch(
        *(
            frame(rows_by_entity.get(entity.name, []), entity.schema)
            for entity in ENTITIES
        )
    )
    assert has_referential_integrity(batch) is resolves
