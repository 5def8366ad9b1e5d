"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import pytest

from tests.examples import FEBRUARY, JANUARY, MARCH, SCHEMAS, write_exports
from tests.support import row_multiset, stable_id
from vetferry.catalog import jobs
from vetferry.sources.feeds import SYSTEM_FIVE as FIVE
from vetferry.sources.feeds import SYSTEM_ONE as ONE
from vetferry.sources.feeds import SYSTEM_THREE as THREE

VETS = [
    ("v1", "Dr A", True, "2021-01-01", 1),
    ("v2", "Dr B", True, "2020-01-01", 9),
    ("v2", "Dr B", None, "2021-01-01", 1),
    ("v3", None, True, None, None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its rows. Unspecified tables are empty."""

    def run_job(job_name: str, **tables: list):
        return row_multiset(
            jobs()[job_name](
                spark, write_exports(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
            )
        )

    return run_job


def make_invoice(
    number, cents=1, day=None, client="c1", vet=None, clinic="north"
) -> tuple:
    return clinic, number, client, vet, cents, day


def payment(invoice, cents=1, number="r1", source=ONE, clinic="north") -> tuple:
    return clinic, number, invoice, cents, source


def client(number, name="Ida", source=ONE, clinic="north") -> tuple:
    return clinic, number, name, source


def pet(number, owner="c1", name="Fig") -> tuple:
    return "north", number, owner, name, ONE


def north_clinic_rows(*rows: tuple):
    return row_multiset((ONE, "north", *row) for row in rows)


def test_monthly_totals_put_undated_invoices_last(run):
    entries = [
        (100, "2021-01-31"),
        (-30, "2021-01-01"),
        (0, "2021-03-01"),
        (7, "2021-02-29"),
        (-2, None),
        (5, "2021-3-01"),
    ]
    invoices = [make_invoice("i", *entry) for entry in entries]
    archive = [make_invoice("h", 1000, "2018-12-31")]
    assert run(
        "monthly_control_totals", sys1_invoices=invoices, sys1_archive=archive
    ) == north_clinic_rows(
        ("2018-12", 1, 1000, 0, 1000, 1000),
        ("2021-01", 2, 100, -30, 70, 1070),
        ("2021-03", 1, 0, 0, 0, 1070),
        ("undated", 3, 12, -2, 10, 1080),
    )


def test_statements_sort_null_dates_first_and_ids_lexicographically(run):
    invoices = [
        make_invoice("9", 5, "2021-01-01"),
        *[make_invoice("10", 20, "2021-01-01")] * 2,
        make_invoice("z", -3),
        make_invoice("1", 8, "x", "C1"),
    ]
    assert run("client_statements", sys1_invoices=invoices) == north_clinic_rows(
        ("c1", 1, None, "z", -3, -3),
        ("c1", 2, "2021-01-01", "10", 40, 37),
        ("c1", 3, "2021-01-01", "9", 5, 42),
        ("C1", 1, "x", "1", 8, 8),
    )


def test_duplicate_ids_do_not_fan_out_balances(run):
    invoices = [
        make_invoice("a", 50),
        make_invoice("a", 50),
        make_invoice("b", 10),
        make_invoice("", 10),
    ]
    payments = [
        payment("a", 30),
        payment("a", 30),
        payment("a", -5),
        payment("b", 10),
        payment("", 11),
        payment("B", 4),
    ]
    assert run(
        "invoice_balances", sys1_invoices=invoices, staged_payments=payments
    ) == north_clinic_rows(
        ("a", 2, 3, 100, 55, 45, "open"),
        ("b", 1, 1, 10, 10, 0, "settled"),
        ("", 1, 1, 10, 11, -1, "credit"),
        ("B", 0, 1, 0, 4, -4, "no_invoice"),
    )


def test_receivables_aging_bucket_boundaries(run):
    dates_by_age = {
        -9: "2025-01-10",
        30: "2024-12-02",
        31: "2024-12-01",
        60: "2024-11-02",
    }
    dates_by_age |= {
        61: "2024-11-01",
        90: "2024-10-03",
        91: "2024-10-02",
        None: "2024-13-01",
    }
    invoices = [
        make_invoice(f"age {age}", 2**index, day)
        for index, (age, day) in enumerate(dates_by_age.items())
    ]
    invoices += [
        make_invoice("twice", 700, "2024-12-31"),
        make_invoice("twice", 700, "2020-01-01"),
        make_invoice("paid", 9),
        make_invoice("credit", -9),
    ]
    payments = [
        payment("twice", 400),
        payment("paid", 9),
        payment("age 30", 2, source=THREE),
    ]
    assert run(
        "receivables_aging", sys1_invoices=invoices, staged_payments=payments
    ) == north_clinic_rows(
        ("0-30", 2, 3),
        ("31-60", 2, 12),
        ("61-90", 2, 48),
        ("over_90", 2, 1064),
        ("undated", 1, 128),
    )


def test_shared_invoice_payments_go_to_min_client_id_even_if_not_exported(run):
    actual = run(
        "client_opening_balances",
        staged_clients=[client("b"), client("b", "Other"), client("c"), client("idle")],
        staged_pets=[pet("p1", "b"), pet("p1", "b"), pet("p2", "b")],
        sys1_invoices=[
            make_invoice("i", 10, None, "b"),
            make_invoice("i", 20, None, "c"),
            make_invoice("j", 40, None, "c"),
            make_invoice("j", 1, None, "Z"),
        ],
        staged_payments=[payment("i", 25), payment("j", 40), payment("lost", 3)],
    )
    accounts = [
        ("b", 2, 1, 10, 25, -15),
        ("c", 0, 2, 60, 0, 60),
        ("idle", 0, 0, 0, 0, 0),
    ]
    assert actual == row_multiset(
        (stable_id(ONE, "north", "client", row[0]), ONE, "north", *row)
        for row in accounts
    )


def test_double_billing_requires_matching_name_date_and_amount_across_sources(run):
    day = "2021-01-01"
    invoices = [
        make_invoice("i", 5, day),
        make_invoice("i", 0, day),
        make_invoice("i", 6),
        make_invoice("i", 7, day, "WALKIN"),
    ]
    clients = [
        client("c1", " ÄDA  Lee"),
        client("c1", "Öz"),
        client("c1", ""),
        client("c1", "äda lee", THREE),
    ]
    actual = run(
        "cross_source_double_billing",
        sys1_invoices=[
            *invoices,
            make_invoice("j", 5, day),
            *[make_invoice("k", 8, day)] * 2,
        ],
        sys3_ledger=invoices,
        staged_clients=[*clients, client("WALKIN"), client("WALKIN", source=THREE)],
    )
    assert actual == row_multiset([("north", "äda lee", day, 5, f"{ONE},{THREE}", 3)])


def test_volume_trend_includes_empty_months(run):
    invoices = [
        make_invoice("i", day=day)
        for day in ["2020-12-31", *["2021-02-01"] * 5, "2021-04-31"]
    ]
    invoices.append(make_invoice("i", day="2021-01-01", clinic="south"))
    actual = run(
        "clinic_volume_trend",
        sys1_invoices=invoices,
        sys1_archive=[make_invoice("h", day="2018-01-01")],
    )
    assert row_multiset(
        (*row[1:4], round(row[4], 6), round(row[5], 6)) for row in actual
    ) == row_multiset(
        [
            ("north", "2020-12", 1, 0, 2),
            ("north", "2021-01", 0, 2, 2),
            ("north", "2021-02", 5, 4, 2),
            ("south", "2021-01", 1, 1, 0),
        ]
    )


def test_rerun_diff_treats_added_duplicate_as_change(run):
    old = [
        make_invoice("same", 1),
        make_invoice("gone", 2),
        make_invoice("repeated", 4),
        make_invoice("voided", 8),
        make_invoice("i", 1, clinic="south"),
    ]
    new = [
        make_invoice("same", 1),
        make_invoice("new", 16),
        *[make_invoice("repeated", 4)] * 2,
        make_invoice("voided", None),
        make_invoice(None, 32),
    ]
    reexports = [(*row, MARCH) for row in new] + [(*make_invoice("gone", 2), JANUARY)]
    changes = [("gone", "removed", 1, 0, -2), ("new", "added", 0, 1, 16)]
    changes += [("repeated", "changed", 1, 2, 4), ("voided", "changed", 1, 1, -8)]
    assert run(
        "rerun_diff", sys1_invoices=old, sys1_reexports=reexports
    ) == row_multiset(("north", *row) for row in changes)


def test_rerun_does_not_orphan_payments_for_archived_invoices(run):
    actual = run(
        "rerun_payment_impact",
        sys1_invoices=[
            make_invoice("gone"),
            make_invoice("archived too"),
            make_invoice("kept", clinic="south"),
        ],
        sys1_archive=[make_invoice("archived too")],
        sys1_reexports=[
            (*make_invoice("new"), FEBRUARY),
            (*make_invoice("gone"), MARCH),
            (*make_invoice("broken", None), MARCH),
        ],
        staged_payments=[
            *map(payment, ["gone", "gone", "archived too", "new", "never"]),
            payment("kept", clinic="south"),
        ],
    )
    assert actual == row_multiset(
        [("north", "r1", "gone", 1, "orphaned")] * 2
        + [("north", "r1", "new", 1, "resolved")]
    )


def test_parent_in_other_clinic_or_source_does_not_resolve_reference(run):
    actual = run(
        "orphan_references",
        staged_clients=[
            client("c1"),
            client("c2", clinic="south"),
            client("c2", source=THREE),
        ],
        staged_pets=[pet("p1"), pet("p2", "C1")],
        sys1_invoices=[
            make_invoice("i", 5, client="c2"),
            make_invoice("j", -7, client="c2"),
        ],
        sys1_archive=[make_invoice("h")],
        staged_payments=[payment("h"), payment("", 3)],
    )
    orphans = {
        "pets": ("C1", 1, None),
        "invoices": ("c2", 2, -2),
        "payments": ("", 1, 3),
    }
    assert actual == row_multiset(
        (entity, ONE, "north", *row) for entity, row in orphans.items()
    )


def test_orphan_repair_is_suggested_only_when_unambiguous(run):
    clients = [
        *map(client, ["A", "A", "b ", "B", "É"]),
        client("far", clinic="south"),
        client("far", clinic="west"),
    ]
    pets = [pet("p", owner) for owner in (" a", "b", "é", "far", "A", " ")]
    repairs = [
        (" a", 1, "A", 0),
        ("b", 2, None, 0),
        ("é", 0, None, 0),
        ("far", 0, None, 2),
    ]
    actual = run("orphan_repair_candidates", staged_clients=clients, staged_pets=pets)
    assert actual == row_multiset(("pets", ONE, "north", *row) for row in repairs)


def test_archive_must_end_before_earliest_valid_current_date(run):
    current = [
        make_invoice("a", day="2019-01-02"),
        make_invoice("a", day="0000-01-01"),
        make_invoice("B", day="2020-01-01"),
    ]
    archive = [
        make_invoice("a", 5, "2019-01-01"),
        make_invoice("a", 6, "2019-01-02"),
        make_invoice("b", 7, "9999"),
        make_invoice("a", clinic="south"),
    ]
    assert run(
        "archive_overlap_check", sys1_invoices=current, sys1_archive=archive
    ) == row_multiset(
        [("north", 3, 1, 11, "2019-01-02", 1, False), ("south", 1, 0, 0, None, 0, True)]
    )


def test_each_rule_violation_is_reported_separately(run):
    invalid_dates = [
        "",
        "2023-02-29",
        "1900-02-29",
        " 2021-01-01",
        "0000-01-01",
        "٢٠٢١-01-01",
        "2021-01-01T00",
    ]
    actual = run(
        "feed_rule_violations",
        sys1_invoices=[
            make_invoice("i", -1, day)
            for day in [*invalid_dates, "2024-02-29", "0001-01-01", "1582-10-10"]
        ],
        sys5_charges=[
            ("north", "k", "c1", None, -5, None, None),
            ("north", "l", "c1", None, 5, True, "2021-01-01"),
        ],
    )
    charge_violations = [
        ("missing_date", None),
        ("negative_cents", "-5"),
        ("missing_credit_flag", None),
    ]
    assert actual == north_clinic_rows(
        *(("i", "invalid_date", day) for day in invalid_dates)
    ) + row_multiset(
        (FIVE, "north", "k", *violation) for violation in charge_violations
    )


def test_distinguishes_exact_duplicates_from_conflicts(run):
    actual = run(
        "duplicate_ids",
        staged_clients=[
            client("c1", None),
            client("c1", None),
            client("c1", source=THREE),
            client("c1", clinic="south"),
        ],
        sys1_invoices=[
            make_invoice("i", 5),
            make_invoice("i", 5),
            make_invoice("I", 5),
        ],
        sys1_archive=[make_invoice("i", 5, vet="v1")],
    )
    assert actual == row_multiset(
        [
            ("clients", ONE, "north", "c1", 2, 1, None),
            ("invoices", ONE, "north", "i", 3, 2, 15),
        ]
    )


def test_reused_ids_get_one_stable_id_per_clinic(run):
    clients = [
        client("c1", clinic=clinic) for clinic in ("north", "north", "42", "0042")
    ] + [client("C1")]
    assert run("source_id_reuse", staged_clients=clients) == row_multiset(
        [(ONE, "clients", 2, 1, 3, 4)]
    )


def test_only_null_empty_or_space_only_ids_are_missing(run):
    actual = run(
        "missing_ids",
        staged_pets=[
            pet(""),
            pet(""),
            pet("  "),
            pet("\t"),
            pet(" "),
            pet("p1", owner=""),
        ],
        sys1_reexports=[(*make_invoice(None), MARCH)],
    )
    missing = [
        ("staged_pets", ""),
        ("staged_pets", ""),
        ("staged_pets", "  "),
        ("sys1_reexports", None),
    ]
    assert actual == row_multiset(
        (table, ONE, "north", record_id, "missing_id") for table, record_id in missing
    )


def test_column_profile_measures_length_in_code_points(run):
    actual = run(
        "column_profile",
        staged_clients=[
            client("c1", name) for name in (None, "", "  ", "🐶🐶🐶", "a", "a", "A")
        ],
    )
    assert actual.total() == 40 and ("sys2_sales", "vet_id", 0, 0, 0, 0, None) in actual
    assert ("staged_clients", "name", 7, 1, 2, 5, 3) in actual


def test_skew_profile_returns_top_five_keys_with_nulls_first_on_ties(run):
    invoices = [
        make_invoice("i", vet=vet) for vet in ("z", "z", "z", "b", "a", "B", None, "c")
    ]
    top_keys = [("z", 3), (None, 1), ("B", 1), ("a", 1), ("b", 1)]
    vet_rows = [
        (ONE, "vet_id", rank, vet, count, count / 8, 6)
        for rank, (vet, count) in enumerate(top_keys, start=1)
    ]
    assert run("key_skew_profile", sys1_invoices=invoices) == row_multiset(
        [*vet_rows, (ONE, "clinic_id", 1, "north", 8, 1.0, 1)]
    )


def test_audit_sample_selects_smallest_stable_ids(run):
    id_pairs = sorted(
        (stable_id(ONE, "north", "invoice", invoice_id), invoice_id)
        for invoice_id in "abcdefg"
    )
    actual = run(
        "audit_sample",
        sys1_invoices=[make_invoice(invoice_id, 3) for invoice_id in "abcdefg" * 2],
    )
    assert actual == north_clinic_rows(
        *(
            (rank, *id_pair, 2, 6, 7)
            for rank, id_pair in enumerate(id_pairs[:5], start=1)
        )
    )


def test_summary_limits_each_report_to_twenty_rows(run):
    clinics = [f"k{index:02}" for index in range(25)]
    actual = run(
        "ordered_summary",
        staged_clients=[client("c1", source=FIVE, clinic="z")] * 2 + [client("c1")],
        sys5_charges=[
            (clinic, "i", "c1", "v1", 5, False, "2021-01-01") for clinic in clinics
        ],
        vet_versions=VETS,
    )
    inventory = [("clients", "z", 2, 1)] + [
        ("invoices", clinic, 1, 1) for clinic in clinics[:19]
    ]
    coverage = [
        (FIVE, clinic, 1, None, 1, 0, "2021-01-01", "2021-01-01")
        for clinic in clinics[:20]
    ]
    expected = [
        ("inventory", rank, *row, None, None, None, None)
        for rank, row in enumerate(inventory, start=1)
    ]
    assert actual == row_multiset(
        expected
        + [("coverage", rank, *row) for rank, row in enumerate(coverage, start=1)]
    )


def test_coverage_counts_only_named_vets_and_compares_dates_as_strings(run):
    visits = [
        ("v1", "2021-01-01"),
        ("v2", "n/a"),
        ("v3", "01/02/2024"),
        ("V1", None),
        (None, None),
    ]
    actual = run(
        "vet_coverage",
        sys1_invoices=[make_invoice("i", day=day, vet=vet) for vet, day in visits],
        vet_versions=VETS,
    )
    assert actual == north_clinic_rows((5, 1, 4, "01/02/2024", "n/a"))


def test_each_invoice_gets_first_matching_vet_gap_reason(run):
    vets = [None, "UNKNOWN", "unknown", "", "v2", "v3", "v1"]
    invoices = [make_invoice("i", 2**index, vet=vet) for index, vet in enumerate(vets)]
    assert run(
        "vet_gap_reasons", sys1_invoices=invoices, vet_versions=VETS
    ) == north_clinic_rows(
        ("missing", 1, 1),
        ("unknown", 1, 2),
        ("unlisted", 2, 12),
        ("inactive", 1, 16),
        ("unnamed", 1, 32),
        ("named", 1, 64),
    )


def test_unlisted_vets_excludes_placeholders_and_inactive_vets(run):
    invoices = [make_invoice("i", vet=vet) for vet in (None, " ", "unknown ", "v2")]
    invoices += [
        make_invoice("i", 5, "2021-03-01", vet="locum"),
        make_invoice("i", -2, "later", vet="locum", clinic="south"),
    ]
    actual = run("unlisted_vets", sys1_invoices=invoices, vet_versions=VETS)
    assert actual == row_multiset([("locum", 2, 2, 3, "2021-03-01", "2021-03-01")])


def test_order_prices_round_half_away_from_zero_as_decimals(run):
    prices = [1.005, -1.005, 19.99, 0.004, 1e15, float("nan"), None]
    orders = [(key, 1, price, MARCH) for key, price in enumerate(prices)] + [
        (8, 2, 1.0, MARCH),
        (9, 3, 1.0, MARCH),
    ]
    client_id = stable_id("order_desk", "7", "client", "1")
    assert run(
        "migrate_custom_source", orders=orders, customer=[(1, 7), (2, None)]
    ) == row_multiset(
        (
            stable_id("order_desk", "7", "invoice", key),
            "order_desk",
            "7",
            key,
            client_id,
            None,
            cents,
            "2025-03-09",
        )
        for key, cents in zip("0123", [101, -101, 1999, 0])
    )
