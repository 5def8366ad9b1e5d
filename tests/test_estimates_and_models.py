"""Tests for approximate jobs: compare sketches with exact results, and models with simple baselines."""

from __future__ import annotations

from datetime import date

import pytest

from tests.examples import make_dirty_tables, write_exports
from tests.support import force_large_input_plans, row_multiset, data_folder, query
from vetferry.learning.amounts import flag_unusual_amounts
from vetferry.learning.jobs import amount_anomaly_model, suggest_missing_vets
from vetferry.learning.vet_suggestions import suggest_vets
from vetferry.reports.estimates import (
    estimate_amount_quantiles,
    estimate_billed_clients,
)
from vetferry.reports.jobs import approx_amount_quantiles, approx_billed_clients
from vetferry.sources.feeds import SYSTEM_THREE

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(params=["delivered", "awkward_and_large"])
def folder(request, spark, tmp_path):
    if request.param == "delivered":
        yield data_folder("sf0.01")
    else:
        with force_large_input_plans(spark, 20):
            yield write_exports(tmp_path, make_dirty_tables(seed=3))


@pytest.fixture
def many_invoices(spark):
    """Return 200,000 synthetic invoices, each with a unique client and amount."""
    return spark.range(200_000).selectExpr(
        "'s' AS source",
        "'north' AS clinic_id",
        "string(id) AS client_id",
        "id * 7919 % 200000 + 1 AS amount_cents",
        "'2021-01-01' AS invoice_date",
    )


def test_client_estimates_are_within_tolerance_at_every_rollup_level(spark, folder):
    exact_sql = """SELECT clinic_id, year(day), count(*), count(DISTINCT (source, clinic_id, client_id))
               FROM dated_invoices WHERE day IS NOT NULL GROUP BY ROLLUP (clinic_id, year(day))"""
    expected = {row[:3]: row[3] for row in query(folder, exact_sql)}
    actual = {
        row[:3]: row.clients for row in approx_billed_clients(spark, folder).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=3)


def test_client_estimates_ignore_duplicates_and_row_order(many_invoices):
    input_dfs = (
        many_invoices.coalesce(1),
        many_invoices.union(many_invoices).repartition(5),
    )
    (estimate,) = {
        row.clients for df in input_dfs for row in estimate_billed_clients(df).collect()
    }
    assert estimate == pytest.approx(200_000, rel=0.03)


def test_client_estimates_return_grand_total_for_empty_input(many_invoices):
    assert row_multiset(
        estimate_billed_clients(many_invoices.limit(0))
    ) == row_multiset([(None, None, 0, 0)])


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact_sql = """SELECT source, clinic_id, list(amount_cents ORDER BY amount_cents)
               FROM invoices GROUP BY GROUPING SETS ((source, clinic_id), (source))"""
    amounts_by_group = {row[:2]: row[2] for row in query(folder, exact_sql)}
    for row in approx_amount_quantiles(spark, folder).collect():
        amounts = amounts_by_group.pop(row[:2])
        n = len(amounts)
        assert (row.invoice_count, row.min_cents, row.max_cents) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for q, estimate in [
            (0.01, row.p01_cents),
            (0.5, row.p50_cents),
            (0.99, row.p99_cents),
        ]:
            assert estimate in [
                cents
                for rank, cents in enumerate(amounts, 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]
    assert not amounts_by_group


def test_quantiles_stay_accurate_when_sketches_are_compressed_and_merged(many_invoices):
    row = estimate_amount_quantiles(many_invoices).first()
    assert (row.p01_cents, row.p50_cents, row.p99_cents) == pytest.approx(
        (2_000, 100_000, 198_000), abs=400
    )


def test_predicts_finite_amount_for_every_recent_positive_invoice(spark, folder):
    recent_sql = """SELECT source, clinic_id, invoice_id, client_id, invoice_date, amount_cents
                FROM dated_invoices WHERE amount_cents > 0 AND day >= '2024-01-01'"""
    scored_rows = amount_anomaly_model(spark, folder).collect()
    assert row_multiset(row[:6] for row in scored_rows) == row_multiset(
        query(folder, recent_sql)
    )
    assert all(0 < row.expected_cents < float("inf") for row in scored_rows)
    assert all(
        row.suspect != (1 / 30 < row.amount_cents / row.expected_cents < 30)
        for row in scored_rows
    )


def test_amount_model_outperforms_per_client_mean_baseline(spark):
    errors_sql = """
        WITH history AS (
            SELECT *, ln(amount_cents) AS y FROM dated_invoices WHERE amount_cents > 0 AND year(day) < 2024
        )
        SELECT avg(abs(ln(amount_cents / expected_cents))),
               avg(abs(ln(amount_cents) - coalesce(own, (SELECT avg(y) FROM history))))
        FROM scored
        LEFT JOIN (SELECT source, clinic_id, client_id, avg(y) AS own FROM history GROUP BY ALL)
            USING (source, clinic_id, client_id)"""
    folder = data_folder("sf0.01")
    [(model_error, baseline_error)] = query(
        folder, errors_sql, scored=amount_anomaly_model(spark, folder)
    )
    assert model_error < baseline_error


def test_unit_errors_are_flagged_and_do_not_leak_into_the_model(tidy):
    training_rows = [
        ("north", "old", client, None, cents, "2023-05-01")
        for client, cents in [("cat", 900), ("horse", 90_000)] * 3
    ]
    recent_rows = [
        ("north", "new", client, None, cents, "2024-05-01")
        for client in ("cat", "horse")
        for cents in (900, 90_000)
    ]
    scored_df = flag_unusual_amounts(
        tidy(sys3_ledger=training_rows + recent_rows)
        .only(SYSTEM_THREE)
        .exported_invoices(),
        NEW_YEAR,
    )
    assert row_multiset(
        scored_df.selectExpr("amount_cents", "rint(expected_cents)", "suspect")
    ) == row_multiset(
        [
            (900, 900, False),
            (90_000, 900, True),
            (900, 90_000, True),
            (90_000, 90_000, False),
        ]
    )


def test_amounts_are_scored_even_without_history(tidy):
    invoices_df = tidy().only(SYSTEM_THREE).exported_invoices()
    assert [
        row.expected_cents > 0
        for row in flag_unusual_amounts(invoices_df, date(2000, 1, 1)).collect()
    ] == [True] * 3


def test_suggests_vet_from_same_clinic_for_every_unseen_invoice(spark, folder):
    labelled_predicate = "coalesce(vet_id IN (SELECT vet_id FROM vet_versions), false)"
    training_predicate = (
        f"{labelled_predicate} AND coalesce(invoice_date < '2024-01-01', false)"
    )
    unseen_sql = f"""SELECT source, clinic_id, invoice_id, client_id, invoice_date, vet_id,
                        if({labelled_predicate}, 'holdout', 'unlabelled') FROM invoices WHERE NOT ({training_predicate})"""
    vets_by_clinic = dict(
        query(
            folder,
            f"SELECT clinic_id, list(DISTINCT vet_id) FROM invoices WHERE {training_predicate} GROUP BY 1",
        )
    )

    suggestions = suggest_missing_vets(spark, folder).collect()
    assert row_multiset(row[:7] for row in suggestions) == row_multiset(
        query(folder, unseen_sql)
    )
    assert all(
        row.suggested_vet_id in vets_by_clinic.get(row.clinic_id, [None])
        for row in suggestions
    )


def test_vet_suggestions_exceed_minimum_holdout_accuracy(spark):
    holdout_df = suggest_missing_vets(spark, data_folder("sf0.01")).filter(
        "role = 'holdout'"
    )
    assert (
        holdout_df.selectExpr("avg(int(vet_id <=> suggested_vet_id))").first()[0] > 0.6
    )


def test_vet_suggestions_are_comparable_to_most_frequent_vet_baseline(spark):
    folder = data_folder("sf0.01")
    [(baseline_correct,)] = query(
        folder,
        """WITH labelled AS (SELECT * FROM invoices SEMI JOIN vet_versions USING (vet_id)),
           training AS (SELECT * FROM labelled WHERE invoice_date < '2024-01-01'),
           of_client AS (
               SELECT source, clinic_id, client_id, vet_id AS usual FROM training GROUP BY 1, 2, 3, 4
               QUALIFY row_number() OVER (PARTITION BY source, clinic_id, client_id ORDER BY -count(*), vet_id) = 1),
           of_clinic AS (
               SELECT clinic_id, vet_id AS busiest FROM training GROUP BY 1, 2
               QUALIFY row_number() OVER (PARTITION BY clinic_id ORDER BY -count(*), vet_id) = 1)
           SELECT count(*) FROM labelled
           LEFT JOIN of_client USING (source, clinic_id, client_id) LEFT JOIN of_clinic USING (clinic_id)
           WHERE coalesce(invoice_date >= '2024-01-01', true) AND vet_id = coalesce(usual, busiest)""",
    )
    model_correct = (
        suggest_missing_vets(spark, folder)
        .filter("role = 'holdout' AND vet_id = suggested_vet_id")
        .count()
    )
    assert model_correct >= 0.9 * baseline_correct > 0


def test_vet_suggestions_use_frequency_then_recency_then_clinic_fallback(tidy):
    history = [
        ("loyal", "v2", 1),
        ("loyal", "v2", 2),
        ("loyal", "v1", 3),
        ("moved", "v2", 1),
        ("moved", "v1", 2),
    ]
    ledger = [
        ("north", "old", client, vet, 1, f"2023-0{month}-01")
        for client, vet, month in history
    ]
    ledger += [
        ("north", "new", client, "v1", 1, "2024-01-01")
        for client in ("loyal", "moved", "stranger") * 2
    ]
    migration = tidy(
        sys3_ledger=[*ledger, ("south", "new", "first", None, 1, None)]
    ).only(SYSTEM_THREE)
    suggestions_df = suggest_vets(
        migration.exported_invoices(), migration.exports.table("vet_versions"), NEW_YEAR
    )
    expected = {"loyal": "v2", "moved": "v1", "stranger": "v2", "first": None}
    assert (
        dict(suggestions_df.select("client_id", "suggested_vet_id").collect())
        == expected
    )
