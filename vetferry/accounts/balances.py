"""Invoice and client balances.

Invoices and payments are unioned and aggregated rather than joined. This avoids join fan-out on duplicate IDs,
and a standing invoice with millions of payments is partially aggregated before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from vetferry.functions.dates import parse_iso_date
from vetferry.functions.ids import with_stable_ids
from vetferry.functions.money import total
from vetferry.model import (
    SOURCE_CLINIC_KEY,
    CLIENT_KEY,
    CLIENTS,
    INVOICE_KEY,
    Batch,
    union_all,
)
from vetferry.operators.grouping import apply_per_key


def _aggregate_per_invoice(
    invoices: DataFrame, payments: DataFrame, *agg_exprs: Column
) -> DataFrame:
    entries = [
        invoices.selectExpr("*", "true AS is_invoice", "amount_cents AS billed_cents"),
        payments.selectExpr(
            *INVOICE_KEY, "false AS is_invoice", "amount_cents AS paid_cents"
        ),
    ]
    return apply_per_key(
        union_all(entries),
        INVOICE_KEY,
        lambda df: df.groupBy(*INVOICE_KEY).agg(*agg_exprs),
    )


def compute_invoice_balances(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return row counts, totals, balance and status for every invoice ID that was billed or paid."""
    status_sql = """CASE WHEN invoice_rows = 0 THEN 'no_invoice'
                     WHEN billed_cents > paid_cents THEN 'open'
                     WHEN billed_cents = paid_cents THEN 'settled'
                     ELSE 'credit' END AS status"""
    return _aggregate_per_invoice(
        invoices,
        payments,
        expr("count_if(is_invoice) AS invoice_rows"),
        expr("count_if(NOT is_invoice) AS payment_rows"),
        total("billed_cents").alias("billed_cents"),
        total("paid_cents").alias("paid_cents"),
    ).selectExpr("*", "billed_cents - paid_cents AS balance_cents", status_sql)


def age_receivables(
    invoices: DataFrame, payments: DataFrame, cutover: date
) -> DataFrame:
    """Sum positive balances by source, clinic and aging bucket, from each invoice's earliest date to the cutover."""
    balances = _aggregate_per_invoice(
        invoices.withColumn("day", parse_iso_date("invoice_date")),
        payments,
        (total("billed_cents") - total("paid_cents")).alias("balance_cents"),
        expr("bool_or(is_invoice) AS invoiced"),
        expr(f"date_diff(DATE '{cutover.isoformat()}', min(day)) AS age"),
    )
    bucket_sql = """CASE WHEN age IS NULL THEN 'undated'
                     WHEN age <= 30 THEN '0-30'
                     WHEN age <= 60 THEN '31-60'
                     WHEN age <= 90 THEN '61-90'
                     ELSE 'over_90' END AS bucket"""
    return (
        balances.filter("invoiced AND balance_cents > 0")
        .groupBy(*SOURCE_CLINIC_KEY, expr(bucket_sql))
        .agg(
            expr("count(*) AS open_invoices"), expr("sum(balance_cents) AS open_cents")
        )
    )


def build_client_accounts(records: Batch) -> DataFrame:
    """Return each exported client's stable ID, pet and invoice counts, billed and paid totals, and balance.

    If an invoice ID references several clients, its payments go to the smallest client ID to avoid double counting.
    """
    payment_aggs = (
        expr("min(client_id) AS client_id"),
        expr("sum(paid_cents) AS paid_cents"),
    )
    payment_totals = _aggregate_per_invoice(
        records.invoices, records.payments, *payment_aggs
    )
    client_entries = [
        records.clients.selectExpr(*CLIENT_KEY, "true AS exported"),
        records.pets.select(*CLIENT_KEY, "pet_id"),
        records.invoices.selectExpr(
            *CLIENT_KEY, "true AS is_invoice", "amount_cents AS billed_cents"
        ),
    ]
    account_aggs = (
        expr("bool_or(exported) AS exported"),
        expr("count(DISTINCT pet_id) AS pet_count"),
        expr("count(is_invoice) AS invoice_count"),
        total("billed_cents").alias("billed_cents"),
        total("paid_cents").alias("paid_cents"),
    )
    accounts = apply_per_key(
        union_all(
            [
                *client_entries,
                payment_totals.filter(
                    "client_id IS NOT NULL AND paid_cents IS NOT NULL"
                ),
            ]
        ),
        CLIENT_KEY,
        lambda df: df.groupBy(*CLIENT_KEY)
        .agg(*account_aggs)
        .filter("exported")
        .drop("exported"),
        skew_like=union_all(client_entries),
    )
    return with_stable_ids(accounts, id=(CLIENTS.kind, CLIENTS.key)).selectExpr(
        "id", *accounts.columns, "billed_cents - paid_cents AS balance_cents"
    )
