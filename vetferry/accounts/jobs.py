"""Reconciliation jobs for accounting sign-off. None of them modifies a target store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vetferry.accounts import balances, history
from vetferry.model import PAYMENTS
from vetferry.sources.exports import Exports
from vetferry.sources.feeds import FEED_TABLES, load_invoices
from vetferry.sources.records import load_records, load_staged, staged_table


def _load_invoices_and_payments(
    spark: SparkSession, export_dir: str
) -> tuple[DataFrame, DataFrame]:
    exports = Exports.in_folder(spark, export_dir).open(
        *FEED_TABLES, staged_table(PAYMENTS)
    )
    return load_invoices(exports), load_staged(exports, PAYMENTS)


def monthly_control_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute monthly charges, credits and running totals to reconcile against a clinic's legacy accounts."""
    return history.compute_monthly_totals(
        load_invoices(Exports.in_folder(spark, export_dir))
    )


def client_statements(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild each client's billing history across current and archived invoices, with a running total."""
    return history.build_client_statements(
        load_invoices(Exports.in_folder(spark, export_dir))
    )


def invoice_balances(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile payments with invoices and classify balances as settled, open, overpaid or missing an invoice."""
    return balances.compute_invoice_balances(
        *_load_invoices_and_payments(spark, export_dir)
    )


def receivables_aging(
    spark: SparkSession, export_dir: str, cutover: str = "2025-01-01"
) -> DataFrame:
    """Bucket unpaid invoice balances by age at the cutover date, for sign-off of the migrated receivables."""
    return balances.age_receivables(
        *_load_invoices_and_payments(spark, export_dir), date.fromisoformat(cutover)
    )


def client_opening_balances(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each client's opening balance in the target system."""
    return balances.build_client_accounts(
        load_records(Exports.in_folder(spark, export_dir))
    )
