"""Example of a custom source: a mail-order desk. Adding a source only requires a loader."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vetferry.functions.money import cents_sql
from vetferry.operators.joins import lookup_join
from vetferry.plans.migration import Source
from vetferry.sources.exports import Exports


def load_order_invoices(exports: Exports) -> DataFrame:
    """Load one invoice per order with a valid price, using the customer's nation key as the clinic ID."""
    orders = exports.table("orders").filter("abs(o_totalprice) < 1e15")
    customers = exports.table("customer").filter("c_nationkey IS NOT NULL")
    customer_nations = customers.selectExpr("c_custkey AS o_custkey", "c_nationkey")
    return lookup_join(orders, customer_nations, ["o_custkey"], "inner").selectExpr(
        "CAST(c_nationkey AS STRING) AS clinic_id",
        "CAST(o_orderkey AS STRING) AS invoice_id",
        "CAST(o_custkey AS STRING) AS client_id",
        "CAST(NULL AS STRING) AS vet_id",
        f"{cents_sql('o_totalprice')} AS amount_cents",
        "CAST(CAST(o_orderdate AS DATE) AS STRING) AS invoice_date",
    )


ORDER_DESK = Source("order_desk", load_order_invoices, tables=("orders", "customer"))
