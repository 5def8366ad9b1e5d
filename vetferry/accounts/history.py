"""Billing history with running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, substring, when

from vetferry.functions.dates import parse_iso_date
from vetferry.functions.money import total
from vetferry.model import SOURCE_CLINIC_KEY, CLIENT_KEY
from vetferry.operators.ordered import with_running_aggregates, running_sum


def compute_monthly_totals(invoices: DataFrame) -> DataFrame:
    """Return charges, credits and the running net total per source, clinic and month. 'undated' sorts last."""
    month = when(isnull(parse_iso_date("invoice_date")), "undated").otherwise(
        substring("invoice_date", 1, 7)
    )
    monthly_totals = invoices.groupBy(*SOURCE_CLINIC_KEY, month.alias("month")).agg(
        expr("count(*) AS invoice_count"),
        total("amount_cents", where="amount_cents > 0").alias("charges_cents"),
        total("amount_cents", where="amount_cents < 0").alias("credits_cents"),
        total("amount_cents").alias("net_cents"),
    )
    # No skew handling is needed: each window partition has one row per month, regardless of invoice volume.
    running_window = Window.partitionBy(*SOURCE_CLINIC_KEY).orderBy("month")
    return monthly_totals.withColumn(
        "running_cents", F.sum("net_cents").over(running_window)
    )


def build_client_statements(invoices: DataFrame) -> DataFrame:
    """Number each client's invoices by date and ID, and add a running billed total.

    A walk-in client can account for a large share of all invoices, so skewed keys are processed in slices.
    """
    order_by = ["invoice_date", "invoice_id"]

    def aggregate_lines(df: DataFrame) -> DataFrame:
        line_totals = df.groupBy(*CLIENT_KEY, *order_by).agg(
            expr("sum(amount_cents) AS amount_cents")
        )
        return line_totals.withColumn("line", lit(1))

    running_aggs = {
        "line_no": running_sum("line"),
        "running_cents": running_sum("amount_cents"),
    }
    statements = with_running_aggregates(
        invoices, CLIENT_KEY, order_by, running_aggs, condense=aggregate_lines
    )
    return statements.select(
        *CLIENT_KEY, "line_no", *order_by, "amount_cents", "running_cents"
    )
