"""Linear trend of monthly invoice volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vetferry.functions.dates import parse_iso_date
from vetferry.model import SOURCE_CLINIC_KEY


def fit_volume_trend(invoices: DataFrame) -> DataFrame:
    """Fit a least-squares line to monthly invoice counts per source and clinic, filling gaps with zero.

    Only the first aggregation processes invoice rows. Later window partitions have at most one row per month.
    """
    partition_by = f"PARTITION BY {', '.join(SOURCE_CLINIC_KEY)}"
    active_months = (
        invoices.withColumn("day", parse_iso_date("invoice_date"))
        .groupBy(*SOURCE_CLINIC_KEY, expr("year(day) * 12 + month(day) - 1 AS busy"))
        .agg(expr("count(day) AS invoices"))
        .filter("invoices > 0")
        .selectExpr(
            "*",
            f"nvl(lead(busy) OVER ({partition_by} ORDER BY busy) - 1, busy) AS quiet_until",
        )
    )
    all_months = active_months.selectExpr(
        "*", "explode(sequence(busy, quiet_until)) AS number"
    ).selectExpr(
        *SOURCE_CLINIC_KEY,
        "format_string('%04d-%02d', number div 12, number % 12 + 1) AS month",
        "if(number = busy, invoices, 0) AS invoice_count",
        f"number - avg(number) OVER ({partition_by}) AS x",
    )
    fitted = all_months.selectExpr(
        "*",
        f"avg(invoice_count) OVER ({partition_by}) AS mean",
        f"nvl(try_divide(sum(x * invoice_count) OVER ({partition_by}), sum(x * x) OVER ({partition_by})), 0) AS slope",
    )
    return fitted.selectExpr(
        *SOURCE_CLINIC_KEY,
        "month",
        "invoice_count",
        "mean + slope * x AS expected_count",
        "slope",
    )
