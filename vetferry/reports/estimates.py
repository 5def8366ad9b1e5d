"""Approximate sizing metrics from mergeable sketches, which shuffle summaries instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
    year,
)

from vetferry.functions.dates import parse_iso_date
from vetferry.functions.money import total
from vetferry.model import SOURCE_CLINIC_KEY, CLIENT_KEY, Entity
from vetferry.operators.frequent import find_frequent_keys
from vetferry.operators.subtotals import rollup_with_total

# 2^14 registers give a standard error of 0.8%, and estimates are nearly exact at low cardinality.
HLL_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def estimate_billed_clients(invoices: DataFrame) -> DataFrame:
    """Estimate distinct clients with a validly dated invoice per clinic and year, per clinic, and overall."""
    invoices_with_year = invoices.withColumn(
        "year", year(parse_iso_date("invoice_date"))
    )
    yearly_sketches = invoices_with_year.groupBy("clinic_id", "year").agg(
        expr("count(year) AS invoice_count"),
        hll_sketch_agg(xxhash64(*CLIENT_KEY), HLL_PRECISION).alias("sketch"),
    )
    rollup_aggs = (
        total("invoice_count").alias("invoice_count"),
        expr("hll_union_agg(sketch) AS sketch"),
    )
    rollup = rollup_with_total(
        yearly_sketches.filter("invoice_count > 0"), ["clinic_id", "year"], *rollup_aggs
    )
    # Union each sketch with itself, because an unmerged sketch's estimate depends on row insertion order.
    client_count_expr = "hll_sketch_estimate(hll_union(sketch, sketch)) AS clients"
    return rollup.selectExpr("clinic_id", "year", "invoice_count", client_count_expr)


def estimate_amount_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate amount quantiles per source and clinic, and per source. Count, min and max are exact."""
    return (
        invoices.groupingSets([list(SOURCE_CLINIC_KEY), ["source"]], *SOURCE_CLINIC_KEY)
        .agg(
            expr("count(*) AS invoice_count"),
            expr("min(amount_cents) AS min_cents"),
            expr("max(amount_cents) AS max_cents"),
            percentile_approx(
                "amount_cents", [0.01, 0.5, 0.99], QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            *SOURCE_CLINIC_KEY,
            "invoice_count",
            "min_cents",
            "quantiles[0] AS p01_cents",
            "quantiles[1] AS p50_cents",
            "quantiles[2] AS p99_cents",
            "max_cents",
        )
    )


def find_hot_references(entity: Entity, df: DataFrame, share: float) -> DataFrame:
    """Find parent keys referenced by at least `share` of an entity's exported rows, even if the parent is missing."""
    return find_frequent_keys(
        df, [*SOURCE_CLINIC_KEY, entity.parent.key], share
    ).selectExpr(
        f"'{entity.name}' AS entity",
        *SOURCE_CLINIC_KEY,
        f"{entity.parent.key} AS parent_id",
        "key_rows AS estimated_rows",
        "all_rows AS entity_rows",
    )
