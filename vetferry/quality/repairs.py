"""Suggest corrections for invalid values. Suggestions are for the clinic to review; no data is modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, regexp_extract, xxhash64

from vetferry.functions.dates import parse_iso_date
from vetferry.functions.text import normalize_id, is_missing
from vetferry.model import (
    SOURCE_CLINIC_KEY,
    INVOICE_KEY,
    PARENT_ENTITIES,
    Batch,
    union_all,
)
from vetferry.operators.grouping import apply_per_key
from vetferry.operators.joins import lookup_join
from vetferry.quality.findings import KeyProfile
from vetferry.runtime.workspace import materialize, materialize_small_result

# Three numbers with separators, possibly padded or followed by a time of day.
_DATE_PARTS_PATTERN = (
    r"^ *([0-9]{1,4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,4})([ T][0-9:.]*)?\s*$"
)


def suggest_parents(records: Batch) -> DataFrame:
    """For each missing parent, find candidates that differ only in ID case or padding, or only in clinic.

    Both kinds share its source and normalized ID, so parents are prefiltered once on a hash that is cheap to broadcast.
    Clinics reuse IDs, so many candidates may remain. They are compared exactly, in partitions sized by row count.
    """
    missing_parents = (
        KeyProfile.of_exports(records).absent_parents().filter(~is_missing("parent_id"))
    )
    orphans = materialize(
        missing_parents.select("entity", "owner", *SOURCE_CLINIC_KEY, "parent_id")
    )
    orphans = orphans.withColumn("folded", normalize_id("parent_id"))
    parents = union_all(
        records.of(parent).selectExpr(
            f"'{parent.name}' AS owner",
            *SOURCE_CLINIC_KEY,
            f"{parent.key} AS parent_id",
        )
        for parent in PARENT_ENTITIES
    ).withColumn("folded", normalize_id("parent_id"))

    match_keys = ["owner", "source", "folded"]
    key_hash = xxhash64(*match_keys).alias("likeness")
    orphan_hashes = materialize(
        apply_per_key(
            orphans.select(key_hash), ["likeness"], lambda hashes: hashes.distinct()
        )
    )
    candidates = lookup_join(
        parents.filter("source IS NOT NULL").select("*", key_hash),
        orphan_hashes,
        ["likeness"],
        "inner",
    )
    ids = union_all([orphans, candidates.drop("likeness")])
    return apply_per_key(
        ids, match_keys, _count_candidates, skew_like=union_all([orphans, parents])
    )


def _count_candidates(ids: DataFrame) -> DataFrame:
    """Count candidate parents for each orphaned reference. `entity` is set for orphans and null for parents."""
    clinic_window = "OVER (PARTITION BY owner, source, folded, clinic_id)"
    exact_id_window = "OVER (PARTITION BY owner, source, folded, parent_id)"
    candidate_id = "if(entity IS NULL AND clinic_id IS NOT NULL, parent_id, NULL)"
    match_counts = ids.distinct().selectExpr(
        "*",
        f"count({candidate_id}) {clinic_window} AS near_matches",
        f"min({candidate_id}) {clinic_window} AS meant",
        f"count_if(entity IS NULL) {exact_id_window} AS other_clinics",
    )
    suggested_id = "if(near_matches = 1, meant, NULL) AS suggested_id"
    orphans = match_counts.filter("entity IS NOT NULL")
    return orphans.selectExpr(
        "entity",
        *SOURCE_CLINIC_KEY,
        "parent_id",
        "near_matches",
        suggested_id,
        "other_clinics",
    )


def suggest_dates(invoices: DataFrame) -> DataFrame:
    """For each invoice with an invalid date, return the inferred date, if any, and the `basis` for it.

    A date such as 03/04/2021 is parsed with the day/month order of the unambiguous dates from the same source and
    clinic. If there are none, or both orders occur, it stays 'ambiguous'.
    """

    def parse_date_parts(year: str, month: str, day: str) -> Column:
        return parse_iso_date(
            f"format_string('%s-%02d-%02d', {year}, try_cast({month} AS INT), try_cast({day} AS INT))"
        )

    invalid = invoices.filter(
        isnotnull("invoice_date") & isnull(parse_iso_date("invoice_date"))
    )
    date_parts = {
        f"n{i}": regexp_extract("invoice_date", _DATE_PARTS_PATTERN, i)
        for i in (1, 2, 3)
    }
    candidates = {
        "year_first": parse_date_parts("n1", "n2", "n3"),
        "day_first": parse_date_parts("n3", "n2", "n1"),
        "month_first": parse_date_parts("n3", "n1", "n2"),
    }
    parsed = materialize(
        invalid.select(*INVOICE_KEY, "invoice_date")
        .withColumns(date_parts)
        .withColumns(candidates)
    )
    unambiguous = parsed.filter("isnull(day_first) <> isnull(month_first)")
    clinic_formats = (
        unambiguous.selectExpr(
            *SOURCE_CLINIC_KEY, "nvl2(day_first, 'day_first', 'month_first') AS habit"
        )
        .groupBy(*SOURCE_CLINIC_KEY)
        .agg(expr("if(min(habit) = max(habit), min(habit), NULL) AS habit"))
    )
    basis_expr = """CASE WHEN year_first IS NOT NULL THEN 'year_first'
                    WHEN day_first <> month_first THEN nvl(habit, 'ambiguous')
                    WHEN day_first IS NOT NULL THEN 'day_first'
                    WHEN month_first IS NOT NULL THEN 'month_first'
                    ELSE 'unreadable' END AS basis"""
    when_clauses = " ".join(
        f"WHEN '{date_format}' THEN string({date_format})" for date_format in candidates
    )
    return (
        lookup_join(parsed, materialize_small_result(clinic_formats), SOURCE_CLINIC_KEY)
        .selectExpr("*", basis_expr)
        .selectExpr(
            *INVOICE_KEY,
            "invoice_date",
            "basis",
            f"CASE basis {when_clauses} END AS suggested_date",
        )
    )
